"""Applying models to rows whose features are known."""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.arithmetic import SQL_BACKEND, Term
from panelcast.functions.sql import double, quoted, struct, with_expressions
from panelcast.functions.target import invert_target
from panelcast.models.model import Model
from panelcast.models.predictors import Linear, Predictor


def input_expressions(
    model: Model, features: FeatureSet, prefix: str = ""
) -> list[str]:
    """The model's inputs, in order, over a table whose feature columns start with ``prefix``."""
    values = {name: Term(quoted(prefix + name)) for name in features.names}
    inputs = model.inputs(values, features, SQL_BACKEND)
    return [
        str(value) if isinstance(value, Term) else double(value) for value in inputs
    ]


def as_vector(inputs: Sequence[str]) -> Column:
    """Expressions as the ``features`` column that MLlib reads."""
    return array_to_vector(F.expr(f"array({', '.join(inputs)})")).alias("features")


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Arrow columns as a matrix of rows by features, stored column by column."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns]).T


def as_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one list per row."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def _prediction_column(predictor: Predictor, inputs: Sequence[str]) -> Column:
    """A linear model stays in generated code. Trees as nested conditions outgrow what the JVM will compile."""
    if isinstance(predictor, Linear):
        products = (
            f"{double(weight)} * {value}"
            for weight, value in zip(predictor.coefficients, inputs)
        )
        return F.expr(" + ".join([double(predictor.intercept), *products]))

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(predictor.predict(as_matrix(columns)), pa.float64())

    return predict(*map(F.expr, inputs))


def with_outputs(
    rows: DataFrame, outputs: Mapping[str, tuple[Any, Sequence[str]]]
) -> DataFrame:
    """Add one column per name, from a predictor or MLlib model and its input expressions."""
    in_tasks = {}
    for name, (predictor, inputs) in outputs.items():
        if isinstance(predictor, Transformer):
            packed = rows.select(
                F.expr(f"{struct(rows.columns)} AS _row"), as_vector(inputs)
            )
            rows = predictor.transform(packed).selectExpr(
                "_row.*", f"prediction AS {quoted(name)}"
            )
        else:
            in_tasks[name] = _prediction_column(predictor, inputs)
    return rows.withColumns(in_tasks)


def score(
    rows: DataFrame, model: Model, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Add the model's ``raw`` output and its ``prediction`` in cases. Nothing is fed back."""
    scored = with_outputs(
        rows, {"raw": (model.predictor, input_expressions(model, features))}
    )
    return with_expressions(
        scored, {"prediction": invert_target("raw", model.target_transform)}
    )
