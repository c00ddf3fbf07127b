"""Compute SHAP values for every row of a DataFrame.

The input holds features in ``value__`` columns and the model output in ``raw``. The result adds ``expected_value``
and a ``shap__`` column per model input, which together sum to ``raw``. For a model with a target transform, these
are on the log scale. ``explained_by`` records the method.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.cells import finite_or_null
from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    nested_literal,
    quoted,
    text,
    with_expressions,
)
from panelcast.models.coalitions import ProbeDesign, build_probe_design
from panelcast.models.lookup import LookupTables, build_lookup_tables
from panelcast.models.model import Model
from panelcast.models.predictors import Linear, Predictor, Trees, flatten_blend
from panelcast.models.tree_paths import expected_output, path_attributions
from panelcast.operators.scoring import (
    as_lists,
    as_matrix,
    input_expressions,
    score,
    with_outputs,
)
from panelcast.operators.splits import sample_rows
from panelcast.runtime import estimate_num_tasks
from panelcast.schema import SEED, SHAP_PREFIX, VALUE_PREFIX

BACKGROUND_ROWS = 50
ADDITIVITY_TOLERANCE = 1e-6

# Default explanation method for models whose structure is unknown.
BLACK_BOX_METHOD = "permutation"

# Probes per prediction batch: large enough to amortize call overhead, small enough to fit in the CPU cache.
PROBES_PER_CHUNK = 32_768
PROBES_PER_TASK = 1_000_000
LOOKUPS_PER_TASK = 8_000_000

_ATTRIBUTIONS = "_shares"


def score_for_explanation(
    df: DataFrame, model: Model, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Score a feature table, adding the ``raw`` and ``value__`` columns that forecasts already have."""
    values = {
        VALUE_PREFIX + name: quoted(name)
        for name in features.names
        if name in df.columns
    }
    return with_expressions(score(df, model, features), values)


def explain(
    df: DataFrame,
    model: Model,
    features: FeatureSet = STANDARD_FEATURES,
    black_box_method: str = BLACK_BOX_METHOD,
) -> DataFrame:
    """Add exact SHAP values for linear models, trees and their blends; otherwise fall back to ``black_box_method``."""
    if all(
        isinstance(member, (Linear, Trees))
        for _, member in flatten_blend(model.predictor)
    ):
        return explain_by_structure(df, model, features)
    return explain_black_box(df, model, features, method=black_box_method)


def explain_by_structure(
    df: DataFrame,
    model: Model,
    features: FeatureSet = STANDARD_FEATURES,
    background: DataFrame | None = None,
) -> DataFrame:
    """Add exact SHAP values. For a blend, these are the weighted sum of its members' values.

    Trees use their training distribution as the baseline. Linear models use the mean inputs of ``background``,
    which defaults to ``df``; in that case ``df`` is scanned twice.
    """
    inputs = input_expressions(model, features, VALUE_PREFIX)
    members = list(flatten_blend(model.predictor))
    linear_models = [
        (weight, member) for weight, member in members if isinstance(member, Linear)
    ]
    tree_models = [
        (weight, member) for weight, member in members if isinstance(member, Trees)
    ]
    expected_value = sum(
        weight * expected_output(trees) for weight, trees in tree_models
    )
    shap_terms: list[list[str]] = [[] for _ in inputs]

    if linear_models:
        mean_exprs = (f"coalesce(avg({finite_or_null(value)}), 0D)" for value in inputs)
        means = np.array(
            (df if background is None else background).selectExpr(*mean_exprs).first()
        )
        coefs = sum(
            weight * np.array(linear.coefficients) for weight, linear in linear_models
        )
        expected_value += sum(
            weight * linear.intercept for weight, linear in linear_models
        ) + float(coefs @ means)
        for terms, value, mean, coef in zip(shap_terms, inputs, means, coefs):
            terms.append(f"{double(coef)} * ({value} - {double(mean)})")

    if tree_models:

        @F.arrow_udf("array<double>")
        def compute_tree_shap(*columns: pa.Array) -> pa.Array:
            matrix = as_matrix(columns)
            return as_lists(
                sum(
                    weight * path_attributions(trees, matrix)
                    for weight, trees in tree_models
                )
            )

        df = df.withColumn(_ATTRIBUTIONS, compute_tree_shap(*map(F.expr, inputs)))
        for i, terms in enumerate(shap_terms):
            terms.append(f"{_ATTRIBUTIONS}[{i}]")

    return _with_checked_attributions(
        df,
        model,
        [" + ".join(terms) for terms in shap_terms],
        double(expected_value),
        "structure",
    )


def explain_black_box(
    df: DataFrame,
    model: Model,
    features: FeatureSet = STANDARD_FEATURES,
    *,
    method: str,
    effort: int = 1,
    background: DataFrame | None = None,
    background_rows: int = BACKGROUND_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Add model-agnostic SHAP values relative to a seeded sample of ``background``, which defaults to ``df``.

    ``method`` is ``exact``, which enumerates all feature coalitions, or ``permutation`` or ``kernel``, which sample.
    """
    inputs = input_expressions(model, features, VALUE_PREFIX)
    sample = sample_background(
        df if background is None else background, inputs, background_rows, seed
    )
    if not len(sample):
        return _with_checked_attributions(
            df, model, [double(None)] * len(inputs), double(None), method
        )
    design = build_probe_design(sample, method, effort, seed)
    lookup = build_lookup_tables(model.predictor, sample)
    # Each row requires thousands of predictions, so even a small table is worth repartitioning.
    num_tasks = estimate_num_tasks(
        df.count() * len(design.weights),
        LOOKUPS_PER_TASK if lookup else PROBES_PER_TASK,
    )
    df = df.repartition(num_tasks, "row_id")
    if isinstance(model.predictor, Transformer):
        probed_df = _probe_with_mllib(df, model.predictor, inputs, design)
    else:
        probed_df = _probe_with_udf(df, model.predictor, inputs, design, lookup)
    *shap_exprs, expected_expr = (
        f"{_ATTRIBUTIONS}[{i}]" for i in range(len(inputs) + 1)
    )
    return _with_checked_attributions(
        probed_df, model, shap_exprs, expected_expr, method
    )


def sample_background(
    df: DataFrame, inputs: Sequence[str], sample_size: int, seed: int
) -> np.ndarray:
    """Collect the ``inputs`` of a seeded sample into a matrix ordered by ``draw_no``."""
    sampled_rows = sorted(
        sample_rows(df, sample_size, seed).selectExpr("draw_no", *inputs).collect()
    )
    return np.array([row[1:] for row in sampled_rows], dtype=float).reshape(
        -1, len(inputs)
    )


def _probe_with_udf(
    df: DataFrame,
    predictor: Predictor,
    inputs: Sequence[str],
    design: ProbeDesign,
    lookup: LookupTables | None,
) -> DataFrame:
    mask = design.taken.T.copy()
    background = design.background.T.copy()
    weights = design.weights
    chunk_size = max(1, PROBES_PER_CHUNK // len(weights))
    if lookup:
        cells, linear_terms = lookup.terms(design.background)
        # Cell indices are exactly representable in float32.
        background_cells = (cells.T * ~mask).sum(axis=1).astype(np.float32, order="C")
        background_linear = (linear_terms.T * ~mask).sum(axis=0)
        cell_mask = mask.astype(np.float32)
        linear_mask = mask.astype(float)

    def predict_probes(matrix: np.ndarray) -> np.ndarray:
        probes = np.where(mask[:, None], matrix.T[:, :, None], background[:, None])
        return np.reshape(
            predictor.predict(probes.reshape(len(mask), -1).T), (-1, len(weights))
        )

    def look_up_probes(cells: np.ndarray, linear_terms: np.ndarray) -> np.ndarray:
        cells_by_table = (
            cells.transpose(2, 0, 1).reshape(-1, len(mask)).astype(np.float32)
        )
        probe_cells = (cells_by_table @ cell_mask).reshape(
            -1, len(linear_terms), len(weights)
        )
        probe_cells += background_cells[:, None]
        return lookup.outputs(
            probe_cells, linear_terms @ linear_mask + background_linear
        )

    @F.arrow_udf("array<double>")
    def compute_shap(*columns: pa.Array) -> pa.Array:
        matrix = as_matrix(columns)
        attributions = np.empty((len(matrix), weights.shape[1]))
        if lookup:
            is_covered, (cells, linear_terms) = lookup.covers(matrix), lookup.terms(
                matrix
            )
        for start in range(0, len(attributions), chunk_size):
            chunk = slice(start, start + chunk_size)
            use_lookup = lookup and is_covered[chunk].all()
            attributions[chunk] = (
                look_up_probes(cells[chunk], linear_terms[chunk])
                if use_lookup
                else predict_probes(matrix[chunk])
            ) @ weights
        return as_lists(attributions)

    return df.withColumn(_ATTRIBUTIONS, compute_shap(*map(F.expr, inputs)))


def _probe_with_mllib(
    df: DataFrame, predictor: Transformer, inputs: Sequence[str], design: ProbeDesign
) -> DataFrame:
    """Explode the probes into rows, score them with MLlib and aggregate the outputs within a single stage."""
    records = [
        dict(zip(ProbeDesign._fields, probe))
        for probe in zip(*(field.tolist() for field in design))
    ]
    probe_type = "array<struct<taken: array<boolean>, background: array<double>, weights: array<double>>>"
    probes_df = df.withColumn("_probe", F.explode(nested_literal(records, probe_type)))
    masked_inputs = [
        f"if(_probe.taken[{i}], {value}, _probe.background[{i}])"
        for i, value in enumerate(inputs)
    ]
    sums = ", ".join(
        f"sum(_output * _probe.weights[{i}])" for i in range(len(inputs) + 1)
    )
    scored_df = with_outputs(probes_df, {"_output": (predictor, masked_inputs)})
    return df.join(
        scored_df.groupBy("row_id").agg(
            *to_aliased_columns({_ATTRIBUTIONS: f"array({sums})"})
        ),
        "row_id",
    )


def _with_checked_attributions(
    df: DataFrame,
    model: Model,
    shap_exprs: Sequence[str],
    expected_expr: str,
    method: str,
) -> DataFrame:
    """Add the SHAP columns and an ``expected_value`` column that fails the job if additivity is violated.

    Rows with numeric overflow cannot be checked and do not fail the job.
    """
    shap_cols = [SHAP_PREFIX + name for name in model.features]
    abs_error = (
        f"nanvl(abs({expected_expr} + {' + '.join(map(quoted, shap_cols))} - raw), 0D)"
    )
    scale = f"greatest(1D, abs(raw), abs({expected_expr}))"
    raise_expr = "raise_error(concat('Attributions do not add up to the raw output ', string(raw)))"
    checked_expr = f"if({abs_error} > {double(ADDITIVITY_TOLERANCE)} * {scale}, {raise_expr}, {expected_expr})"
    shap_df = with_expressions(df, dict(zip(shap_cols, shap_exprs)))
    return with_expressions(
        shap_df, {"expected_value": checked_expr, "explained_by": text(method)}
    ).drop(_ATTRIBUTIONS)
