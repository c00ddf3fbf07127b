"""Fit models on labelled rows and package them for saving."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.target import LOG1P
from panelcast.models.families import (
    FAMILIES,
    fit_family,
    fit_inputs,
    to_labelled_arrays,
    to_labelled_vectors,
    training_vectors,
)
from panelcast.models.model import Model
from panelcast.operators.quantiles import approximate_medians, exact_medians
from panelcast.runtime import run_concurrently
from panelcast.schema import SEED


class Regressor(Protocol):
    """An MLlib estimator, or any other object that fits ``features`` to ``label`` and returns a ``Predictor``.

    Regressors that only run an order-independent aggregation can set ``single_pass`` to skip the shuffle and caching.
    """

    def fit(self, vectors: DataFrame) -> Any: ...


class NoUsableRowsError(ValueError):
    """Raised when there are no usable training rows."""

    def __init__(self) -> None:
        super().__init__("No training row has all features and a case count above -1")


def build_model(
    name: str,
    predictor: Any,
    names: Sequence[str],
    fill_values: Sequence[float],
    features: FeatureSet = STANDARD_FEATURES,
    eval_metric: str | None = None,
) -> Model:
    """Wrap a predictor of ``label`` in a ``Model`` that forecasts case counts."""
    lags = tuple(
        sorted(
            {
                offset
                for lag_name, offset in features.case_lags.items()
                if lag_name in names
            }
        )
    )
    metadata = {"eval_metric": eval_metric, "feature_definitions": features.to_json()}
    return Model(
        name, predictor, tuple(names), tuple(fill_values), lags, LOG1P, **metadata
    )


def _count_training_rows(training_df: DataFrame) -> int:
    if not (row_count := training_df.count()):
        raise NoUsableRowsError()
    return row_count


def fit_model(
    training_df: DataFrame,
    family: str,
    features: FeatureSet = STANDARD_FEATURES,
    validation: DataFrame | None = None,
    seed: int = SEED,
) -> Model:
    """Fit a built-in family on materialized labelled rows. The model imputes missing inputs with approximate medians."""
    return fit_per_seed(training_df, family, [seed], features, validation)[0]


def fit_per_seed(
    training_df: DataFrame,
    family: str,
    seeds: Sequence[int],
    features: FeatureSet = STANDARD_FEATURES,
    validation: DataFrame | None = None,
) -> list[Model]:
    """Fit one model per seed, as in ``fit_model``. The fits share the cached rows and a single pass for the medians.

    Trees with random thresholds do not depend on row order, so they read the table in place. The other families do
    so only if the table is large.
    """
    spark = training_df.sparkSession
    names = features.names
    model_family = FAMILIES[family]

    def fit_predictors() -> list[Any]:
        row_count = _count_training_rows(training_df)
        settings = model_family.grid_settings()[0]
        if model_family.random_thresholds:
            inputs_context = nullcontext((to_labelled_arrays(training_df, names), None))
        else:
            inputs_context = fit_inputs(
                training_df, names, row_count, [(model_family, settings)]
            )
        with inputs_context as (vectors, shared):
            fit_with_seed = partial(
                fit_family,
                vectors,
                names,
                model_family,
                settings,
                validation,
                shared=shared,
            )
            return run_concurrently(
                spark, *(partial(fit_with_seed, seed) for seed in seeds)
            )

    predictors, medians = run_concurrently(
        spark, fit_predictors, partial(approximate_medians, training_df, names)
    )
    return [
        build_model(family, predictor, names, medians, features)
        for predictor in predictors
    ]


def fit_regressor(
    training_df: DataFrame,
    regressor: Regressor,
    features: FeatureSet = STANDARD_FEATURES,
    names: Sequence[str] | None = None,
) -> Model:
    """Fit a custom regressor on materialized labelled rows. The model imputes missing inputs with exact medians."""
    names = names or features.names

    def fit_predictor() -> Any:
        row_count = _count_training_rows(training_df)
        if getattr(regressor, "single_pass", False):
            return regressor.fit(to_labelled_vectors(training_df, names))
        with training_vectors(training_df, names, row_count) as vectors:
            return regressor.fit(vectors)

    predictor, medians = run_concurrently(
        training_df.sparkSession,
        fit_predictor,
        partial(exact_medians, training_df, names),
    )
    return build_model("custom", predictor, names, medians, features)
