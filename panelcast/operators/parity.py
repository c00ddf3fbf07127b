"""Feature parity checks that detect training-serving skew on historical data."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.features import MONTH, STANDARD_FEATURES, FeatureSet, default_name
from panelcast.functions.arithmetic import NUMPY_BACKEND
from panelcast.functions.periods import month_of
from panelcast.functions.sql import to_aliased_columns, double, quoted, struct, text
from panelcast.operators.evaluation import pad_groups
from panelcast.operators.feature_table import feature_expressions
from panelcast.operators.past import with_past
from panelcast.operators.recursion import batch_to_arrays, as_column
from panelcast.operators.series import PANEL, Blocks, plan_blocks
from panelcast.schema import COVARIATES, MEASURES

# Equality tolerance: absolute for training values up to 1 in magnitude, and relative for larger ones.
TOLERANCE = 1e-6

# Each pair of training and forecast values is classified by the first matching condition.
_OUTCOMES = {
    "equal_rows": f"trained = forecast OR abs(trained - forecast) <= {double(TOLERANCE)} * greatest(1D, abs(trained))",
    "different_rows": "trained IS NOT NULL AND forecast IS NOT NULL",
    "forecast_only_rows": "forecast IS NOT NULL",
    "training_only_rows": "trained IS NOT NULL",
    "null_rows": "true",
}


def check_feature_parity(
    history_df: DataFrame, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Count, per feature, the rows where training and forecast values match, differ, or either or both are null."""
    pairs_df = (
        _build_training_and_forecast_features(history_df, features)
        .selectExpr("forecasts", "posexplode(trainings) AS (at, trained)")
        .selectExpr("at", "trained", "forecasts[at] AS forecast")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {code}"
        for code, condition in enumerate(_OUTCOMES.values())
    )
    outcomes_df = pairs_df.selectExpr("at", f"CASE {when_clauses} END AS outcome")
    count_exprs = {
        name: f"count_if(outcome = {code})" for code, name in enumerate(_OUTCOMES)
    }
    return (
        pad_groups(outcomes_df, "at", range(len(features.names)))
        .groupBy("at")
        .agg(*to_aliased_columns(count_exprs))
        .selectExpr(
            f"array({', '.join(map(text, features.names))})[at] AS feature",
            *count_exprs,
        )
    )


def _build_training_and_forecast_features(
    history_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Compute features with both the training path (SQL) and the forecast path (NumPy with cold-start rules)."""
    blocks = plan_blocks(history_df, PANEL)
    labelled_df = blocks.label(history_df)
    df = with_past(labelled_df, blocks, features.lookback).join(
        _defaults_per_block(labelled_df, blocks), blocks.keys
    )

    @F.arrow_udf(", ".join(f"{quoted(name)} DOUBLE" for name in features.names))
    def compute_forecast_features(inputs: pa.Array) -> pa.Array:
        values = features.evaluate(
            batch_to_arrays(pa.RecordBatch.from_struct_array(inputs)),
            NUMPY_BACKEND,
            forecasting=True,
        )
        return pa.StructArray.from_arrays(
            [as_column(value) for value in values.values()], list(values)
        )

    inputs = {
        name: name
        for name in (
            *COVARIATES,
            *features.lookback.columns,
            *map(default_name, MEASURES),
        )
    }
    df = df.withColumn(
        "_forecast",
        compute_forecast_features(
            F.expr(struct(inputs | {MONTH: month_of("time_period")}))
        ),
    )
    return df.selectExpr(
        f"array({', '.join(map(str, feature_expressions(features).values()))}) AS trainings",
        f"array({', '.join(f'_forecast.{quoted(name)}' for name in features.names)}) AS forecasts",
    )


def _defaults_per_block(labelled_df: DataFrame, blocks: Blocks) -> DataFrame:
    """Replicate each location's means per block, so joining them does not shuffle a long series into one partition."""
    window = "OVER (PARTITION BY location)"
    mean_exprs = {
        default_name(
            measure
        ): f"try_divide(sum({measure}.total) {window}, sum({measure}.size) {window})"
        for measure in MEASURES
    }
    agg_exprs = {
        measure: struct({"total": f"sum({measure})", "size": f"count({measure})"})
        for measure in MEASURES
    }
    return (
        labelled_df.groupBy(*blocks.keys)
        .agg(*to_aliased_columns(agg_exprs))
        .select(*blocks.keys, *to_aliased_columns(mean_exprs))
    )
