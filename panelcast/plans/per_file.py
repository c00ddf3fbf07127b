"""Jobs that process each uploaded file independently, batching all files into one set of Spark stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    quoted,
    text,
    with_expressions,
)
from panelcast.functions.target import LOG1P
from panelcast.models.many_models import fit_per_group
from panelcast.models.model import Model
from panelcast.operators.feature_table import features_by_block
from panelcast.operators.forecast import forecast
from panelcast.operators.forecast_start import ForecastStart
from panelcast.operators.ingest import fill_target
from panelcast.operators.series import Series, mark_last, plan_blocks
from panelcast.operators.splits import HOLDOUT_ROWS, is_usable, with_label
from panelcast.plans.ingestion import write_validated_input
from panelcast.runtime import materialize, run_concurrently
from panelcast.schema import COVARIATES, MEASURES, PANEL_KEY, VALUE_PREFIX
from panelcast.sources.model_store import MEMBERS_TYPE, NODES_TYPE
from panelcast.sources.sinks import write_table
from panelcast.sources.uploads import FUTURE, HISTORY, filter_by_kind, read_uploads

FILE_SERIES = Series(("file_id", "location"), ("time_period", "line_no"))

# Partitioning by request would create millions of small files, so consecutive ids share a partition, sorted by id.
REQUESTS_PER_FOLDER = 1000


def forecast_requests(
    files: DataFrame, start: ForecastStart, model: Model, folder: str
) -> DataFrame:
    """Forecast each uploaded future file independently from a shared history, and write the forecasts.

    ``population`` holds the value used by the forecast. Files without that column fall back to the global mean.
    """
    records, rejected = read_uploads(filter_by_kind(files, FUTURE))
    population = (
        f"if(has_population, population, {double(start.defaults['population'])})"
    )
    future = with_expressions(records, {"population": population}).select(
        *FILE_SERIES.columns, *COVARIATES
    )
    forecasts = forecast(future, start, model, FILE_SERIES).selectExpr(
        "file_id",
        "line_no",
        *PANEL_KEY,
        "step",
        f"{VALUE_PREFIX}population AS population",
        "sample_0",
        f"{_request_group('file_id')} AS request_group",
    )
    clustered = forecasts.hint("rebalance", "request_group").sortWithinPartitions(
        "request_group", "file_id", "line_no"
    )
    written_df, _ = run_concurrently(
        files.sparkSession,
        partial(write_table, clustered, f"{folder}/forecasts", ["request_group"]),
        partial(write_table, rejected, f"{folder}/quarantine"),
    )
    return written_df.drop("request_group")


def read_request(spark: SparkSession, folder: str, file_id: int) -> DataFrame:
    """Read the forecasts for one request. Partition pruning limits the scan to its request group."""
    predicate = (
        f"request_group = {_request_group(f'{file_id:d}')} AND file_id = {file_id:d}"
    )
    return (
        spark.read.parquet(f"{folder}/forecasts").where(predicate).drop("request_group")
    )


def _request_group(file_id: str) -> str:
    return f"{file_id} DIV {REQUESTS_PER_FOLDER}"


def train_per_file(
    files: DataFrame, folder: str, features: FeatureSet = STANDARD_FEATURES
) -> DataFrame:
    """Fit a ridge model per uploaded history file, and return each file's status and metrics, even if it is unusable.

    Models are saved as ``file_<id>`` to ``models`` under ``folder``, for use with ``load_model`` and ``predict``.
    """
    files = filter_by_kind(files, HISTORY)
    records = fill_target(write_validated_input(read_uploads(files), folder)).select(
        *FILE_SERIES.columns, *MEASURES
    )
    series_lengths = records.groupBy(*FILE_SERIES.keys).count()
    min_lengths = series_lengths.groupBy("file_id").agg(
        *to_aliased_columns({"shortest": "min(count)"})
    )

    blocks = plan_blocks(records, FILE_SERIES)
    rows = features_by_block(records.join(min_lengths, "file_id"), blocks, features)
    # Zero out lags that are too long for the file's shortest series, so they drop no rows and get no weight.
    lag_exprs = {
        name: f"if(shortest > {lag}, {quoted(name)}, 0D)"
        for name, lag in features.case_lags.items()
    }
    rows = with_expressions(rows, lag_exprs)
    labelled = with_label(
        mark_last(
            rows.where(is_usable(features.names)), blocks, HOLDOUT_ROWS, "is_holdout"
        )
    )
    fits = fit_per_group(materialize(labelled, "labelled"), "file_id", features.names)
    all_files = files.select("file_id").join(min_lengths, "file_id", "left")
    results = materialize(all_files.join(fits, "file_id", "left"), "fits")

    lags = ", ".join(map(str, sorted(set(features.case_lags.values()))))
    results = with_expressions(
        results,
        {"lags": f"filter(CAST(array({lags}) AS ARRAY<INT>), lag -> lag < shortest)"},
    )
    write_table(
        _to_model_records(results.where("usable_rows > 0"), features),
        f"{folder}/models",
    )
    return results.selectExpr(
        "file_id",
        "CASE WHEN usable_rows IS NULL THEN 'no_usable_rows' WHEN test_rows = 0 THEN 'no_holdout'"
        " ELSE 'evaluated' END AS status",
        "array_join(CAST(lags AS ARRAY<STRING>), ',') AS lags",
        "coalesce(usable_rows, 0) AS usable_rows",
        "coalesce(test_rows, 0) AS test_rows",
        "baseline_rmse_log",
        "rmse_log",
        "label_std",
        "fit_rmse_log",
    )


def _to_model_records(results: DataFrame, features: FeatureSet) -> DataFrame:
    feature_mask = f"array({', '.join(f'shortest > {features.case_lags.get(name, 0)}' for name in features.names)})"

    def apply_mask(array_expr: str) -> str:
        return f"filter({array_expr}, (item, at) -> {feature_mask}[at])"

    fields = {
        "model_name": "concat('file_', file_id)",
        "is_bundle": "true",
        "model_type": "'linear'",
        "eval_metric": "'rmse'",
        "features": apply_mask(f"array({', '.join(map(text, features.names))})"),
        "lags": "lags",
        "target_transform": text(LOG1P),
        "fill_values": apply_mask("means"),
        "intercept": "intercept",
        "coefficients": apply_mask("coefficients"),
        "nodes": f"CAST(array() AS {NODES_TYPE})",
        "members": f"CAST(array() AS {MEMBERS_TYPE})",
        "feature_definitions": text(features.to_json()),
    }
    return results.select(*to_aliased_columns(fields))
