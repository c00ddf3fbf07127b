"""Pipeline that converts a wide export, trains a model, and forecasts and explains the export's latest months."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.sql import text, with_expressions
from panelcast.operators.evaluation import with_actuals, with_baseline
from panelcast.operators.ingest import fill_target
from panelcast.plans.backtest import HORIZON_MONTHS
from panelcast.plans.ingestion import convert
from panelcast.plans.prediction import predict_on_panel
from panelcast.plans.training import BY_GRID, TrainingOptions, train_on_panel
from panelcast.runtime import materialize
from panelcast.schema import ORIGIN, PANEL_KEY, PANEL_SCHEMA, TARGET
from panelcast.sources.digests import compute_content_digest, digest
from panelcast.sources.files import rebuild_if_stale
from panelcast.sources.model_store import load_model
from panelcast.sources.readers import read_csv, read_rows
from panelcast.sources.sinks import write_table


def forecast_export(
    spark: SparkSession,
    export_path: str,
    folder: str,
    horizon: int = HORIZON_MONTHS,
    options: TrainingOptions = BY_GRID,
) -> DataFrame:
    """Hold out the case counts of an export's last ``horizon`` months and forecast them from the earlier months.

    Returns each forecast with the constant baseline and the actual value. Every stage writes its output to
    ``folder``. A rerun reuses a completed stage if the export's content and the stage's options are unchanged.
    """
    export_digest = compute_content_digest(
        read_rows(spark, export_path, strict=True).drop(ORIGIN)
    )
    recipe = digest(export_digest, horizon, options.digest())
    panel_path = f"{folder}/panel.csv"
    result_path = f"{folder}/result"
    rebuild_if_stale(
        spark,
        panel_path,
        export_digest,
        partial(convert, spark, export_path, panel_path),
    )
    rebuild_if_stale(
        spark,
        result_path,
        recipe,
        partial(_forecast_panel, spark, folder, recipe, horizon, options),
    )
    return spark.read.parquet(result_path)


def _forecast_panel(
    spark: SparkSession,
    folder: str,
    recipe: str,
    horizon: int,
    options: TrainingOptions,
) -> None:
    panel = read_csv(spark, f"{folder}/panel.csv", PANEL_SCHEMA)
    # The key is unique here, so hashing it gives stable row ids that do not depend on other rows.
    panel = materialize(
        with_expressions(panel, {"row_id": "xxhash64(location, time_period)"}), "panel"
    )
    latest_periods = (
        panel.select("time_period")
        .distinct()
        .orderBy(F.desc("time_period"))
        .limit(horizon)
        .collect()
    )
    is_future = f"time_period >= {text(min((row.time_period for row in latest_periods), default=''))}"
    history = fill_target(panel.where(f"NOT {is_future}"))
    holdout = panel.where(is_future)

    model_path = f"{folder}/model"
    rebuild_if_stale(
        spark, model_path, recipe, partial(train_on_panel, history, model_path, options)
    )
    model = load_model(spark, model_path, allow_pickle=options.regressor is not None)
    forecasts = predict_on_panel(
        model,
        history,
        holdout.drop(TARGET),
        f"{folder}/forecasts.csv",
        options.features,
    )
    comparison = with_actuals(
        with_baseline(forecasts, model.metrics["mean_label"]), holdout
    )
    write_table(
        comparison.select(*PANEL_KEY, "step", "sample_0", "baseline", "actual"),
        f"{folder}/result",
    )
