"""Queries for forecasting with saved models, including initial state and imputation defaults."""

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelcast.features import STANDARD_FEATURES, FeatureSet
from panelcast.functions.arithmetic import SQL_BACKEND
from panelcast.functions.moments import moments_from_columns
from panelcast.functions.sql import to_aliased_columns, double, quoted
from panelcast.models.model import Model
from panelcast.models.predictors import Linear, Predictor
from panelcast.operators import forecast, forecast_start
from panelcast.operators.past import PRIOR_ROWS
from panelcast.operators.quantiles import exact_medians
from panelcast.operators.splits import usable_rows
from panelcast.plans.per_file import forecast_requests
from panelcast.plans.prediction import predict
from panelcast.plans.stored_forecasts import ResumableForecast, RollingForecast
from panelcast.queries.dataset import BARE_MODEL, MAIN_MODEL, Dataset
from panelcast.queries.features import SEASONAL
from panelcast.runtime import materialize, run_concurrently
from panelcast.schema import (
    CLIMATE,
    COVARIATES,
    MEASURES,
    ROW_KEY,
    TARGET,
    VALUE_PREFIX,
)
from panelcast.sources.model_store import load_model, save_model
from panelcast.sources.sinks import write_csv, write_table

SCENARIOS = {
    "wet": {"rainfall": "rainfall * 1.25"},
    "dry": {"rainfall": "rainfall * 0.75"},
    "warm": {"mean_temperature": "mean_temperature + 2"},
}

# The step after which the resumable forecast pauses, and the last month whose reports are considered final.
PAUSE_AFTER_STEP = 3
OBSERVED_THROUGH = "2024-03"


@dataclass(frozen=True)
class NonNegativePredictor:
    """Predictor wrapper that clips negative case predictions to zero."""

    inner: Predictor

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(self.inner.predict(inputs), 0.0)


SEASONAL_MODEL = Model(
    name="seasonal",
    predictor=NonNegativePredictor(Linear(0.0, (0.4, 0.5, 0.02, 0.3))),
    features=("cases_lag_12", "cases_roll_mean_12", "rainfall_lag_2", "temp_anomaly"),
    fill_values=(0.0, 0.0, 0.0, 0.0),
    lags=(12,),
)


def _run_forecast_job(dataset: Dataset, model_name: str) -> DataFrame:
    input_paths = map(dataset.path, ("saved_models", "case_history", "future_climate"))
    return predict(
        dataset.spark,
        *input_paths,
        f"{dataset.output('forecast')}/forecasts.csv",
        model_name=model_name,
    )


def predict_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job with the main model, writing monthly forecasts and explanations for every location."""
    forecasts = _run_forecast_job(Dataset(spark, data_dir), MAIN_MODEL)
    return forecasts.select(
        *ROW_KEY, "step", *COVARIATES, "remark", "sample_0", *STANDARD_FEATURES.derived
    )


def predict_bare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job with a bare estimator that uses only climate and population features."""
    return _run_forecast_job(Dataset(spark, data_dir), BARE_MODEL).select(
        *ROW_KEY, *COVARIATES, "remark", "sample_0"
    )


def history_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-location and global historical means used as forecast imputation defaults."""
    totals = materialize(
        forecast_start.location_totals(Dataset(spark, data_dir).history()), "totals"
    )
    location_df = totals.select(
        "location", PRIOR_ROWS, *to_aliased_columns(forecast_start.location_means())
    )
    columns = (f"{PRIOR_ROWS} AS history_rows", *MEASURES)
    global_df = forecast_start.pooled_means(totals).selectExpr(
        "'global' AS scope", "'' AS location", *columns
    )
    return location_df.selectExpr(
        "'location' AS scope", "location", *columns
    ).unionByName(global_df)


def forecast_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each location's latest values (oldest first) and the mean and standard deviation of its cases."""
    dataset = Dataset(spark, data_dir)
    lookback_depths = STANDARD_FEATURES.lookback.depths
    case_moments = moments_from_columns(TARGET)

    def build_tail_expr(measure: str) -> str:
        return f"reverse(slice(tail.{measure}, 1, {lookback_depths[measure]}))"

    state_exprs = {
        "history_rows": PRIOR_ROWS,
        "last_period": "tail[0].time_period",
        "cases_tail": build_tail_expr(TARGET),
        "rainfall_tail": build_tail_expr("rainfall"),
        "temperature_tail": build_tail_expr("mean_temperature"),
        "case_mean": case_moments.mean(SQL_BACKEND),
        "case_std": case_moments.std(SQL_BACKEND),
    }
    summaries = forecast_start.summarize_history(dataset.history())
    return write_table(
        summaries.select("location", *to_aliased_columns(state_exprs)),
        dataset.output("state"),
    )


def population_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing population in future rows and report each value's source: row, location or global."""
    dataset = Dataset(spark, data_dir)
    imputed_df = forecast_start.impute_population(dataset.future(), dataset.history())
    return imputed_df.select(*ROW_KEY, "population", "population_source")


def climate_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing future rainfall and temperature with the exact medians of the usable history rows."""
    dataset = Dataset(spark, data_dir)
    rainfall, temperature = exact_medians(
        materialize(usable_rows(dataset.history()).select(*CLIMATE), "climate"), CLIMATE
    )
    imputation_exprs = {
        "rainfall": f"coalesce(rainfall, {double(rainfall)})",
        "mean_temperature": f"coalesce(mean_temperature, {double(temperature)})",
        "rainfall_filled": "rainfall IS NULL",
        "temperature_filled": "mean_temperature IS NULL",
    }
    return dataset.future().select(*ROW_KEY, *to_aliased_columns(imputation_exprs))


def first_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each location's first forecast step, applying cold-start rules to new and short series."""
    dataset = Dataset(spark, data_dir)
    return forecast_start.first_step_features(dataset.future(), dataset.start()).select(
        *ROW_KEY, *STANDARD_FEATURES.names
    )


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of history and forecasts as a CSV panel, for reporting or as history for a later run."""
    dataset = Dataset(spark, data_dir)
    extended_df = forecast.extend_history(
        dataset.history(), materialize(dataset.forecasts(), "forecasts")
    )
    write_csv(extended_df, dataset.output("extended"))
    return extended_df


def forecast_all_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model bundle to its own directory, then forecast with all the reloaded models."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("bundles")

    def save_and_reload(model: Model) -> Model:
        path = f"{output_dir}/model-{quote(model.name, safe='')}"
        save_model(spark, model, path)
        return load_model(spark, path)

    def save_and_reload_all() -> list[Model]:
        return run_concurrently(
            spark,
            *(
                partial(save_and_reload, model)
                for model in dataset.models().values()
                if model.is_bundle
            ),
        )

    forecasts = forecast.forecast_per_model(
        *run_concurrently(spark, dataset.future, dataset.start, save_and_reload_all)
    )
    return forecasts.select("model_name", *ROW_KEY, "step", "raw", "sample_0")


def forecast_climate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the wet, dry and warm scenarios and report the change in expected cases from the base scenario."""
    forecasts = forecast.forecast_scenarios(
        *Dataset(spark, data_dir).forecast_inputs(), SCENARIOS
    )
    return forecasts.select(
        "scenario", *ROW_KEY, "step", "sample_0", "change_from_base"
    )


def custom_feature_forecast(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSet = SEASONAL,
    model: Model = SEASONAL_MODEL,
) -> DataFrame:
    """Forecast recursively with a custom feature set and model."""
    dataset = Dataset(spark, data_dir)
    forecasts = forecast.forecast(dataset.future(), dataset.start(features), model)
    feature_exprs = {name: quoted(VALUE_PREFIX + name) for name in features.names}
    return forecasts.select(
        *ROW_KEY, "step", "sample_0", *to_aliased_columns(feature_exprs)
    )


def forecast_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each uploaded file of future rows as an independent forecast request."""
    dataset = Dataset(spark, data_dir)
    initial_state, model = run_concurrently(spark, dataset.start, dataset.model)
    return forecast_requests(
        dataset.uploads(), initial_state, model, dataset.output("requests")
    )


def forecast_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the first steps, then resume from the saved state without rereading the history."""
    dataset = Dataset(spark, data_dir)
    future_df, initial_state, model = dataset.forecast_inputs()
    job = ResumableForecast(spark, dataset.output("resumable"))
    job.begin(initial_state)
    job.run(future_df, model, last_step=PAUSE_AFTER_STEP)
    job.run(future_df, model)
    return job.forecasts.read().select(*ROW_KEY, "step", "run_no", "sample_0")


def reforecast_with_actuals(
    spark: SparkSession, data_dir: str, observed_through: str = OBSERVED_THROUGH
) -> DataFrame:
    """Store forecasts, then reforecast using actuals up to and including the month ``observed_through``."""
    dataset = Dataset(spark, data_dir)
    future_df, initial_state, model = dataset.forecast_inputs()
    job = RollingForecast(spark, dataset.output("rolling"))
    job.begin(future_df, initial_state, model)
    job.feed_back(dataset.actuals(), observed_through, initial_state, model)
    return job.forecasts.read().select(
        *ROW_KEY, "step", "observed_cases", "previous_sample_0", "sample_0"
    )
