"""Tests for recursive and direct forecasts, using series that can be verified by hand."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import LinearRegression

from panelcast.features import STANDARD_FEATURES
from panelcast.models.families import to_labelled_vectors
from panelcast.models.model import Model
from panelcast.models.predictors import Linear
from panelcast.operators import forecast as forecasting
from panelcast.operators import recursion
from panelcast.operators.evaluation import errors_by, match_forecasts_to_actuals
from panelcast.operators.forecast import forecast, forecast_direct, forecast_per_model
from panelcast.operators.forecast_start import ForecastStart, impute_population
from panelcast.operators.splits import usable_rows
from panelcast.runtime import materialize
from panelcast.schema import COVARIATES
from panelcast.sources.model_store import load_model
from tests.support import (
    TYPED_FUTURE,
    assert_same_frames,
    assert_same_rows,
    panel,
    series,
    settings,
)
from tests.worked_example import (
    EXPECTED_FORECASTS,
    FUTURE,
    HISTORY,
    MODEL,
    linear_model,
)


@pytest.fixture(scope="module")
def start(spark):
    return ForecastStart.from_history(panel(spark, HISTORY))


def run(spark, rows, start, model=MODEL):
    return (
        forecast(panel(spark, rows, TYPED_FUTURE), start, model)
        .toPandas()
        .sort_values(["location", "step"])
    )


def test_forecasts_match_worked_example(spark, start):
    forecasts = run(spark, FUTURE[::-1], start)
    assert list(forecasts.time_period) == [row["time_period"] for row in FUTURE]
    assert list(forecasts.sample_0) == pytest.approx(EXPECTED_FORECASTS, abs=1e-6)
    expected_features = [
        -0.5,
        -0.866025,
        -25,
        185,
        140.833333,
        0.873786,
        359.9928,
        2175,
        66,
        30,
        133.333333,
        46.715661,
    ]
    actual_features = forecasts.iloc[0][
        [f"value__{name}" for name in STANDARD_FEATURES.derived]
    ]
    assert list(actual_features) == pytest.approx(
        [*expected_features, 180, 205, 170], abs=1e-6
    )


def test_states_match_their_series_regardless_of_partition_coalescing(spark, start):
    locations_df = spark.range(0, 40, 1, 4).selectExpr("string(id) AS location")
    future_df = materialize(
        locations_df.crossJoin(panel(spark, FUTURE, TYPED_FUTURE).drop("location")),
        "future",
    )
    expected = forecast(future_df, start, MODEL).toArrow()
    for partition_size in ("2k", "4k", "8k"):
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        }
        with settings(spark, large_table_conf):
            assert_same_rows(
                forecast(
                    future_df.join(locations_df, "location"), start, MODEL
                ).toArrow(),
                expected,
            )


def test_evaluates_forecasts_against_actuals(spark, start):
    actuals_df = panel(spark, series("loc1", "2023-07", disease_cases=[50, 80, 90]))
    matched_df = match_forecasts_to_actuals(
        forecast(panel(spark, FUTURE, TYPED_FUTURE), start, MODEL), actuals_df
    )
    errors = errors_by(matched_df, "location").first()
    assert (errors.test_rows, errors.mae, errors.rmse) == pytest.approx(
        (3, 63.596656, 71.173987), abs=1e-6
    )


def test_unseen_location_falls_back_to_global_means(spark, start):
    first_row = run(spark, series("new", "2023-07", population=[None]), start).iloc[0]
    case_level_features = [
        "disease_cases_lag_1",
        "disease_cases_lag_3",
        "cases_roll_mean_6",
        "location_case_mean_prior",
    ]
    expected = dict.fromkeys(case_level_features, 133.333333) | {
        "population": 50_000,
        "cases_per_100k": 266.661333,
    }
    expected |= {"rainfall_roll_mean_3": 38.222222, "temp_roll_mean_3": 26.611111}
    expected |= dict.fromkeys(
        ["cases_diff_1", "cases_growth", "location_case_std_prior"], 0
    )
    assert {name: first_row[f"value__{name}"] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_defaults_are_zero_for_empty_history(spark):
    empty_start = ForecastStart.from_history(panel(spark, []))
    first_row = run(
        spark, series("new", "2023-07", population=[None]), empty_start
    ).iloc[0]
    assert [
        first_row.value__population,
        first_row.value__disease_cases_lag_2,
        first_row.value__temp_roll_mean_3,
    ] == [0, 0, 0]


def test_population_imputation_distinguishes_missing_column_from_null(spark):
    history_df = panel(
        spark,
        series("a", "2020-01", population=[10, 30])
        + series("b", "2020-01", population=[200]),
    )
    history_df = history_df.fillna({"disease_cases": 0})
    future_df = panel(spark, series("a", "2021-01", population=[None]), TYPED_FUTURE)
    start = ForecastStart.from_history(history_df)
    for df, expected_population in (
        (future_df, 20),
        (future_df.drop("population"), 80),
    ):
        assert (
            forecast(df, start, MODEL).first().value__population == expected_population
        )
        assert (
            impute_population(df, history_df).first().population == expected_population
        )


def test_overflow_stops_only_affected_series(spark, start):
    rows = series("loc1", "2023-07", rainfall=[0, 0, 900, 0]) + series(
        "other", "2023-07", rainfall=[0] * 4
    )
    forecasts = run(spark, rows, start, linear_model(1.0, rainfall=1.0))
    assert list(forecasts.sample_0.isna()) == [False, False, True, True] + [False] * 4


@pytest.mark.parametrize("name", ["final_blend", "linear", "legacy"])
def test_lookahead_gives_identical_forecasts_for_long_series(
    spark, sample_tables, start, monkeypatch, name
):
    """The series includes nulls, observed cases and a rainfall outlier that overflows the linear model."""
    rainfall = [
        None if i % 11 == 0 else 1e7 if i == 650 else i * 37 % 300 for i in range(700)
    ]
    observed = [i % 90 if i % 50 == 7 else None for i in range(700)]
    rows = series("loc1", "2023-07", rainfall=rainfall, observed_cases=observed)
    rows += series("new", "2023-07", rainfall=rainfall[:40]) + series(
        "short", "2023-07", rainfall=[5]
    )
    future_df = panel(spark, rows, f"{TYPED_FUTURE}, observed_cases DOUBLE")
    model = load_model(spark, sample_tables.path("saved_models"), name)
    lookahead_rows = forecast(future_df, start, model).orderBy("row_id").collect()
    monkeypatch.setattr(recursion, "FEW_SERIES", 0)
    assert (
        lookahead_rows == forecast(future_df, start, model).orderBy("row_id").collect()
    )


def test_mllib_model_matches_equivalent_linear_predictor(spark, start, tiny_pieces):
    fitted = LinearRegression(regParam=0.5).fit(
        to_labelled_vectors(usable_rows(panel(spark, HISTORY)), STANDARD_FEATURES.names)
    )
    equivalent_model = replace(
        MODEL, predictor=Linear(fitted.intercept, tuple(fitted.coefficients))
    )
    future_df = panel(
        spark, FUTURE[:3] + series("new", "2023-07", rainfall=[None]), TYPED_FUTURE
    )
    forecasts_df = forecast_per_model(
        future_df,
        start,
        [equivalent_model, replace(MODEL, name="mllib", predictor=fitted)],
    )
    assert_same_frames(
        *(
            forecasts_df.where(f"model_name = '{name}'").drop("model_name")
            for name in ("mllib", "line")
        )
    )


def test_mllib_model_scores_each_step_of_wide_panel_once(spark, start, monkeypatch):
    fitted = LinearRegression(regParam=0.5).fit(
        to_labelled_vectors(usable_rows(panel(spark, HISTORY)), STANDARD_FEATURES.names)
    )
    original_with_outputs = forecasting.with_outputs
    scored_row_counts = []

    def spy_with_outputs(df, outputs):
        scored_row_counts.append(df.count())
        return original_with_outputs(df, outputs)

    monkeypatch.setattr(forecasting, "ROWS_PER_PASS", 1)
    monkeypatch.setattr(forecasting, "with_outputs", spy_with_outputs)
    rows = FUTURE[:3] + series("new", "2023-07", rainfall=[1, 2])
    actual = run(spark, rows, start, replace(MODEL, predictor=fitted))
    expected = run(
        spark,
        rows,
        start,
        replace(MODEL, predictor=Linear(fitted.intercept, tuple(fitted.coefficients))),
    )
    assert scored_row_counts == [2, 2, 1] and list(actual.sample_0) == pytest.approx(
        list(expected.sample_0)
    )


@pytest.mark.parametrize("batch_rows", ["1", "2"])
def test_state_is_preserved_across_arrow_batches(spark, start, batch_rows):
    rows = [
        row
        for location in "abc"
        for row in series(location, "2023-07", rainfall=[1, 2])
    ] + FUTURE
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        batched_forecasts = run(spark, rows, start)
    assert list(batched_forecasts.sample_0) == list(run(spark, rows, start).sample_0)


def test_bare_estimator_skips_clipping_and_population_imputation(spark):
    bare_model = Model(
        "bare",
        Linear(-100.0, (1.0, 1.0, 1.0)),
        COVARIATES,
        (7.0, 7.0, 7.0),
        is_bundle=False,
    )
    future_df = panel(
        spark, series("a", "2021-01", rainfall=[None]), TYPED_FUTURE
    ).drop("population")
    row = forecast_direct(future_df, bare_model).first()
    assert (row.rainfall, row.population, row.sample_0) == (None, 0, -100 + 7 + 25)
