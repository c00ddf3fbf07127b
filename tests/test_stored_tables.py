"""Tests that stored tables tolerate replayed, out-of-order and interrupted updates."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from panelcast.features import STANDARD_FEATURES
from panelcast.operators.feature_table import (
    build_incremental_features,
    rows_to_refresh,
)
from panelcast.operators.forecast_start import ForecastStart
from panelcast.operators.series import PANEL, last_rows
from panelcast.plans.stored_forecasts import RollingForecast
from panelcast.runtime import materialize, create_small_df
from panelcast.schema import PANEL_COLUMNS
from panelcast.streaming import reports
from tests.support import (
    TYPED_FUTURE,
    assert_same_rows,
    panel,
    series,
    settings,
)
from tests.worked_example import EXPECTED_FORECASTS, FUTURE, HISTORY, MODEL


@contextmanager
def unreadable(folder, year):
    """Temporarily corrupt the test's Parquet files in one year partition so that any read of them fails."""
    original_contents = {
        file: file.read_bytes()
        for file in Path(folder).rglob(f"_year={year}/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def create_key_value_df(spark, **values):
    return create_small_df(
        spark,
        ({"key": key, "value": value} for key, value in values.items()),
        "key STRING, value INT",
    )


def list_parquet_files(folder):
    return sorted(Path(folder).rglob("*.parquet"))


def assert_table_matches_sql(tables, table, query):
    expected = tables.duck.sql(query).to_arrow_table()
    assert_same_rows(table.read().select(*expected.column_names).toArrow(), expected)


def test_refresh_distributes_skewed_series_across_tasks(spark):
    measure_exprs = (f"rand({i}) AS {name}" for i, name in enumerate(PANEL_COLUMNS[2:]))
    key_exprs = (
        "id AS row_id",
        "if(id % 3 = 0, 'hot', string(id % 200)) AS location",
        "'2020-01' AS time_period",
    )
    panel_df = materialize(
        spark.range(0, 6000, 1, 8).selectExpr(*key_exprs, *measure_exprs), "panel"
    )
    stored_df = materialize(
        build_incremental_features(panel_df.where("row_id >= 600")).repartition(8),
        "stored",
    )
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, cluster_like_conf):
        stale_df = rows_to_refresh(
            panel_df.where("row_id < 600"),
            stored_df,
            last_rows(stored_df, PANEL, 1),
            STANDARD_FEATURES,
        )
    rows_per_task = (
        stale_df.where("location = 'hot'")
        .groupBy("_metadata.file_path")
        .count()
        .toPandas()["count"]
    )
    assert rows_per_task.sum() == 2000 and rows_per_task.max() < 1000


@pytest.fixture(scope="module")
def start(spark):
    return ForecastStart.from_history(panel(spark, HISTORY))


def test_revised_actuals_are_applied_and_matching_actuals_preserve_later_forecasts(
    spark, start, tmp_path
):
    job = RollingForecast(spark, str(tmp_path))
    job.begin(
        panel(
            spark, FUTURE + series("unreported", "2023-07", rainfall=[1]), TYPED_FUTURE
        ),
        start,
        MODEL,
    )
    actuals_df = panel(
        spark, series("loc1", "2023-07", disease_cases=[*EXPECTED_FORECASTS[:2], 9999])
    )
    incorrect_df = panel(
        spark, series("loc1", "2023-07", disease_cases=[EXPECTED_FORECASTS[0], 7])
    )
    correct_case = actuals_df, EXPECTED_FORECASTS[1]
    for batch_df, expected in (
        correct_case,
        (incorrect_df, 7),
        correct_case,
        correct_case,
    ):
        job.feed_back(batch_df, "2023-08", start, MODEL)
        assert job.forecasts.read().where("step = 2").first().observed_cases == expected
    assert len(job.forecasts.batches()) == 4
    revised_pdf = job.forecasts.changes("revision3").toPandas().sort_values("step")
    assert list(revised_pdf.previous_sample_0) == pytest.approx(
        EXPECTED_FORECASTS, abs=1e-6
    )
    assert list(revised_pdf.sample_0.fillna(-1)) == pytest.approx(
        [-1, -1, *EXPECTED_FORECASTS[2:]], abs=1e-5
    )


def create_uniform_history(spark):
    measure_exprs = (
        f"double(id % {7 + i}) AS {name}" for i, name in enumerate(PANEL_COLUMNS[2:])
    )
    key_exprs = (
        "id AS row_id",
        "string(id DIV 6) AS location",
        "concat('2020-0', id % 6 + 1) AS time_period",
    )
    return spark.range(0, 6000, 1, 2).selectExpr(*key_exprs, *measure_exprs)
