"""Tests that forecasting a long horizon in blocks matches a single sequential forecast."""

import pytest

from panelcast.operators import long_futures
from panelcast.operators.forecast import forecast
from panelcast.operators.forecast_start import ForecastStart
from panelcast.operators.long_futures import MIN_FUTURE_BLOCKS, forecast_in_blocks
from panelcast.operators.series import MIN_BLOCK_ROWS
from panelcast.sources.model_store import load_model
from tests.support import TYPED_FUTURE, assert_same_rows, panel, series, settings
from tests.worked_example import HISTORY, linear_model


@pytest.fixture(scope="module")
def start(spark):
    return ForecastStart.from_history(panel(spark, HISTORY))


@pytest.fixture
def blocks_per_pass(monkeypatch):
    counts = []
    original_walk_forward = long_futures.walk_forward
    monkeypatch.setattr(
        long_futures,
        "walk_forward",
        lambda *args: counts.append(args[1].count()) or original_walk_forward(*args),
    )
    return counts


def test_block_forecast_converges_in_far_fewer_passes_than_blocks(
    spark, sample_tables, start, blocks_per_pass
):
    rows = (
        series(
            "loc1",
            "2023-07",
            rainfall=[None if i % 11 == 0 else i * 37 % 300 for i in range(600)],
        )
        * 5
    )
    future_df = panel(
        spark, rows + series("short", "2023-07", rainfall=[5, 6]), TYPED_FUTURE
    )
    model = load_model(spark, sample_tables.path("saved_models"), "final_blend")
    with settings(spark, {MIN_BLOCK_ROWS: "32", MIN_FUTURE_BLOCKS: "4"}):
        block_forecasts = forecast_in_blocks(future_df, start, model)
    assert_same_rows(
        block_forecasts.toArrow(), forecast(future_df, start, model).toArrow()
    )
    assert blocks_per_pass[0] > 25 and len(blocks_per_pass) < blocks_per_pass[0] / 2


def test_zero_tolerance_matches_exactly_and_overflow_propagates_to_later_blocks(
    spark, start, blocks_per_pass
):
    rows = series(
        "loc1", "2023-07", rainfall=[1e6 if i == 25 else i % 7 for i in range(60)]
    )
    future_df = panel(
        spark, rows + series("new", "2023-07", rainfall=list(range(60))), TYPED_FUTURE
    ).drop("population")
    model = linear_model(
        2.0,
        rainfall=0.01,
        location_case_mean_prior=0.004,
        location_case_std_prior=0.002,
    )
    with settings(spark, {MIN_BLOCK_ROWS: "16", MIN_FUTURE_BLOCKS: "3"}):
        block_forecasts = (
            forecast_in_blocks(future_df, start, model, agreement=0)
            .orderBy("row_id")
            .collect()
        )
    assert (
        block_forecasts == forecast(future_df, start, model).orderBy("row_id").collect()
    )
    assert (
        blocks_per_pass[0] >= 6
        and sum(row.sample_0 is None for row in block_forecasts) == 35
    )
