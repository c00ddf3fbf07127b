"""Tests that splitting long series into blocks does not change results."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.quantiles import exact_medians
from panelcast.operators.series import (
    PANEL,
    mark_last,
    number_rows,
    plan_blocks,
    row_at,
    running_total,
    sort_and_number,
)
from panelcast.runtime import materialize, create_small_df
from tests.support import month_range, settings

pytestmark = pytest.mark.usefixtures("tiny_pieces")


@pytest.fixture(scope="module")
def skewed():
    """Return a skewed panel with half of the rows in one location, and most of those in one month."""
    rng = np.random.default_rng(1)
    periods = month_range("2020-01", 20)
    keys = [(f"small {i}", period) for i in range(150) for period in periods]
    keys += [("hot", period) for period in periods * 50] + [("hot", periods[7])] * 2000
    pdf = pd.DataFrame(keys, columns=["location", "time_period"])
    pdf = pdf.assign(
        row_id=rng.permutation(len(pdf)) ** 2, amount=rng.integers(-5, 9, len(pdf))
    )
    return pdf.sort_values(list(PANEL.columns), ignore_index=True)


def create_shuffled_df(spark, pdf):
    schema = "location STRING, time_period STRING, row_id BIGINT, amount BIGINT"
    return materialize(
        create_small_df(
            spark, pdf.sample(frac=1, random_state=2).to_dict("records"), schema
        ),
        "rows",
    )


def collect_in_panel_order(df, column):
    return list(df.toPandas().sort_values(list(PANEL.columns))[column])


def test_skewed_series_is_split_into_small_blocks(spark, skewed):
    df = create_shuffled_df(spark, skewed)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        blocks = plan_blocks(df, PANEL)
    assert {boundary.location for boundary in blocks.cuts} == {"hot"}
    assert (
        blocks.label(df).groupBy(*blocks.keys).count().toPandas()["count"].max()
        < len(skewed) / 25
    )


def test_balanced_series_are_not_split(spark, skewed):
    assert (
        plan_blocks(
            create_shuffled_df(spark, skewed[skewed.location != "hot"]), PANEL
        ).cuts
        == ()
    )


def test_running_totals(spark, skewed):
    totals_df = running_total(
        create_shuffled_df(spark, skewed), PANEL, "amount", "total"
    )
    assert collect_in_panel_order(totals_df, "total") == list(
        skewed.groupby("location").amount.cumsum()
    )


def test_global_row_numbering_with_hundreds_of_blocks(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "90"}):
        numbered_df = number_rows(
            create_shuffled_df(spark, skewed), PANEL.end_to_end(), "position"
        )
    assert collect_in_panel_order(numbered_df, "position") == list(
        range(1, len(skewed) + 1)
    )


def test_sort_and_number_uses_single_shuffle(spark, skewed, capsys):
    numbered_df = sort_and_number(
        create_shuffled_df(spark, skewed), PANEL, "overall", "within"
    )
    numbered_df.explain()
    main_plan = capsys.readouterr().out.split("BroadcastExchange")[0]
    assert (main_plan.count("Exchange "), main_plan.count("- Sort ")) == (1, 1)
    result = numbered_df.toPandas()
    assert list(result.row_id) == list(skewed.row_id)
    assert list(result.overall) == list(skewed.index + 1)
    assert list(result.within) == list(skewed.groupby("location").cumcount() + 1)


@pytest.mark.parametrize("position", [1, 2345, 6000])
def test_row_at_returns_row_at_position(spark, skewed, position):
    assert (
        row_at(create_shuffled_df(spark, skewed), PANEL.columns, position).row_id
        == skewed.row_id[position - 1]
    )


def test_mark_last_spans_multiple_blocks(spark, skewed):
    df = create_shuffled_df(spark, skewed)
    blocks = plan_blocks(df, PANEL)
    flagged_df = mark_last(blocks.label(df).where("amount = 8"), blocks, 70, "is_last")
    assert collect_in_panel_order(flagged_df, "is_last") == list(
        skewed.query("amount == 8").groupby("location").cumcount(False) < 70
    )


@pytest.mark.parametrize("size", [1, 2, 20_001])
def test_exact_medians(spark, size):
    rng = np.random.default_rng(size)
    values = rng.lognormal(size=size)
    columns = {
        "spread": values,
        "tied": rng.integers(0, 3, size).astype(float),
        "holed": np.where(np.arange(size) % 3 == 1, np.nan, values),
        "unbounded": np.where(np.arange(size) % 3 == 1, np.inf, values),
        "absent": np.full(size, np.nan),
    }
    pdf = pd.DataFrame(columns)
    records = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    df = create_small_df(
        spark, records, ", ".join(f"{name} DOUBLE" for name in columns)
    )
    assert exact_medians(df, list(columns)) == (
        *pdf.drop(columns="absent").median(),
        None,
    )
