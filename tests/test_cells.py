"""Test parsing of numbers, months and CSV fields from text. All malformed inputs are synthetic."""

import csv
import io
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from panelcast.functions.cells import parse_number
from panelcast.functions.csv_text import split_fields, unquote
from panelcast.functions.periods import (
    format_period,
    is_period,
    month_index,
    parse_month_label,
    parse_period,
)
from panelcast.functions.sql import double, text
from panelcast.functions.target import invert_target
from panelcast.operators.ingest import parse_future, parse_history
from panelcast.runtime import create_small_df
from tests.awkward import INVALID_PERIODS, INVALID_CELLS
from tests.support import settings

FEW_LARGE_EXAMPLES = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, cells, cell_type="STRING"):
    df = create_small_df(spark, ({"cell": cell} for cell in cells), f"cell {cell_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_handles_valid_and_invalid_input(spark, ansi):
    numbers = {
        "7": 7,
        "-1": -1,
        "+2": 2,
        ".5": 0.5,
        "5.": 5,
        "8.25e0": 8.25,
        " 1E-2 ": 0.01,
        "007": 7,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_number("cell"), numbers) == list(numbers.values())
        assert set(evaluate(spark, parse_number("cell"), INVALID_CELLS)) == {None}


@FEW_LARGE_EXAMPLES
@given(st.lists(st.text("0123456789.eE+- dx", max_size=5), min_size=100, max_size=200))
def test_parse_number_matches_python(spark, cells):
    def parse(cell):
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell.strip(" ")
        )
        return float(cell) if is_decimal and math.isfinite(float(cell)) else None

    assert evaluate(spark, parse_number("cell"), cells) == list(map(parse, cells))


def test_period_parsing_and_arithmetic(spark):
    month_expr = f"if({is_period('cell')}, {parse_period('cell')}, NULL)"
    valid_periods = {
        "1900-01": "1900-01",
        " 2099-12 ": "2099-12",
        "2020-02-29": "2020-02",
        "  2021-11-30": "2021-11",
    }
    assert evaluate(spark, month_expr, valid_periods) == list(valid_periods.values())
    assert set(
        evaluate(
            spark,
            month_expr,
            [*INVALID_PERIODS, "1900-02-29", "2100-01", "2020-00", "2020-01-00"],
        )
    ) == {None}
    next_month_expr = format_period(f"{month_index('cell')} + 1")
    assert evaluate(spark, next_month_expr, ["2019-12", "2020-01"]) == [
        "2020-01",
        "2020-02",
    ]


def test_parse_month_label_requires_full_month_and_year():
    assert [
        parse_month_label(label) for label in ("January 2022", "december_1999")
    ] == ["2022-01", "1999-12"]
    assert set(
        map(
            parse_month_label,
            ["Jan 2022", "jan_2024", "Total", "May 22", "May 2022 total"],
        )
    ) == {None}


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=4), min_size=2, max_size=4),
        min_size=30,
        max_size=60,
    )
)
def test_quoted_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    fields_expr = f"transform({split_fields('cell')}, field -> {unquote('field')})"
    assert evaluate(spark, fields_expr, buffer.getvalue().splitlines()) == records


def test_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'x"",' * 50_000 + '",2'
    assert evaluate(spark, unquote(f"{split_fields('cell')}[1]"), [line]) == [
        'x",' * 50_000
    ]


def test_sql_literals_round_trip(spark):
    numbers = [0.1 + 0.2, -1e-310, math.inf, None]
    strings = ["it's", "back\\slash\n", "${env:HOME}"]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(double, numbers), *map(text, strings))
            .first()
        )
        == numbers + strings
    )


def test_predictions_are_clipped_only_on_the_log_scale(spark):
    predictions = [-2.0, math.log(5), 1000.0, None, math.nan]
    assert evaluate(spark, invert_target("cell"), predictions, "DOUBLE") == [
        0,
        pytest.approx(4),
        None,
        None,
        None,
    ]
    assert evaluate(spark, invert_target("cell", None), predictions[:1], "DOUBLE") == [
        -2
    ]


def test_typed_columns_are_parsed_like_strings(spark):
    rows = [
        {
            "row_id": 1,
            "location": 7,
            "rainfall": math.nan,
            "population": 3,
            "note.1": "kept",
        }
    ]
    schema_prefix = "row_id BIGINT, location INT, rainfall DOUBLE, population INT, `note.1` STRING, time_period"
    for period, period_type in (
        (date(2020, 2, 29), "DATE"),
        (datetime(2020, 2, 3, 4), "TIMESTAMP_NTZ"),
    ):
        raw_df = create_small_df(
            spark, [rows[0] | {"time_period": period}], f"{schema_prefix} {period_type}"
        )
        assert tuple(parse_history(raw_df).kept.first()) == (
            1,
            "7",
            "2020-02",
            None,
            None,
            3.0,
            0.0,
        )
    future_df = parse_future(raw_df.drop("population")).kept
    assert (
        "population" not in future_df.columns and future_df.first()["note.1"] == "kept"
    )


def test_every_row_is_either_valid_or_rejected(spark, awkward_tables):
    raw_df = spark.read.parquet(awkward_tables.path("case_history"))
    valid_df, rejected_df = (df.toPandas() for df in parse_history(raw_df))
    assert sorted([*valid_df.row_id, *rejected_df.row_id]) == sorted(
        raw_df.toPandas().row_id
    )
    assert rejected_df.reject_reason.value_counts().to_dict() == {
        "bad_period": len(INVALID_PERIODS),
        "no_location": 2,
    }
