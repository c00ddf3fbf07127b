"""Parsing and validation of raw input. Invalid rows are quarantined with a reject reason, never dropped."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from panelcast.functions.cells import finite_or_null, is_non_empty, parse_number
from panelcast.functions.periods import is_period, month_of, parse_period, year_of
from panelcast.functions.sql import (
    to_aliased_columns,
    double,
    quoted,
    struct,
    text,
    with_expressions,
)
from panelcast.operators.series import PANEL, Series, number_rows
from panelcast.runtime import materialize
from panelcast.schema import (
    CLIMATE,
    COVARIATES,
    MEASURES,
    ORIGIN,
    EXTRA_FIELDS_FLAG,
    PANEL_KEY,
    ROW_KEY,
    TARGET,
    require_columns,
)

BROKEN_QUOTING = "broken_quoting"

# Maps the aliases expected by external tools to panel columns. "month" and "year" are derived from the period.
ADAPTERS = {
    "Cases": "disease_cases",
    "E": "population",
    "month": "month",
    "ID_year": "year",
    "ID_spat": "location",
    "rainsum": "rainfall",
    "meantemperature": "mean_temperature",
}


class ValidatedInput(NamedTuple):
    """Valid typed rows, and rejected raw rows with their ``reject_reason`` and ``ORIGIN``, if present."""

    kept: DataFrame
    rejected: DataFrame


def parse_numeric_column(raw_df: DataFrame, column: str) -> str:
    """Return SQL that converts a string or numeric column to a finite double. A missing column yields null."""
    if column not in raw_df.columns:
        return double(None)
    if isinstance(raw_df.schema[column].dataType, NumericType):
        return finite_or_null(f"double({quoted(column)})")
    return parse_number(f"string({quoted(column)})")


def period_text(raw_df: DataFrame) -> str:
    """Return SQL that casts ``time_period`` to a string, whether it is stored as a string, date or timestamp."""
    is_timestamp = isinstance(
        raw_df.schema["time_period"].dataType, (TimestampType, TimestampNTZType)
    )
    return "string(date(time_period))" if is_timestamp else "string(time_period)"


def row_checks(raw_df: DataFrame) -> dict[str, str]:
    """Return the SQL predicates that a valid panel row must satisfy, keyed by reject reason."""
    checks = (
        {"too_many_fields": f"NOT {EXTRA_FIELDS_FLAG}"}
        if EXTRA_FIELDS_FLAG in raw_df.columns
        else {}
    )
    if ORIGIN in raw_df.columns:
        checks |= {
            BROKEN_QUOTING: f"NOT {ORIGIN}.is_broken",
            "no_row_id": "row_id IS NOT NULL",
        }
    return checks | {
        "no_location": is_non_empty("string(location)"),
        "bad_period": is_period(period_text(raw_df)),
    }


def screen(
    raw_df: DataFrame, measures: Iterable[str], checks: Mapping[str, str] | None = None
) -> ValidatedInput:
    """Split the input into valid and rejected rows, parsing the key and ``measures`` of the valid ones.

    A valid row passes both ``row_checks`` and ``checks``, which maps reject reasons to required SQL predicates.
    The first failed check determines a row's reject reason.
    """
    checks = {**row_checks(raw_df), **(checks or {})}
    valid_df = with_expressions(
        raw_df.where(" AND ".join(checks.values())), _typed_columns(raw_df, measures)
    )
    rejected_df = with_expressions(
        raw_df, {"reject_reason": _first_reject_reason(checks)}
    ).where("reject_reason IS NOT NULL")
    return ValidatedInput(
        valid_df.drop(EXTRA_FIELDS_FLAG, ORIGIN), rejected_df.drop(EXTRA_FIELDS_FLAG)
    )


def _typed_columns(raw_df: DataFrame, measures: Iterable[str]) -> dict[str, str]:
    key_exprs = {
        "location": "string(location)",
        "time_period": parse_period(period_text(raw_df)),
    }
    return key_exprs | {name: parse_numeric_column(raw_df, name) for name in measures}


def _first_reject_reason(checks: Mapping[str, str]) -> str:
    clauses = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN {text(reason)}"
        for reason, predicate in checks.items()
    )
    return f"CASE {clauses} END"


def fill_target(df: DataFrame) -> DataFrame:
    """Fill null case counts with 0."""
    return with_expressions(df, {TARGET: f"coalesce({TARGET}, 0D)"})


def parse_history(raw_df: DataFrame) -> ValidatedInput:
    """Parse and validate the history. Missing covariates become null, and null or missing case counts become 0."""
    require_columns(raw_df, ROW_KEY, "history")
    valid_df, rejected_df = screen(raw_df, MEASURES)
    return ValidatedInput(
        fill_target(valid_df.select(*ROW_KEY, *MEASURES)), rejected_df
    )


def parse_and_store_history(raw_df: DataFrame) -> ValidatedInput:
    """Parse like ``parse_history``, materializing valid and rejected rows in a single pass for repeated reads."""
    require_columns(raw_df, ROW_KEY, "history")
    checked_df = with_expressions(
        raw_df, {"reject_reason": _first_reject_reason(row_checks(raw_df))}
    ).drop(EXTRA_FIELDS_FLAG)
    split_exprs = {
        "kept": f"if(reject_reason IS NULL, {struct({'row_id': 'row_id'} | _typed_columns(raw_df, MEASURES))}, NULL)",
        "rejected": "if(reject_reason IS NULL, NULL, struct(*))",
    }
    stored_df = materialize(
        checked_df.select(*to_aliased_columns(split_exprs)), "screened-history", "zstd"
    )
    valid_df, rejected_df = (
        stored_df.where(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in split_exprs
    )
    return ValidatedInput(
        fill_target(valid_df.select(*ROW_KEY, *MEASURES)), rejected_df
    )


def parse_future(raw_df: DataFrame) -> ValidatedInput:
    """Parse and validate the rows to forecast, keeping extra columns and dropping the target.

    A missing population column is not added, because forecasting treats a missing column differently from a null value.
    """
    require_columns(raw_df, ROW_KEY, "future")
    valid_df, rejected_df = screen(
        raw_df, COVARIATES if "population" in raw_df.columns else CLIMATE
    )
    return ValidatedInput(valid_df.drop(TARGET), rejected_df)


def parse_reports(raw_df: DataFrame) -> ValidatedInput:
    """Parse and validate case reports. Unlike history rows, reports with a null or negative count are rejected."""
    columns = ("report_id", *PANEL_KEY, TARGET, "received_at")
    require_columns(raw_df, columns, "report feed")
    cases = parse_numeric_column(raw_df, TARGET)
    valid_df, rejected_df = screen(
        raw_df,
        [TARGET],
        {"no_cases": f"{cases} IS NOT NULL", "negative_cases": f"{cases} >= 0"},
    )
    return ValidatedInput(valid_df.select(*columns), rejected_df)


def add_step_numbers(future_df: DataFrame, series: Series = PANEL) -> DataFrame:
    """Add ``step``, the 1-based row number within each series. Calendar gaps do not count as steps."""
    return with_expressions(
        number_rows(future_df, series, "step"), {"step": "int(step)"}
    )


def apply_adapters(
    panel_df: DataFrame, adapters: Mapping[str, str] = ADAPTERS
) -> DataFrame:
    """Add a copy of each source column under its alias."""
    date_parts = {"month": month_of("time_period"), "year": year_of("time_period")}
    return with_expressions(
        panel_df,
        {
            alias: date_parts.get(source, quoted(source))
            for alias, source in adapters.items()
        },
    )
