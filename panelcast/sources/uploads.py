"""Read and validate uploaded CSV files, stored one file per row, each with its own header.

Headers are resolved once per file and lines are exploded in the same stage, so reading needs no shuffle.
"""

from pyspark.sql import DataFrame

from panelcast.functions.csv_text import split_fields, unquote
from panelcast.functions.periods import parse_period
from panelcast.functions.sql import to_aliased_columns, inline, text, with_expressions
from panelcast.operators.ingest import ValidatedInput, row_checks, screen
from panelcast.schema import (
    INDEX_HEADERS,
    MEASURES,
    EXTRA_FIELDS_FLAG,
    PANEL_COLUMNS,
    PANEL_KEY,
    TARGET,
)

HISTORY, FUTURE = "history", "future"

_FILE_COLUMNS = ("file_id", "file_kind", "received_at")


def _string_array_sql(values) -> str:
    return f"array({', '.join(map(text, values))})"


def _with_header(files: DataFrame) -> DataFrame:
    first_line_sql = (
        r"regexp_extract(csv_text, r'(?s)\A\x{FEFF}?+(.*?)(?:\r?\n|\z)', 1)"
    )
    column_names_sql = f"transform({split_fields('header')}, name -> {unquote('name')})"
    files = with_expressions(files, {"header": first_line_sql})
    return with_expressions(
        files, {"header": f"if(header = '', array(), {column_names_sql})"}
    )


def _parse_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header, with the panel columns as strings."""
    column_index_exprs = [
        f"int(array_position(header, {text(name)})) - 1 AS {name}"
        for name in PANEL_COLUMNS
    ]
    lines = (
        _with_header(files)
        .selectExpr(
            *_FILE_COLUMNS, "csv_text", "size(header) AS width", *column_index_exprs
        )
        .selectExpr("*", r"posexplode(split(csv_text, r'\r?\n')) AS (line_index, line)")
        .where("line_index > 0 AND line != ''")
        .selectExpr("*", f"{split_fields('line')} AS fields")
    )
    field_exprs = {name: unquote(f"get(fields, {name})") for name in PANEL_COLUMNS} | {
        EXTRA_FIELDS_FLAG: "size(fields) > width"
    }
    # Emit fields through a generator to block predicate pushdown; otherwise each later filter would re-split the line.
    return lines.selectExpr(
        *_FILE_COLUMNS,
        "line_index + 1 AS line_no",
        "line",
        "population >= 0 AS has_population",
        inline([field_exprs]),
    )


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the uploads of the given ``kind``, either ``HISTORY`` or ``FUTURE``."""
    return files.where(f"file_kind = {text(kind)}")


def read_uploads(files: DataFrame) -> ValidatedInput:
    """Parse all files into typed valid rows, and rejected rows with file ID, line number, raw text and reason.

    Columns are matched by exact name. Absent columns and fields missing from short lines are read as null.
    """
    valid, rejected = screen(_parse_data_lines(files), MEASURES)
    return ValidatedInput(
        valid.select(
            *_FILE_COLUMNS, "line_no", "has_population", *PANEL_KEY, *MEASURES
        ),
        rejected.select("file_id", "line_no", "line", "reject_reason"),
    )


def check_uploads(files: DataFrame) -> DataFrame:
    """Return one validation row per file, reporting missing or extra columns, rejected lines and duplicate keys."""
    future_columns_sql = _string_array_sql(
        name for name in PANEL_COLUMNS if name != TARGET
    )
    required_sql = f"if(file_kind = {text(HISTORY)}, {_string_array_sql(PANEL_COLUMNS)}, {future_columns_sql})"
    allowed_sql = _string_array_sql((*PANEL_COLUMNS, *INDEX_HEADERS))
    header_checks = _with_header(files).selectExpr(
        "file_id",
        "file_kind",
        f"array_join(sort_array(array_except({required_sql}, header)), ',') AS missing_columns",
        f"array_join(sort_array(array_except(header, {allowed_sql})), ',') AS extra_columns",
        f"arrays_overlap(header, {_string_array_sql(INDEX_HEADERS)}) AS has_index_column",
    )
    lines = _parse_data_lines(files)
    accepted_sql = " AND ".join(row_checks(lines).values())
    count_exprs = {
        "data_lines": "sum(count)",
        "rejected_lines": "sum(if(accepted, 0, count))",
        "repeated_keys": "count_if(accepted AND count > 1)",
    }
    counts_per_file = (
        lines.selectExpr(
            "file_id",
            "location",
            f"{parse_period('time_period')} AS month",
            f"{accepted_sql} AS accepted",
        )
        .groupBy("file_id", "location", "month", "accepted")
        .count()
        .groupBy("file_id")
        .agg(*to_aliased_columns(count_exprs))
    )
    summary = with_expressions(
        header_checks.join(counts_per_file, "file_id", "left"),
        {name: f"coalesce({name}, 0)" for name in count_exprs},
    )
    no_errors_sql = "missing_columns = '' AND extra_columns = '' AND rejected_lines = 0 AND repeated_keys = 0"
    return with_expressions(
        summary, {"is_valid": f"data_lines > 0 AND {no_errors_sql}"}
    )
