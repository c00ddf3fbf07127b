"""Split raw CSV files into records, each with its source file and line number.

Files are read as text lines, so large files are splittable regardless of content. ``quote_scan`` is only needed for files
with a line that ends inside a quoted field. Only those files and files with blank lines are shuffled.
"""

import csv
from collections import Counter
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from panelcast.functions.csv_text import (
    is_well_formed,
    parse_continuation_line,
    unclosed_field_index,
    strip_carriage_return,
)
from panelcast.functions.sql import to_aliased_columns, with_expressions
from panelcast.operators.series import (
    UNBOUNDED_FRAME,
    PRECEDING,
    Series,
    over,
    running_total,
)
from panelcast.runtime import materialize, create_small_df, estimate_num_tasks
from panelcast.sources.quote_scan import find_multiline_spans

# Headers are collected to the driver, and each distinct one adds a branch to the plan. Exceeding a limit is an error.
MAX_HEADERS = 1000
MAX_HEADER_LINES = 1000

# Shuffled records are numbered in blocks of ``NUMBERED_LINES`` lines, with several blocks per task.
NUMBERED_LINES = 16_384
LINES_PER_TASK = 250_000

_SPLIT_KEY = ("file", "split")
_IS_NON_BLANK = r"trim(' \t\r' FROM text) != ''"


class MalformedQuotingError(ValueError):
    """Raised when a line has an unclosed quote, or text immediately after a closing quote."""

    def __init__(self, file: str, line_no: int) -> None:
        super().__init__(f"Broken quoting in {file}, line {line_no}")
        self.file, self.line_no = file, line_no


@dataclass(frozen=True)
class CsvRecords:
    """CSV data records and the column names of each header ``layout``.

    ``rows`` has ``file``, ``line_no`` (the record's first line, 1-based), ``record_no`` (1-based across all files, in
    file name order), ``layout``, ``text`` and ``is_broken``. Blank lines are skipped.
    """

    rows: DataFrame
    headers: dict[int, list[str]]

    def require_sound(self) -> None:
        """Raise ``MalformedQuotingError`` for the first malformed line, if any."""
        if (
            first_malformed := self.rows.where("is_broken")
            .selectExpr("min(struct(file, line_no))")
            .first()[0]
        ):
            raise MalformedQuotingError(
                unquote(first_malformed.file), first_malformed.line_no
            )


def read_records(spark: SparkSession, path: str, line_sep: str = "\n") -> CsvRecords:
    """Read the CSV records at ``path`` in one pass. Supports LF and CRLF line endings, or bare CR if all files use it."""
    lines_df = spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS text",
        f"{unclosed_field_index('value')} AS opens",
    )
    lines_df = materialize(lines_df, "csv-lines")
    splits_df = materialize(_splits(lines_df), "csv-splits")
    layouts = _collect_layouts(splits_df)
    if bare_cr_files := [layout.example for layout in layouts if layout.header is None]:
        if len(bare_cr_files) < len(layouts):
            raise ValueError(
                f"The lines of {bare_cr_files[0]} end in a bare CR, unlike those of the files beside it"
            )
        return read_records(spark, path, "\r")
    headers = {
        layout.layout: _parse_column_names(lines_df, layout) for layout in layouts
    }

    numbered_df = with_expressions(
        lines_df.join(splits_df.drop("header"), list(_SPLIT_KEY)),
        {"line_no": "serial + line_offset"},
    )
    record_cols = (*_SPLIT_KEY, "line_no", "layout", "text")
    records_df = numbered_df.where("NOT is_tangled AND line_no > 1").selectExpr(
        *record_cols, "last_serial - serial AS records_after"
    )
    counts_df = splits_df.where("NOT is_tangled").selectExpr(
        *_SPLIT_KEY, "least(lines, last_serial + line_offset - 1) AS count"
    )
    if any(layout.is_tangled for layout in layouts):
        records_after_expr = (
            f"row_number() {over(_SPLIT_KEY, ['line_no DESC'])} - 1 AS records_after"
        )
        (line_count,) = splits_df.where("is_tangled").selectExpr("sum(lines)").first()
        merged_df = _merge_multiline_records(
            numbered_df.where("is_tangled"), headers, line_sep
        )
        merged_df = with_expressions(
            merged_df, {"split": f"line_no DIV {NUMBERED_LINES}"}
        )
        merged_df = merged_df.repartition(
            estimate_num_tasks(line_count, LINES_PER_TASK), *_SPLIT_KEY
        )
        merged_df = materialize(
            merged_df.selectExpr(*record_cols, records_after_expr), "csv-records"
        )
        records_df = records_df.union(merged_df)
        counts_df = counts_df.union(merged_df.groupBy(*_SPLIT_KEY).count())

    end_offsets_df = materialize(
        running_total(counts_df, Series((), _SPLIT_KEY), "count", "last_record"),
        "csv-ends",
    )
    result_df = records_df.join(end_offsets_df, list(_SPLIT_KEY)).selectExpr(
        "file",
        "line_no",
        "last_record - records_after AS record_no",
        "layout",
        f"{strip_carriage_return('text')} AS text",
    )
    return CsvRecords(
        with_expressions(result_df, {"is_broken": f"NOT {is_well_formed('text')}"}),
        headers,
    )


def _splits(lines_df: DataFrame) -> DataFrame:
    """Return one row per split, with file metadata and the ``line_offset`` that maps ``serial`` to a line number."""
    split_aggs = {
        "lines": "count(*)",
        "last_serial": "max(serial)",
        "is_tangled": f"bool_or(opens IS NOT NULL OR NOT {_IS_NON_BLANK})",
        "top": f"min(struct(serial, text, opens)) FILTER (WHERE {_IS_NON_BLANK})",
    }
    preceding_window, file_window = (
        over(["file"], ["split"], frame) for frame in (PRECEDING, UNBOUNDED_FRAME)
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(*to_aliased_columns(split_aggs))
    splits_df = with_expressions(
        splits_df,
        {
            "line_offset": f"coalesce(sum(lines) {preceding_window}, 0) + lines - last_serial"
        },
    )
    file_exprs = {
        "is_tangled": f"bool_or(is_tangled) {file_window}",
        "header_line": f"min(top.serial + line_offset) {file_window}",
        "top": f"first(top, true) {file_window}",
    }
    # A multiline header cannot be identified by its first line, so its file gets a separate layout.
    header_exprs = {
        "header": r"""if(top.text RLIKE '^(?:"[^"]*+"|[^"\r]++)*+\r.', NULL, top.text)""",
        "goes_on": "top.opens IS NOT NULL",
        "layout": "xxhash64(top.text, if(top.opens IS NULL, NULL, file))",
    }
    return with_expressions(
        with_expressions(splits_df, file_exprs).where("top IS NOT NULL"), header_exprs
    ).drop("top")


def _collect_layouts(splits_df: DataFrame) -> list[Row]:
    grouped = splits_df.groupBy(
        *to_aliased_columns({"layout": "if(header IS NULL, NULL, layout)"}),
        "header",
        "goes_on",
    )
    layout_aggs = {
        "example": "min(file)",
        "line_no": "min_by(header_line, file)",
        "is_tangled": "bool_or(is_tangled)",
    }
    layouts = (
        grouped.agg(*to_aliased_columns(layout_aggs))
        .orderBy("example")
        .limit(MAX_HEADERS + 1)
        .collect()
    )
    if len(layouts) > MAX_HEADERS:
        raise ValueError(f"The files have over {MAX_HEADERS} different headers")
    return layouts


def _parse_column_names(lines_df: DataFrame, layout: Row) -> list[str]:
    """Parse a header into column names. Duplicate names, and blank names after the first column, get an index suffix."""
    header_lines = [layout.header]
    if layout.goes_on:
        leading_rows = (
            lines_df.where(lines_df["file"] == layout.example)
            .orderBy("split", "serial")
            .limit(MAX_HEADER_LINES)
            .collect()
        )
        header_lines = (f"{row.text}\n" for row in leading_rows[layout.line_no - 1 :])
    try:
        names = next(csv.reader(header_lines, strict=True))
    except csv.Error as error:
        raise MalformedQuotingError(unquote(layout.example), layout.line_no) from error
    names = [f"_c{i}" if i and not name else name for i, name in enumerate(names)]
    name_counts = Counter(map(str.lower, names))
    return [
        f"{name}{i}" if name_counts[name.lower()] > 1 else name
        for i, name in enumerate(names)
    ]


def _merge_multiline_records(
    lines_df: DataFrame, headers: dict[int, list[str]], line_sep: str
) -> DataFrame:
    """Return one row per data record, with its first line number and the concatenated text of all its lines."""
    widths = (
        {"layout": layout, "width": len(names)} for layout, names in headers.items()
    )
    widths = create_small_df(
        lines_df.sparkSession, widths, "layout BIGINT, width INT"
    ).hint("broadcast")
    markers_df = lines_df.where("""contains(text, '"')""").join(widths, "layout")
    markers_df = markers_df.select(
        "file",
        "width",
        "line_no",
        "opens",
        *to_aliased_columns(parse_continuation_line("text")),
    )
    span_lines_df = find_multiline_spans(markers_df).selectExpr(
        "file", "first", "explode(sequence(first, last)) AS line_no"
    )
    span_lines_df = materialize(span_lines_df, "csv-spans")

    metadata_cols = ("split", "line_no", "layout", "header_line")
    record_aggs = {name: f"min({name})" for name in metadata_cols}
    record_aggs["text"] = (
        f"array_join(sort_array(collect_list(struct(line_no, text))).text, char({ord(line_sep)}))"
    )
    multiline_df = (
        lines_df.join(span_lines_df, ["file", "line_no"])
        .groupBy("file", "first")
        .agg(*to_aliased_columns(record_aggs))
        .drop("first")
    )
    single_line_df = (
        lines_df.join(span_lines_df, ["file", "line_no"], "left_anti")
        .where(_IS_NON_BLANK)
        .select(*multiline_df.columns)
    )
    return single_line_df.union(multiline_df).where("line_no > header_line")
