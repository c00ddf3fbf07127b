"""Find multiline CSV records using a prefix scan of the quote state.

A line that ends inside quotes starts a record only if later lines close the quotes properly and the total field count
matches the header. Otherwise only that line is malformed, and later lines are parsed independently. The state between
lines is therefore the *open records*: a map from each field count so far to the earliest start line that produces it.

Blocks of lines are scanned in parallel for both possible entry states: the block starts at a record boundary (``free``),
or its first lines continue an open record (``claimed``). A pass over the block summaries then resolves the actual state.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.runtime import materialize

BLOCK_LINES = 1 << 18

_INT_MAP_TYPE = pa.map_(pa.int64(), pa.int64())
_BLOCK_FIELDS = {"file": pa.string(), "block": pa.int64()}
_SUMMARY_FIELDS = {
    "width": pa.int64(),
    "gained": pa.int64(),
    "stop": pa.int64(),
    "closes": pa.bool_(),
}
_SUMMARY_FIELDS |= {"open_if_free": _INT_MAP_TYPE, "open_if_claimed": _INT_MAP_TYPE}
_SCAN_SCHEMA = pa.schema(
    _BLOCK_FIELDS
    | _SUMMARY_FIELDS
    | {"spans_if_free": _INT_MAP_TYPE, "spans_if_claimed": _INT_MAP_TYPE}
)
_CONTINUATION_SCHEMA = pa.schema(_BLOCK_FIELDS | {"claimant": pa.int64()})

# ``OpenRecords`` maps a field count to a start line. ``Spans`` maps a record's start line to its end line.
OpenRecords = dict[int, int]
Spans = dict[int, int]


class QuoteMarker(NamedTuple):
    """The parser state transition for a line that contains a quote.

    Parsed on its own, the line may end inside field number ``opens``. Parsed as a continuation, it adds ``gained``
    fields, and ``closes`` indicates whether it ends the record (true), is malformed (false) or ends inside quotes (null).
    """

    line_no: int
    opens: int | None
    gained: int
    closes: bool | None


def find_multiline_spans(markers_df: DataFrame) -> DataFrame:
    """Return multiline record spans (``file``, ``first``, ``last``) from ``QuoteMarker`` rows with ``file`` and ``width``."""

    def scan_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        file, block, num_columns = (part.as_py() for part in key)
        sorted_markers = list(
            map(
                QuoteMarker,
                *table.select(QuoteMarker._fields)
                .sort_by("line_no")
                .to_pydict()
                .values(),
            )
        )
        return pa.Table.from_pylist(
            [
                {
                    "file": file,
                    "block": block,
                    **summarize_block(sorted_markers, num_columns),
                }
            ],
            _SCAN_SCHEMA,
        )

    def scan_file(summaries: pa.Table) -> pa.Table:
        blocks = summaries.sort_by("block").to_pylist()
        return pa.Table.from_pylist(
            [
                block | {"claimant": start_line}
                for block, start_line in zip(
                    blocks, find_continued_record_starts(blocks)
                )
            ],
            _CONTINUATION_SCHEMA,
        )

    grouped = markers_df.selectExpr("*", f"line_no DIV {BLOCK_LINES} AS block").groupBy(
        "file", "block", "width"
    )
    blocks_df = materialize(
        grouped.applyInArrow(scan_block, from_arrow_schema(_SCAN_SCHEMA)),
        "quote-blocks",
    )
    continuations_df = (
        blocks_df.select(*_BLOCK_FIELDS, *_SUMMARY_FIELDS)
        .groupBy("file")
        .applyInArrow(scan_file, from_arrow_schema(_CONTINUATION_SCHEMA))
    )
    spans_expr = "if(claimant IS NULL, spans_if_free, map_concat(map(claimant, stop), spans_if_claimed))"
    return blocks_df.join(continuations_df, list(_BLOCK_FIELDS)).selectExpr(
        "file", f"explode({spans_expr}) AS (first, last)"
    )


def summarize_block(markers: Sequence[QuoteMarker], num_columns: int) -> dict[str, Any]:
    """Return a block's spans and open records per entry state, and the ``stop`` line where a continued record would end."""
    prefix_len = next(
        (i + 1 for i, marker in enumerate(markers) if marker.closes is not None),
        len(markers),
    )
    summary = {
        "width": num_columns,
        "gained": sum(marker.gained for marker in markers[:prefix_len]),
    }
    summary |= {
        "stop": markers[prefix_len - 1].line_no,
        "closes": markers[prefix_len - 1].closes,
    }
    for state, state_markers in (("free", markers), ("claimed", markers[prefix_len:])):
        summary[f"spans_if_{state}"], summary[f"open_if_{state}"] = _scan_quote_markers(
            state_markers, num_columns
        )
    return summary


def find_continued_record_starts(
    summaries: Iterable[Mapping[str, Any]],
) -> Iterator[int | None]:
    """For each block of a file in order, yield the start line of the earlier record that ends in it, or ``None``."""
    open_records: OpenRecords = {}
    for block in summaries:
        open_records = _extend_open_records(
            open_records, block["gained"], block["width"]
        )
        start_line = open_records.get(block["width"]) if block["closes"] else None
        yield start_line
        block_open_records = dict(
            block["open_if_free" if start_line is None else "open_if_claimed"]
        )
        open_records = (
            block_open_records | open_records
            if block["closes"] is None
            else block_open_records
        )


def _scan_quote_markers(
    markers: Iterable[QuoteMarker], num_columns: int
) -> tuple[Spans, OpenRecords]:
    spans: Spans = {}
    open_records: OpenRecords = {}
    for marker in markers:
        open_records = _extend_open_records(open_records, marker.gained, num_columns)
        start_line = open_records.get(num_columns) if marker.closes else None
        if marker.closes is not None:
            open_records = {}
        if start_line is not None:
            spans[start_line] = marker.line_no
        elif marker.opens is not None:
            open_records.setdefault(marker.opens, marker.line_no)
    return spans, open_records


def _extend_open_records(
    open_records: OpenRecords, added_fields: int, num_columns: int
) -> OpenRecords:
    return {
        count + added_fields: start_line
        for count, start_line in open_records.items()
        if count + added_fields <= num_columns
    }
