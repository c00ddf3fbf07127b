"""Streaming ingestion of uploaded CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.latest import LatestRecordRule
from panelcast.plans.updates import Store, upsert
from panelcast.runtime import run_concurrently
from panelcast.schema import PANEL_KEY
from panelcast.sources.batch_table import BatchTable
from panelcast.sources.uploads import read_uploads
from panelcast.streaming.feeds import UPLOAD_SCHEMA, Feed

_LATEST_LINE = LatestRecordRule(
    ("file_kind", *PANEL_KEY), ("received_at", "file_id", "line_no")
)


def latest_lines_table(store: Store) -> BatchTable:
    """Return the table that ``start_uploads_stream`` upserts into."""
    return store.table("lines", _LATEST_LINE.keys, by_year=True)


def start_uploads_stream(feed: Feed, store: Store) -> StreamingQuery:
    """Upsert the most recently uploaded line per file kind, location and month, regardless of arrival order."""
    table = latest_lines_table(store)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        lines, rejected = read_uploads(batch_df)
        upsert_lines = partial(
            upsert, table, _LATEST_LINE, _LATEST_LINE.reduce(lines), batch_id
        )
        run_concurrently(
            store.spark,
            upsert_lines,
            partial(store.quarantine.write, rejected, batch_id),
        )

    return feed.start(store.spark, UPLOAD_SCHEMA, store.folder, process_batch)
