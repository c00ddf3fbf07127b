"""Streaming inference on incoming future rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.models.model import Model
from panelcast.operators.forecast import forecast_direct
from panelcast.operators.ingest import parse_future
from panelcast.plans.updates import Store
from panelcast.runtime import run_concurrently
from panelcast.schema import ROW_KEY
from panelcast.sources.batch_table import BatchTable
from panelcast.streaming.feeds import FUTURE_SCHEMA, Feed


def direct_forecasts_table(store: Store) -> BatchTable:
    """Return the table that ``forecast_on_arrival`` appends to."""
    return store.table("forecasts")


def forecast_on_arrival(feed: Feed, store: Store, model: Model) -> StreamingQuery:
    """Start a stateless, shuffle-free stream that forecasts each raw future row with a standalone estimator."""
    if model.is_bundle:
        raise ValueError(
            f"Model {model.name} needs a history; only a bare estimator can forecast rows one by one"
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        future, rejected = parse_future(batch_df)
        forecasts = forecast_direct(future, model).select(*ROW_KEY, "sample_0")
        run_concurrently(
            store.spark,
            partial(direct_forecasts_table(store).write, forecasts, batch_id),
            partial(store.quarantine.write, rejected, batch_id),
        )

    return feed.start(store.spark, FUTURE_SCHEMA, store.folder, process_batch)
