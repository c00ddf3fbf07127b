"""Streaming monthly aggregations of case reports.

A revision replaces an earlier count, so the months affected by a batch are recomputed from the current actuals.
Applying deltas instead would make rounding errors depend on arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.sql import to_aliased_columns
from panelcast.operators.evaluation import errors_by, match_forecasts_to_actuals
from panelcast.plans.updates import ActualsStore
from panelcast.schema import TARGET
from panelcast.sources.batch_table import BatchTable, Months
from panelcast.streaming.feeds import REPORT_SCHEMA, Feed


def monthly_metrics_table(store: ActualsStore) -> BatchTable:
    """Return the output table for this module's streams, with one row per month."""
    return store.table("monthly", ("time_period",))


def _start_report_stream(
    feed: Feed, store: ActualsStore, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        store.merge_reports(batch_df, batch_id)
        changes = store.actuals.changes(batch_id)
        actuals = store.actuals.read(changes.schema, months=Months.of(changes))
        monthly_metrics_table(store).write(aggregate_fn(actuals), batch_id)

    return feed.start(store.spark, REPORT_SCHEMA, store.folder, process_batch)


def start_totals_stream(feed: Feed, store: ActualsStore) -> StreamingQuery:
    """Start a stream of monthly totals: distinct reports, late reports, reporting locations and current cases."""
    agg_exprs = {
        "reports": "sum(reports)",
        "late_reports": "sum(late_reports)",
        "locations": "count(*)",
        "total_cases": f"sum({TARGET})",
    }
    return _start_report_stream(
        feed,
        store,
        lambda actuals: actuals.groupBy("time_period").agg(
            *to_aliased_columns(agg_exprs)
        ),
    )


def start_accuracy_stream(
    feed: Feed, store: ActualsStore, forecasts: DataFrame
) -> StreamingQuery:
    """Start a stream of monthly error metrics for stored ``forecasts`` against the current actuals."""
    return _start_report_stream(
        feed,
        store,
        lambda actuals: errors_by(
            match_forecasts_to_actuals(forecasts, actuals), "time_period"
        ),
    )
