"""Deduplication to the latest record per key, handling duplicate, revised and late-arriving rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelcast.functions.sql import to_aliased_columns, struct, with_expressions
from panelcast.schema import MEASURES, PANEL_KEY

# A report is late if it arrives this many days or more after its month has ended.
LATE_AFTER_DAYS = 30


@dataclass(frozen=True)
class LatestRecordRule:
    """Deduplication rule that keeps the entire latest row by ``order`` for each key and sums ``counters``.

    Nulls in ``order`` sort lowest. The rule is associative, so the result is independent of batching and arrival
    order. Spark applies it as a map-side partial aggregation, so hot keys do not cause skew.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    counters: tuple[str, ...] = ()

    def reduce(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key."""
        payload_columns = [
            name
            for name in df.columns
            if name not in (*self.keys, *self.order, *self.counters)
        ]
        agg_exprs = {"_winner": f"max({struct([*self.order, *payload_columns])})"}
        agg_exprs |= {name: f"sum({name})" for name in self.counters}
        return (
            df.groupBy(*self.keys)
            .agg(*to_aliased_columns(agg_exprs))
            .select(*self.keys, "_winner.*", *self.counters)
        )

    def merge(self, updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return the row to upsert for each key in the deduplicated ``updates_df``.

        Stored rows with other keys are scanned but not aggregated or returned.
        """
        return self.reduce(
            updates_df.unionByName(
                stored_df.join(updates_df, list(self.keys), "left_semi")
            )
        )


def deduplicate_history(history_df: DataFrame) -> DataFrame:
    """Return the last row by ``row_id`` per location and month of a typed history, with a ``versions`` count."""
    agg_exprs = {
        "row_id": "max(row_id)",
        **{name: f"max_by({name}, row_id)" for name in MEASURES},
        "versions": "count(*)",
    }
    return history_df.groupBy(*PANEL_KEY).agg(*to_aliased_columns(agg_exprs))


CURRENT_REPORT = LatestRecordRule(
    PANEL_KEY, ("received_at", "report_id"), ("reports", "late_reports")
)


def count_reports(distinct_reports_df: DataFrame) -> DataFrame:
    """Return the latest report per location and month, with total and late report counts."""
    deadline = (
        f"date_add(add_months(date(concat(time_period, '-01')), 1), {LATE_AFTER_DAYS})"
    )
    counter_exprs = {
        "reports": "1L",
        "late_reports": f"bigint(date(received_at) >= {deadline})",
    }
    return CURRENT_REPORT.reduce(with_expressions(distinct_reports_df, counter_exprs))


def get_latest_actuals(reports_df: DataFrame) -> DataFrame:
    """Return the observed cases from the latest report per location and month. Duplicate deliveries have no effect."""
    return LatestRecordRule(CURRENT_REPORT.keys, CURRENT_REPORT.order).reduce(
        reports_df
    )
