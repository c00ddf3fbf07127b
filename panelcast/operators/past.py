"""Fixed-width lookback state for a time series.

The *past* of a row is its lookback state: the count, lag values and moments of the preceding rows. Features are
computed from this state alone. Training needs it for every row (``with_past``); forecasting needs it once per series,
after the last observed row (``summarize_series``).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.arithmetic import (
    NUMPY_BACKEND,
    SQL_BACKEND,
    Arithmetic,
    Term,
    Value,
    terms,
)
from panelcast.functions.moments import (
    Moments,
    aggregate_moments,
    moment_column_names,
    moments_from_columns,
)
from panelcast.functions.sql import to_aliased_columns, struct, with_expressions
from panelcast.operators.series import PRECEDING, Blocks, Series, last_rows

PRIOR_ROWS = "prior_rows"


def lag_name(measure: str, offset: int) -> str:
    """Return the column name for ``measure`` lagged by ``offset`` rows."""
    return f"{measure}__lag{offset}"


@dataclass(frozen=True)
class Lookback:
    """The state to track: ``depths`` lags per measure, and running moments for the measures in ``running``."""

    depths: Mapping[str, int]
    running: tuple[str, ...]

    @property
    def depth(self) -> int:
        """The number of trailing rows needed to compute every lag."""
        return max(self.depths.values(), default=1)

    @property
    def lags(self) -> list[tuple[str, int]]:
        """All tracked ``(measure, offset)`` pairs."""
        return [
            (measure, offset)
            for measure, depth in self.depths.items()
            for offset in range(1, depth + 1)
        ]

    @property
    def totals(self) -> list[str]:
        """The names of the state columns that aggregate all preceding rows."""
        return [
            PRIOR_ROWS,
            *(
                name
                for measure in self.running
                for name in moment_column_names(measure)
            ),
        ]

    @property
    def columns(self) -> list[str]:
        """The names of all lookback state columns."""
        return [*self.totals, *(lag_name(*lag) for lag in self.lags)]

    def advance(
        self, row: Mapping[str, Value], backend: Arithmetic
    ) -> dict[str, Value]:
        """Compute the next row's lookback state from this row's state and measures."""
        state = {PRIOR_ROWS: row[PRIOR_ROWS] + 1}
        for measure, offset in self.lags:
            state[lag_name(measure, offset)] = row[
                measure if offset == 1 else lag_name(measure, offset - 1)
            ]
        for measure in self.running:
            state |= (
                Moments.read(row, measure)
                .merge(Moments.of_value(row[measure], backend), backend)
                .named(measure)
            )
        return state

    def along(
        self, initial_state: Mapping[str, np.ndarray], rows: Mapping[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute lookback states for consecutive ``rows`` of one series, bit-identical to repeated ``advance``."""
        row_count = len(next(iter(rows.values())))

        def exclusive_cumsum(initial: np.ndarray, increments: np.ndarray) -> np.ndarray:
            return np.concatenate([initial, increments[:-1]]).cumsum()

        states = {PRIOR_ROWS: initial_state[PRIOR_ROWS] + np.arange(row_count)}
        for measure, offset in self.lags:
            prev_lag = (
                rows[measure] if offset == 1 else states[lag_name(measure, offset - 1)]
            )
            states[lag_name(measure, offset)] = np.concatenate(
                [initial_state[lag_name(measure, offset)], prev_lag[:-1]]
            )
        for measure in self.running:
            start = Moments.read(initial_state, measure)
            per_row = Moments.of_value(rows[measure], NUMPY_BACKEND)
            prior = Moments(
                exclusive_cumsum(start.size, per_row.size),
                exclusive_cumsum(start.total, per_row.total),
                0.0,
            )
            scatter = exclusive_cumsum(
                start.scatter, prior.scatter_between(per_row, NUMPY_BACKEND)
            )
            states |= prior._replace(scatter=scatter).named(measure)
        return states


def _latest(array_expr: str, lookback: Lookback) -> str:
    return f"slice(sort_array({array_expr}, false), 1, {lookback.depth})"


def _merge_totals(summary_col: str, lookback: Lookback) -> dict[str, str]:
    """Build expressions that merge a row's totals with those in the nullable struct ``summary_col``."""
    current = terms(lookback.totals)
    other = terms(lookback.totals, inside=summary_col)
    totals = {PRIOR_ROWS: current[PRIOR_ROWS] + other[PRIOR_ROWS]}
    for measure in lookback.running:
        totals |= (
            Moments.read(current, measure)
            .merge(Moments.read(other, measure), SQL_BACKEND)
            .named(measure)
        )
    return {name: f"coalesce({total}, {name})" for name, total in totals.items()}


def total_aggregates(lookback: Lookback, over_clause: str = "") -> dict[str, str]:
    """Build the row count and moment aggregates, per group or over the window in ``over_clause``."""
    totals = {PRIOR_ROWS: f"count(*) {over_clause}"}
    for measure in lookback.running:
        totals |= aggregate_moments(measure, over_clause).named(measure)
    return totals


def summarize_series(rows: DataFrame, series: Series, lookback: Lookback) -> DataFrame:
    """Return one row per series with its totals and ``tail``, an array of its latest rows, newest first.

    Both sides of the join are reduced before the shuffle, so long series do not cause skew.
    """
    totals_df = rows.groupBy(*series.keys).agg(
        *to_aliased_columns(total_aggregates(lookback))
    )
    tail = _latest(
        f"collect_list({struct([*series.order, *lookback.depths])})", lookback
    )
    tails_df = (
        last_rows(rows, series, lookback.depth)
        .groupBy(*series.keys)
        .agg(*to_aliased_columns({"tail": tail}))
    )
    return totals_df.join(tails_df.hint("merge"), list(series.keys))


def merge_summaries(
    new_df: DataFrame, stored_df: DataFrame, series: Series, lookback: Lookback
) -> DataFrame:
    """Merge each new series summary with its stored summary, if any. Their rows may interleave in time."""
    packed_df = stored_df.selectExpr(
        *series.keys, f"{struct([*lookback.totals, 'tail'])} AS _stored"
    )
    tail = f"coalesce({_latest('concat(tail, _stored.tail)', lookback)}, tail)"
    joined_df = new_df.join(packed_df, list(series.keys), "left")
    return with_expressions(
        joined_df, {"tail": tail, **_merge_totals("_stored", lookback)}
    ).drop("_stored")


def past_after_summary(lookback: Lookback) -> dict[str, str]:
    """Build expressions for the lookback state of the first row after a series summary."""
    lags = {
        lag_name(measure, offset): f"get(tail, {offset - 1}).{measure}"
        for measure, offset in lookback.lags
    }
    return {name: f"double({name})" for name in lookback.totals} | lags


def with_past(labelled_df: DataFrame, blocks: Blocks, lookback: Lookback) -> DataFrame:
    """Add the lookback state to every row, using one shuffle and one sort of the table."""
    lags = {
        lag_name(name, offset): f"lag({name}, {offset}) {blocks.over_rows()}"
        for name, offset in lookback.lags
    }
    rows = with_expressions(
        blocks.deal_out(labelled_df),
        total_aggregates(lookback, blocks.over_rows(PRECEDING)) | lags,
    )
    if not blocks.cuts:
        return rows
    state = _merge_totals("_before", lookback)
    for measure, offset in lookback.lags:
        name = lag_name(measure, offset)
        state[name] = (
            f"if({PRIOR_ROWS} < {offset}, get(_before.tail, int({offset - 1} - {PRIOR_ROWS})).{measure}, {name})"
        )
    rows = blocks.attach(
        rows, _preceding_block_summaries(labelled_df, blocks, lookback)
    )
    return with_expressions(rows, state).drop("_before")


def extend_past(initial_state_col: str, lookback: Lookback) -> dict[str, str]:
    """Build expressions that extend lookback state computed over a slice of a series to its full history.

    ``initial_state_col`` is a struct column holding the full lookback state of the slice's first row.
    """
    state = _merge_totals(initial_state_col, lookback)
    for measure, offset in lookback.lags:
        name = lag_name(measure, offset)
        initial_lags = ", ".join(
            f"{initial_state_col}.{lag_name(measure, lag)}"
            for lag in range(offset, 0, -1)
        )
        state[name] = (
            f"if({PRIOR_ROWS} < {offset}, get(array({initial_lags}), int({PRIOR_ROWS})), {name})"
        )
    return state


def _preceding_block_summaries(
    labelled_df: DataFrame, blocks: Blocks, lookback: Lookback
) -> DataFrame:
    """For each block after the first in a split series, summarize all preceding blocks."""
    summaries_df = summarize_series(
        labelled_df.where(blocks.is_cut),
        Series(tuple(blocks.keys), blocks.series.order),
        lookback,
    )
    tail_window = blocks.over_blocks(
        f"ROWS BETWEEN {lookback.depth} PRECEDING AND 1 PRECEDING"
    )
    preceding = {
        name: Term(f"sum({name}) {blocks.over_blocks()}") for name in lookback.totals
    }
    preceding["tail"] = _latest(f"flatten(collect_list(tail) {tail_window})", lookback)
    # Scatter is additive across blocks once each block includes its between-group term against the preceding blocks.
    increments = {}
    for measure in lookback.running:
        block_moments = moments_from_columns(measure)
        between_scatter = block_moments.scatter_between(
            Moments.read(preceding, measure), SQL_BACKEND
        )
        increments[str(block_moments.scatter)] = block_moments.scatter + between_scatter
    return (
        with_expressions(summaries_df, increments)
        .selectExpr(*blocks.keys, f"{struct(preceding)} AS _before")
        .where(f"_before.{PRIOR_ROWS} IS NOT NULL")
    )
