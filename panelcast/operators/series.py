"""Skew-resistant window operations on ordered series.

A window partitioned by location sends all of a location's rows to one task, and a single location can hold a third of
the table. Long series are therefore split into blocks of roughly equal size. Windows run per block, and values needed
from neighbouring blocks come from a lookup table with one row per cut point. Short series are not split, and a table
with no long series uses a plain window.
"""

import math
import operator
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelcast.functions.sql import nested_literal, with_expressions
from panelcast.runtime import materialize, get_shuffle_partitions

BLOCK = "_block"

# Session config: the approximate minimum block size, in rows, that justifies the extra pass.
MIN_BLOCK_ROWS = "spark.panelcast.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000

# A series without partition keys has no other source of parallelism, so its blocks may be smaller by this factor.
KEYLESS_GRANULARITY = 16

# Approximate maximum rows per sort task, sized to fit in memory even with all feature columns.
ROWS_PER_SORT_TASK = 500_000

# These bound the size of the sample used to choose cut points, and of every broadcast lookup table.
MAX_BLOCKS = 25_000
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 32

# Number of cut points probed per pass when searching for a row by position.
CUTS_PER_PASS = 12

# Number of hash buckets in a broadcast lookup table, regardless of the number of series.
SERIES_BUCKETS = 1 << 19

# Spark adds the partition index to the seed, so independent random draws need seeds that are far apart.
SAMPLE_SEED, SLOT_SEED = 0, 1 << 30

PRECEDING = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {', '.join(order)} {frame})"


@dataclass(frozen=True)
class Series:
    """The partition keys and sort order of a series. Columns must be non-null, and ``order`` must have no ties."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The full sort key: partition keys followed by ordering columns."""
        return (*self.keys, *self.order)

    def bucket(self, count: int = SERIES_BUCKETS) -> str:
        """Return a SQL expression that hashes the series keys into one of ``count`` buckets."""
        return f"pmod(xxhash64({', '.join(self.keys) or 0}), {count:d})"

    def within(self, *keys: str) -> "Series":
        """Return a copy that is also partitioned by ``keys``."""
        return Series((*keys, *self.keys), self.order)

    def end_to_end(self) -> "Series":
        """Return one unpartitioned series that concatenates all series in key order."""
        return Series((), self.columns)


PANEL = Series(("location",), ("time_period", "row_id"))


@dataclass(frozen=True)
class Blocks:
    """The cut points that split a table's long series into blocks. They affect task balance but not results.

    ``tasks`` is set when the session's shuffle partitions are too few to sort the table without spilling.
    """

    series: Series
    cuts: tuple[Row, ...]
    tasks: int | None = None

    @property
    def keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.series.keys, BLOCK] if self.cuts else list(self.series.keys)

    def over_rows(self, frame: str = "") -> str:
        """Build a window clause over the rows of each block."""
        return over(self.keys, self.series.order, frame)

    def over_blocks(self, frame: str = PRECEDING, direction: str = "ASC") -> str:
        """Build a window clause over the blocks of each series, for use on a per-block lookup table."""
        return over(self.series.keys, [f"{BLOCK} {direction}"], frame)

    @cached_property
    def is_cut(self) -> Column:
        """A predicate matching the rows of every split series. It can be pushed down to Parquet scans."""
        predicates = (
            F.col(key).isin(sorted({cut[key] for cut in self.cuts}))
            for key in self.series.keys
        )
        return reduce(operator.and_, predicates, F.lit(True))

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's block id, found by binary search over the cut points."""
        if not self.cuts:
            return rows
        sort_key = F.struct(*self.series.columns)
        key_schema = StructType([rows.schema[name] for name in self.series.columns])
        cuts = nested_literal(
            [cut.asDict() for cut in self.cuts], ArrayType(key_schema)
        )
        strides = nested_literal(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))],
            "array<int>",
        )

        def advance(index: Column, stride: Column) -> Column:
            probe = index + stride
            return F.when(F.try_element_at(cuts, probe) <= sort_key, probe).otherwise(
                index
            )

        return rows.withColumn(
            BLOCK,
            F.when(self.is_cut, F.aggregate(strides, F.lit(0), advance)).otherwise(0),
        )

    def deal_out(self, block_df: DataFrame) -> DataFrame:
        """Repartition by block. A window alone would not shuffle rows that are already partitioned by series."""
        if self.tasks and self.keys:
            return block_df.repartition(self.tasks, *self.keys)
        return block_df.repartition(*self.keys) if self.cuts else block_df

    def copy_to_blocks(self, per_series: DataFrame, block_df: DataFrame) -> DataFrame:
        """Replicate each series' row for each of its blocks in ``block_df``, so the two can be joined by block."""
        if not self.cuts:
            return per_series
        block_ids = block_df.where(self.is_cut).select(*self.keys).distinct()
        return per_series.join(
            F.broadcast(block_ids), list(self.series.keys), "left"
        ).fillna({BLOCK: 0})

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Broadcast-join a lookup table by block. It has at most one row per cut, so fewer than ``MAX_BLOCKS``."""
        return rows.join(F.broadcast(lookup_df), self.keys, "left")


def plan_blocks(rows: DataFrame, series: Series) -> Blocks:
    """Choose cut points from a bounded-size sample, taken in one pass over the sort columns."""
    spark = rows.sparkSession
    min_block_rows = int(spark.conf.get(MIN_BLOCK_ROWS, str(DEFAULT_MIN_BLOCK_ROWS)))
    samples_per_block = min(SAMPLES_PER_BLOCK, min_block_rows)
    fraction = min(
        1.0,
        samples_per_block
        / min_block_rows
        * (1 if series.keys else KEYLESS_GRANULARITY),
    )
    num_slots = samples_per_block * min(
        BLOCKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_BLOCKS
    )
    # Cap the sample size by assigning each sampled row to a random slot and keeping one row per slot.
    sampled_df = rows.select(*series.columns).sample(fraction, SAMPLE_SEED)
    sampled_df = sampled_df.selectExpr("*", f"rand({SLOT_SEED}) * {num_slots} AS _draw")
    sort_key = F.min_by(F.struct(*series.columns), "_draw").alias("place")
    slots = (
        sampled_df.groupBy(F.floor("_draw"))
        .agg(sort_key, F.count("*").alias("draws"))
        .collect()
    )
    sample = sorted(slot.place for slot in slots)
    quantiles = sample[samples_per_block::samples_per_block]
    # A series containing only one quantile is shorter than two blocks, so it is not split.
    quantile_counts = Counter(cut[: len(series.keys)] for cut in quantiles)
    cuts = tuple(
        cut for cut in quantiles if quantile_counts[cut[: len(series.keys)]] > 1
    )
    num_tasks = round(sum(slot.draws for slot in slots) / fraction / ROWS_PER_SORT_TASK)
    return Blocks(
        series, cuts, num_tasks if num_tasks > get_shuffle_partitions(spark) else None
    )


def _add_block_offsets(
    rows: DataFrame,
    block_df: DataFrame,
    amount: str,
    blocks: Blocks,
    name: str,
    direction: str = "ASC",
) -> DataFrame:
    """Offset column ``name`` by the sum of ``amount`` over preceding blocks of ``block_df``, in ``direction`` order."""
    offsets = (
        block_df.where(blocks.is_cut)
        .groupBy(*blocks.keys)
        .agg(F.expr(f"sum({amount}) AS _amount"))
        .selectExpr(
            *blocks.keys,
            f"sum(_amount) {blocks.over_blocks(direction=direction)} AS _offset",
        )
        .where("_offset IS NOT NULL")
    )
    return with_expressions(
        blocks.attach(rows, offsets), {name: f"{name} + coalesce(_offset, 0)"}
    ).drop("_offset")


def running_total(rows: DataFrame, series: Series, amount: str, name: str) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each series, including the current row."""
    blocks = plan_blocks(rows, series)
    block_df = blocks.label(rows)
    totals = with_expressions(
        blocks.deal_out(block_df),
        {name: f"sum({amount}) {blocks.over_rows(CUMULATIVE_FRAME)}"},
    )
    return (
        _add_block_offsets(totals, block_df, amount, blocks, name).drop(BLOCK)
        if blocks.cuts
        else totals
    )


def number_rows(rows: DataFrame, series: Series, name: str) -> DataFrame:
    """Add consecutive 1-based row numbers within each series."""
    return running_total(rows, series, "1", name)


def sort_and_number(
    rows: DataFrame, series: Series, global_col: str, series_col: str
) -> DataFrame:
    """Sort a table by series and add global (``global_col``) and per-series (``series_col``) row numbers.

    Block i goes to partition i, so a single shuffle produces the global order and both row numbers.
    """
    global_blocks = plan_blocks(rows, series.end_to_end())
    row_number_exprs = {
        global_col: f"bigint(row_number() {global_blocks.over_rows()})",
        series_col: f"bigint(row_number() {over([*global_blocks.keys, *series.keys], series.order)})",
    }
    if not global_blocks.cuts:
        return with_expressions(rows, row_number_exprs).orderBy(global_col)
    block_df = global_blocks.label(rows)
    numbered = with_expressions(
        block_df.repartitionById(len(global_blocks.cuts) + 1, BLOCK), row_number_exprs
    )
    for blocks, name in (
        (global_blocks, global_col),
        (Blocks(series, global_blocks.cuts), series_col),
    ):
        numbered = _add_block_offsets(numbered, block_df, "1", blocks, name)
    return numbered.sortWithinPartitions(BLOCK, *series.columns).drop(BLOCK)


def row_at(rows: DataFrame, order: tuple[str, ...], position: int) -> Row:
    """Return the row at the 1-based ``position`` in ``order``. Only the block containing it is sorted."""
    cuts, key_schema = (
        plan_blocks(rows, Series((), order)).cuts,
        rows.select(*order).schema,
    )
    while cuts:
        step = math.ceil(len(cuts) / CUTS_PER_PASS)
        predicates = [
            F.struct(*order) < nested_literal(cut.asDict(), key_schema)
            for cut in cuts[step - 1 :: step]
        ]
        counts = rows.select(*map(F.count_if, predicates)).first()
        index = bisect_left(counts, position)
        if index < len(predicates):
            rows = rows.where(predicates[index])
        if index:
            rows = rows.where(~predicates[index - 1])
            position = position - counts[index - 1]
        cuts = cuts[index * step : (index + 1) * step - 1]
    numbered = with_expressions(rows, {"_place": f"row_number() {over((), order)}"})
    (row,) = numbered.where(f"_place = {position:d}").select(*rows.columns).collect()
    return row


def mark_last(block_df: DataFrame, blocks: Blocks, count: int, name: str) -> DataFrame:
    """Flag the last ``count`` rows of each series. Rows already sorted by a preceding window are not reshuffled.

    Split series also need per-block row counts, so the rows are materialized to avoid computing them twice.
    """
    remaining_expr = f"count(*) {blocks.over_rows(UNBOUNDED_FRAME)} - row_number() {blocks.over_rows()}"
    rows = with_expressions(block_df, {"_after": remaining_expr})
    if blocks.cuts:
        rows = materialize(rows, "blocks")
        rows = _add_block_offsets(rows, rows, "1", blocks, "_after", "DESC")
    return with_expressions(rows, {name: f"_after < {count:d}"}).drop("_after")


def first_rows(rows: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the first ``count`` rows of each series.

    Spark applies the limit map-side before the shuffle, so a long series is never shuffled to one task in full.
    """
    numbered = with_expressions(
        rows, {"_place": f"row_number() {over(series.keys, series.order)}"}
    )
    return numbered.where(f"_place <= {count:d}").drop("_place")


def last_rows(rows: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the last ``count`` rows of each series, with the same map-side limit as ``first_rows``."""
    return first_rows(
        rows, Series(series.keys, tuple(f"{name} DESC" for name in series.order)), count
    )


def top_rows(
    rows: DataFrame, count: int, order: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Return the top ``count`` rows by ``order``, numbered from 1. Only those rows move to a single partition."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )
