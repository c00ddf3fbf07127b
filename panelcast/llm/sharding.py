"""Shard a corpus by proportional stratified interleaving, so each shard preserves the overall source mix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import seeded_fraction
from panelcast.runtime import materialize, get_shuffle_partitions

BLOCKS_PER_TASK = 16


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (consecutive within each shard) to every row.

    Rows are ranked within each source by a seeded hash of their id. Row r of n gets the fractional rank
    (r + phase) / n, where a random per-source phase keeps small sources from clustering in the middle. Sorting by
    fractional rank spreads each source evenly, and the result is split into shards whose row counts differ by at most
    one. Each shard, and any long range of its slots, therefore has the same source mix as the corpus.

    Both rankings are computed per block, with offsets from a table of block sizes, so no task processes an entire
    source. The result is independent of the input partitioning.

    Null is treated as a separate source. Every row gets its own slot regardless of its text, including duplicates, and
    rows with equal or null ids are ordered by content. Existing ``shard`` and ``slot`` columns are replaced. With fewer
    rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("Need at least one shard")
    num_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hashed = df.drop("shard", "slot").select(
        F.to_json(F.struct(source_col)).alias("source"),
        seeded_fraction(seed, id_col).alias("draw"),
        F.struct("*").alias("row"),
    )
    hashed = hashed.withColumn("block", F.floor(F.col("draw") * num_blocks))
    source_offsets = materialize(
        _compute_block_offsets(hashed, "source"), "source-blocks"
    )

    def add_fractional_rank(ranked: DataFrame) -> DataFrame:
        fraction = (F.col("rank") + seeded_fraction(seed, "source")) / F.col("total")
        bucketed = ranked.withColumns(
            {"fraction": fraction, "block": F.floor(fraction * num_blocks)}
        )
        return bucketed.drop("before", "size", "total")

    # Fractional ranks depend only on source sizes, so their block offsets can be computed without ranking any rows.
    all_ranks = source_offsets.withColumn(
        "rank", F.explode(F.expr("sequence(before, before + size - 1)"))
    )
    global_offsets = materialize(
        _compute_block_offsets(add_fractional_rank(all_ranks)), "mixed-blocks"
    )

    content_hash = F.xxhash64(F.col("row").cast("string"))
    ranked = _add_global_rank(
        hashed, source_offsets, ["source", "block"], "draw", content_hash
    )
    interleaved = _add_global_rank(
        add_fractional_rank(ranked),
        global_offsets,
        ["block"],
        "fraction",
        "source",
        "rank",
    )
    sharded = interleaved.withColumn("shard", F.expr(f"rank * {num_shards} DIV total"))
    slot = F.expr(f"rank - (shard * total + {num_shards - 1}) DIV {num_shards}")
    return sharded.select("row.*", F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new ``shard=<n>`` directory per shard, each file sorted by slot. Requires no shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_block_offsets(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute each block's ``size``, offset (``before``) and group ``total``. Windows process one row per block."""
    window = Window.partitionBy(*partition_cols)
    block_sizes = df.groupBy(*partition_cols, "block").agg(F.count("*").alias("size"))
    offset = F.sum("size").over(window.orderBy("block")) - F.col("size")
    return block_sizes.withColumns(
        {"before": offset, "total": F.sum("size").over(window)}
    )


def _add_global_rank(
    df: DataFrame, offsets: DataFrame, block_cols: list[str], *order_cols: Column | str
) -> DataFrame:
    """Add a zero-based ``rank`` across blocks. The join and the window share one shuffle."""
    local_rank = F.row_number().over(
        Window.partitionBy(*block_cols).orderBy(*order_cols)
    )
    return df.join(offsets.hint("shuffle_hash"), block_cols).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
