"""Split the cells of a similarity join into bounded-size tiles to distribute skewed cells across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import materialize_lookup_table


def replicate_to_tiles(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Replicate each row of a cell to every tile it belongs to.

    ``members`` must have ``cell``, a ``node`` id that is unique within the cell, and two flags: ``resident`` marks the
    build side and ``visitor`` the probe side. A row may be on both. Each side is hashed into buckets with a total
    ``weight`` of about ``capacity``, and a tile pairs one bucket from each side, so every build/probe pair in a cell
    occurs in exactly one tile.

    Adds ``tile`` and the per-tile flags ``indexed`` (build) and ``searching`` (probe). ``members`` is scanned twice.
    """

    def count_buckets(flag_col: str) -> Column:
        return F.greatest(
            F.ceil(F.sum(F.when(F.col(flag_col), weight)) / capacity), F.lit(1)
        )

    grids = members.groupBy("cell").agg(
        count_buckets("resident").alias("height"),
        count_buckets("visitor").alias("width"),
    )
    skewed_cells = materialize_lookup_table(
        grids.where("height * width > 1"), "crowded-cells"
    )
    bucketed = members.join(skewed_cells, "cell", "left").fillna(1, ["height", "width"])
    bucketed = bucketed.withColumns(
        {
            "tile_row": F.pmod(F.xxhash64("node"), "height"),
            "tile_column": F.pmod(F.xxhash64("node"), "width"),
        }
    )
    tile_ids_sql = """array_union(
        IF(resident, sequence(tile_row * width, tile_row * width + width - 1), array()),
        IF(visitor, sequence(tile_column, height * width - 1, width), array()))"""
    return bucketed.withColumn("tile", F.explode(F.expr(tile_ids_sql))).select(
        *members.columns,
        "tile",
        F.expr("resident AND tile DIV width = tile_row").alias("indexed"),
        F.expr("visitor AND tile % width = tile_column").alias("searching"),
    )
