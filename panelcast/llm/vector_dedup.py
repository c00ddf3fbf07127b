"""Find near-duplicate embeddings with an exact metric range join (based on Sarma, He and Chaudhuri 2014).

On the unit sphere, a cosine similarity of at least c corresponds to a distance of at most r = sqrt(2 - 2c). Sampled
pivots partition the space into Voronoi cells, and each vector is assigned to the cell of its nearest pivot. By the
triangle inequality, it can have a neighbour in another cell only if that cell's pivot is at most 2r farther away than
its own, so it is replicated only to such cells. Each cell is then joined independently.

The choice of pivots affects only performance. Without cluster structure, all vectors lie near a boundary and the cost
per label is quadratic, as for any exact method; the work is still distributed across bounded-size tiles.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import with_component_ids
from panelcast.llm.tiles import replicate_to_tiles
from panelcast.llm.words import to_list_array
from panelcast.runtime import materialize

# Rows per matrix multiplication, which limits the size of a task's intermediate matrices.
STRIPE_ROWS = 256
# Added to distance bounds so that rounding errors can cause extra replication but never a missed match.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellPartitioning:
    """Partitioning settings for the join. They do not affect the results.

    One pivot is sampled per ``cell_rows`` distinct vectors, with the total across labels clamped between
    ``min_pivots`` and ``max_pivots``. Only the pivots are broadcast. A tile has about ``tile_rows`` vectors per side.
    """

    cell_rows: int = 2048
    tile_rows: int = 4096
    min_pivots: int = 32
    max_pivots: int = 4096


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    cells: CellPartitioning = CellPartitioning(),
) -> DataFrame:
    """Match all vectors whose cosine similarity, computed in double precision, is at least ``min_cosine``.

    Returns one row per input row: its id, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that is its own id). Matching pairs are counted
    within tasks and never emitted.

    Vectors are compared only if they have the same dimension and, when given, the same ``label_col`` value. A row has
    no matches if its label is null or its vector is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows count as separate vectors. Rows with a null id match normally, but ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    keyed = _select_keyed_vectors(vectors, id_col, vector_col, label_col)
    agg_exprs = (
        F.first("vector").alias("vector"),
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
    )
    deduplicated = keyed.where("key IS NOT NULL").groupBy("key").agg(*agg_exprs)
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    assigned = materialize(
        _assign_cells(nodes, math.sqrt(2 - 2 * min_cosine), cells), "placed-vectors"
    )
    members = assigned.selectExpr("*", "posexplode(cells) AS (stop, pivot)").selectExpr(
        "node",
        "copies",
        "vector",
        "struct(space, pivot) AS cell",
        "stop = 0 AS resident",
        "true AS visitor",
    )
    tiles = replicate_to_tiles(members, F.lit(1), cells.tile_rows).groupBy(
        "cell", "tile"
    )
    matches = tiles.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine), "node long, root long, links long"
    )
    matches = materialize(matches, "vector-links")

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_degrees = nodes.select("node", "id", "key", "copies").join(
        degrees, "node", "left"
    )
    components = with_component_ids(
        nodes_with_degrees, matches.select("node", "root")
    ).drop("id")
    component_id = F.coalesce("component_id", "id")
    return keyed.join(components, "key", "left").select(
        F.col("id").alias(id_col),
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _select_keyed_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Select ``id``, ``vector`` and a ``key`` of label, dimension and 128-bit hash. Invalid rows get a null key."""
    vector = vectors[vector_col]
    label = vectors[label_col] if label_col else F.lit(0)
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    space = F.to_json(
        F.struct(label.alias("label"), F.size(vector).alias("length"))
    ).alias("space")
    key = F.struct(
        space,
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")),
    )
    return vectors.select(
        vectors[id_col].alias("id"),
        vector.alias("vector"),
        F.when(is_valid, key).alias("key"),
    )


def _assign_cells(
    nodes: DataFrame, radius: float, cells: CellPartitioning
) -> DataFrame:
    """Add each vector's candidate ``cells``, primary cell first. A label with no sampled pivot uses a single cell."""
    num_pivots = min(
        max(nodes.count() // cells.cell_rows, cells.min_pivots), cells.max_pivots
    )
    pivots = defaultdict(list)
    for space, vector in (
        nodes.orderBy("key.high")
        .limit(num_pivots)
        .select("key.space", "vector")
        .collect()
    ):
        pivots[space].append(vector)
    pivots_bc = nodes.sparkSession.sparkContext.broadcast(
        {space: _l2_normalize(np.array(pivots[space])) for space in pivots}
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = [np.zeros(1, np.int64)] * len(batch)
            spaces = batch["space"].dictionary_encode()
            for code, space in enumerate(spaces.dictionary.to_pylist()):
                if space in pivots_bc.value:
                    rows = np.flatnonzero(spaces.indices.to_numpy() == code)
                    points = _l2_normalize(_to_matrix(batch["vector"].take(rows)))
                    for row, candidates in zip(
                        rows,
                        find_candidate_cells(points, pivots_bc.value[space], radius),
                    ):
                        cell_ids[row] = candidates
            yield batch.append_column("cells", to_list_array(cell_ids))

    vectors = nodes.select("node", "copies", "vector", "key.space")
    return vectors.mapInArrow(
        assign_partition, f"{vectors.schema.toDDL()}, cells array<long>"
    )


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Yield each unit vector's primary cell, followed by the cells it must probe for neighbours within ``radius``.

    Each pair of cells replicates in one direction only, chosen by index parity to balance the load across cells.
    """
    cell_ids = np.arange(len(pivots))
    for start in range(0, len(points), STRIPE_ROWS):
        distances = _pairwise_distances(points[start : start + STRIPE_ROWS], pivots)
        primary_cells = distances.argmin(axis=1)
        min_dist = distances.min(axis=1, keepdims=True)
        # In any metric space, a candidate pivot is at most 2r farther than the nearest. In Euclidean space the bound
        # tightens by the ratio of the two sides of the triangle inequality between the point and both pivots.
        ratio = (_pairwise_distances(pivots[primary_cells], pivots) + TOLERANCE) / (
            distances + min_dist + TOLERANCE
        )
        in_range = distances - min_dist <= 2 * radius * ratio + TOLERANCE
        probe_masks = (
            (cell_ids > primary_cells[:, None])
            ^ ((cell_ids + primary_cells[:, None]) % 2 == 1)
        ) & in_range
        for primary_cell, probe_mask in zip(primary_cells, probe_masks):
            yield np.append(primary_cell, np.flatnonzero(probe_mask))


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the matching row count and local component root for each vector that has a match in this tile."""
    nodes, copies, is_primary = (
        tile[name].to_numpy() for name in ("node", "copies", "resident")
    )
    build_rows, probe_rows = (
        np.flatnonzero(tile[flag_col].to_numpy())
        for flag_col in ("indexed", "searching")
    )
    points = _rescale_rows(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(points, axis=1)
    build_matrix = points[build_rows].T
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(probe_rows), STRIPE_ROWS):
        batch = probe_rows[start : start + STRIPE_ROWS]
        src, dst = np.nonzero(
            points[batch] @ build_matrix / np.outer(norms[batch], norms[build_rows])
            >= min_cosine
        )
        src, dst = batch[src], build_rows[dst]
        # Pairs that share a primary cell appear in both directions, so count only one.
        should_count = ~is_primary[src] | (nodes[src] > nodes[dst])
        src, dst = src[should_count], dst[should_count]
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = _merge_components(roots, src, dst)
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add the edges from ``src`` to ``dst`` and return the smallest row index in each row's connected component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale_rows(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))
