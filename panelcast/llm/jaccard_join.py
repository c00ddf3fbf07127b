"""An exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

Spark partitions the inverted index by document and routes each search only to the partitions that may contain a match:

1. Documents with identical shingle sets are deduplicated into one node.
2. A prefix filter prunes nodes that have too many unique shingles to match anything.
3. Posting list lengths are computed for the remaining nodes. A node that needs an overlap of T has T - 1 long lists;
   the rest are its short lists, and two similar nodes always have a short list in common.
4. Each node is indexed in one cell, with its likely matches, and also probes the cells that share a short list.
5. In every tile of a cell, DivideSkip heap-merges short lists, probes long ones and keeps the sets that reach T.

No step introduces false negatives. Shingles are compared by 63-bit fingerprints, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.components import with_component_ids
from panelcast.llm.divide_skip import InvertedIndex
from panelcast.llm.frames import (
    document_key,
    select_keyed_texts,
    materialize_lookup_table,
)
from panelcast.llm.tiles import replicate_to_tiles
from panelcast.llm.words import Words, to_list_array, slice_batches
from panelcast.runtime import materialize

# Minimum weight of a set, in shingles, when sizing a tile, because cost also grows with the number of set pairs.
MIN_SET_WEIGHT = 2048
NUM_ANCHORS = 8
NO_CORE = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A to Z lowercased. ``tile_sets`` is the approximate maximum number of sets
    a task indexes at a time; it never affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.tile_sets < 2:
            raise ValueError(
                "Need shingle_words >= 1, 0 < percent <= 100 and tile_sets >= 2"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle set of each text."""
        return Words.of(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))

    def screen(self, size: int) -> tuple[int, int]:
        """Return a set's prefix length and the minimum overlap with the prefix of any matching set.

        A set has at most ``size - min_match_size`` shingles that its match lacks, so a prefix that is k longer contains
        their first k common shingles (Wang, Li and Feng 2012). No matching set is smaller than ``min_match_size``.
        """

        def prefix_extension(set_size: int) -> int:
            return min(set_size, 1 + set_size * (100 - self.percent) // 300)

        min_match_size = -(-self.percent * size // 100)
        return min(
            size, size - min_match_size + prefix_extension(size)
        ), prefix_extension(min_match_size)

    @property
    def tile_capacity(self) -> int:
        """The total ``tile_weight`` of one side of a tile."""
        return self.tile_sets * MIN_SET_WEIGHT

    def tile_weight(self) -> Column:
        """Return the tile capacity consumed by a set of ``size`` shingles."""
        return F.least(
            F.greatest("size", F.lit(MIN_SET_WEIGHT)), F.lit(self.tile_capacity // 2)
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Pairs already known to be connected are not compared, so even a very large near-duplicate group takes linear work.

    Null or blank text has no shingles and matches nothing; texts are never truncated. Rows are compared by text only:
    duplicate rows get identical results, and different texts with the same id are handled separately. A null id matches
    normally but is never the ``component_id`` of a group with a non-null id. Other columns are ignored, and empty input
    produces empty output.
    """
    groups = _assign_components(
        select_keyed_texts(documents, id_col, text_col), similarity
    )
    return groups.select(
        F.col("key.id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns."""
    groups = _assign_components(
        select_keyed_texts(documents, id_col, text_col), similarity
    )
    duplicates = materialize_lookup_table(
        groups.where("NOT key.id <=> component_id").select("key"), "near-duplicates"
    )
    return documents.join(
        duplicates,
        document_key(documents, id_col, text_col) == duplicates["key"],
        "left_anti",
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to their sets.

    Each set is represented by its smallest document id. The pairs have ``left_id`` <= ``right_id``, ``overlap`` and
    ``jaccard``. The mapping has each row's id and ``representative_id``, which is null for rows without shingles.
    Edge cases are handled as in ``find_near_duplicate_groups``.
    """
    index = _Index.build(select_keyed_texts(documents, id_col, text_col), similarity)
    tiles = index.tiles(
        index.short_lists.withColumn("core", F.lit(NO_CORE).cast("long"))
    )
    edges = index.search(
        tiles, _find_all_edges, "node long, other long, overlap long, jaccard double"
    )
    id_lookup = index.nodes.select("node", "id")
    pairs = edges.join(id_lookup, "node").join(
        id_lookup.toDF("other", "other_id"), "other"
    )
    pair_id_cols = F.least("id", "other_id").alias("left_id"), F.greatest(
        "id", "other_id"
    ).alias("right_id")
    members = index.profiles.join(index.nodes.select("digest", "id"), "digest", "left")
    return (
        pairs.select(*pair_id_cols, "overlap", "jaccard"),
        members.select(
            F.col("key.id").alias(id_col), F.col("id").alias("representative_id")
        ),
    )


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    index = _Index.build(texts, similarity)
    components = with_component_ids(
        index.nodes.select("node", "id", "digest"), index.spanning_links()
    )
    members = index.profiles.join(
        components.select("digest", "component_id"), "digest", "left"
    )
    return members.select(
        "key", "size", F.coalesce("component_id", "key.id").alias("component_id")
    )


@dataclass(frozen=True)
class _Index:
    """The materialized tables for one similarity join.

    ``profiles`` has one row per document and ``nodes`` one per distinct set. ``sets`` holds the shingles of the nodes
    that pass the prefix filter, and ``short_lists`` holds their ``short`` shingles and ``home`` partition key.
    """

    similarity: SimilarityConfig
    profiles: DataFrame
    nodes: DataFrame
    sets: DataFrame
    short_lists: DataFrame

    @classmethod
    def build(cls, texts: DataFrame, similarity: SimilarityConfig) -> "_Index":
        with_node_ids = _build_set_profiles(texts, similarity).withColumn(
            "node", F.monotonically_increasing_id()
        )
        profiles = materialize(with_node_ids, "shingle-profiles")
        min_id_aggs = F.min("node").alias("node"), F.min("key.id").alias("id")
        nodes = materialize(
            profiles.where("size > 0").groupBy("digest").agg(*min_id_aggs),
            "shingle-nodes",
        )
        candidates = materialize_lookup_table(
            _filter_candidates(profiles.join(nodes.select("node"), "node")), "suspects"
        )
        sets = materialize(
            _build_shingle_sets(
                texts.join(candidates, "key").dropDuplicates(["node"]), similarity
            ),
            "sets",
        )
        return cls(
            similarity,
            profiles,
            nodes,
            sets,
            materialize(_select_prefix_shingles(sets, similarity), "short-lists"),
        )

    def spanning_links(self) -> DataFrame:
        """Return edges that give the same connected components as the full similarity graph."""
        forest_schema = "node long, root long, anchored boolean"
        initial_edges = materialize(
            self.search(self._anchored_tiles(), _build_spanning_forest, forest_schema),
            "anchored-links",
        )
        cores = materialize_lookup_table(
            initial_edges.where("anchored")
            .groupBy("node")
            .agg(F.min("root").alias("core")),
            "cores",
        )
        tiles = self.tiles(
            self.short_lists.join(cores, "node", "left").fillna(NO_CORE, "core")
        )
        return (
            self.search(tiles, _build_spanning_forest, forest_schema)
            .union(initial_edges)
            .select("node", "root")
        )

    def _anchored_tiles(self) -> DataFrame:
        """Split each oversized ``home`` partition into tiles, replicating the same few anchor nodes to every tile.

        The nodes connected to an anchor form its *core*. A core is already connected, so pairs within it are skipped.
        """
        nodes = self.short_lists.select("node", "size", "home")
        bucket = F.pmod(F.xxhash64("node"), F.lit(NUM_ANCHORS))
        partition_stats = nodes.groupBy("home").agg(
            F.ceil(
                F.sum(self.similarity.tile_weight()) / self.similarity.tile_capacity
            ).alias("parts"),
            F.array_compact(
                F.array(
                    *(
                        F.min(F.when(bucket == k, F.col("node")))
                        for k in range(NUM_ANCHORS)
                    )
                )
            ).alias("picks"),
        )
        skewed_nodes = nodes.join(
            materialize_lookup_table(
                partition_stats.where("parts > 1"), "crowded-homes"
            ),
            "home",
        )
        return skewed_nodes.withColumn(
            "anchor", F.array_contains("picks", F.col("node"))
        ).selectExpr(
            "node",
            "anchor",
            "home AS cell",
            "explode(IF(anchor, sequence(0, parts - 1), array(pmod(xxhash64(node), parts)))) AS tile",
            *(f"true AS {role}" for role in ("resident", "indexed", "searching")),
        )

    def tiles(self, short_lists: DataFrame) -> DataFrame:
        """Assign each node to tiles in its own cell and in lower cells that share a short list and pass the size filter."""
        percent = self.similarity.percent
        with_cells = short_lists.withColumn("own_cell", F.struct("home", "core"))
        postings = with_cells.select(
            "node", "size", "own_cell", F.explode("short").alias("shingle")
        )
        cell_index = postings.groupBy("shingle", F.col("own_cell").alias("cell"))
        cell_index = materialize(
            cell_index.agg(F.min("size").alias("least"), F.max("size").alias("most")),
            "directory",
        )
        probe_assignments = (
            postings.join(cell_index, "shingle")
            .where(
                f"cell < own_cell AND 100 * most >= {percent} * size AND 100 * size >= {percent} * least"
            )
            .selectExpr("node", "size", "cell", "false AS resident", "true AS visitor")
            .distinct()
        )
        primary_assignments = with_cells.selectExpr(
            "node", "size", "own_cell", "true", f"core = {NO_CORE}"
        )
        members = materialize(
            probe_assignments.union(primary_assignments), "cell-members"
        )
        tiles = replicate_to_tiles(
            members, self.similarity.tile_weight(), self.similarity.tile_capacity
        )
        return tiles.withColumn("anchor", F.lit(False))

    def search(self, tiles: DataFrame, tile_func, schema: str) -> DataFrame:
        """Join the shingle sets to their tiles and apply ``tile_func`` to each ``_Tile``."""
        similarity = self.similarity
        with_shingles = tiles.join(self.sets.select("node", "shingles"), "node")
        return with_shingles.groupBy("cell", "tile").applyInArrow(
            lambda rows: tile_func(_Tile(rows, similarity)), schema
        )


def _build_set_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's set ``size``, ``digest``, prefix (``front``) and allowed prefix mismatches (``spare``)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = similarity.sets(batch["text"])
            prefix_params = [similarity.screen(len(shingles)) for shingles in sets]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "front": to_list_array(
                        [
                            shingles[:length]
                            for shingles, (length, _) in zip(sets, prefix_params)
                        ]
                    ),
                    "spare": [
                        length - min_overlap for length, min_overlap in prefix_params
                    ],
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        profile_batches,
        f"key {key_type}, size long, digest binary, front array<long>, spare long",
    )


def _filter_candidates(profiles: DataFrame) -> DataFrame:
    """Return the ``node`` and ``key`` of the distinct sets whose prefix shares enough shingles with other prefixes."""
    by_shingle = profiles.select("node", F.explode("front").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("owners")
    ).where("owners = 1")
    with_unique_counts = profiles.join(
        unique_shingles.groupBy("node").count(), "node", "left"
    )
    return with_unique_counts.where("coalesce(count, 0) <= spare").select("node", "key")


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": to_list_array(similarity.sets(batch["text"])),
                }
            )

    sets = texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )
    return sets.withColumn("size", F.size("shingles").cast("long"))


def _select_prefix_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select each node's shared shingles, excluding its T - 1 most frequent. Nodes with none left are dropped.

    The rarest shingle that two similar sets share ranks T-th or later in both. A node's ``home`` is the smallest node
    in its longest short list, which is almost always the same for near-duplicates.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    shared_postings = postings.join(
        materialize(list_stats.where("length > 1"), "list-lengths"), "shingle"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("length"), F.desc("shingle")
    )
    rank_offset = F.row_number().over(frequency_window) - F.expr(
        f"({similarity.percent} * size + 99) DIV 100"
    )
    short_postings = shared_postings.withColumn("beyond", rank_offset).where(
        "beyond >= 0"
    )
    partition_key = F.min_by("head", "beyond").alias("home")
    return short_postings.groupBy("node", "size").agg(
        partition_key, F.collect_list("shingle").alias("short")
    )


class _Tile:
    """The shingle sets of one tile, anchors first. Two ``resident`` rows are compared when the later one is the query."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig) -> None:
        rows = rows.sort_by([("anchor", "descending"), ("node", "ascending")])
        shingles = rows["shingles"].combine_chunks()
        self.similarity = similarity
        self.sets = np.split(
            shingles.flatten().to_numpy(), shingles.offsets.to_numpy()[1:-1]
        )
        self.nodes, self.anchor, self.resident = (
            rows[name].to_numpy() for name in ("node", "anchor", "resident")
        )
        self.indexed = np.flatnonzero(rows["indexed"].to_numpy())
        self.searching = (
            np.flatnonzero(rows["searching"].to_numpy()) if len(self.indexed) else []
        )
        self._lists = (
            InvertedIndex([self.sets[row] for row in self.indexed])
            if len(self.searching)
            else None
        )

    def partners_of(self, row: int) -> bytearray:
        """Return a mask of the indexed sets that ``row`` should be compared with."""
        return bytearray((self.indexed < row) | ~self.resident[row])

    def matches(self, row: int, candidate_mask: bytearray) -> Iterator[tuple[int, int]]:
        """Yield the row index and overlap of each candidate set that matches ``row``."""
        min_overlaps = self.similarity.required_overlap(
            len(self.sets[row]), self._lists.sizes
        )
        for match_idx, overlap in self._lists.search(
            self.sets[row], min_overlaps, candidate_mask
        ):
            yield self.indexed[match_idx], overlap


def _find_all_edges(tile: _Tile) -> pa.Table:
    edges = [
        (row, *match)
        for row in tile.searching
        for match in tile.matches(row, tile.partners_of(row))
    ]
    row, other, overlap = np.array(edges, np.int64).reshape(-1, 3).T
    sizes = np.array([len(shingles) for shingles in tile.sets])
    jaccard = overlap / (sizes[row] + sizes[other] - overlap)
    return pa.table(
        {
            "node": tile.nodes[row],
            "other": tile.nodes[other],
            "overlap": overlap,
            "jaccard": jaccard,
        }
    )


def _build_spanning_forest(tile: _Tile) -> pa.Table:
    """Map each matched row to the first row of its component in the tile. Searches skip components already merged."""
    roots = np.arange(len(tile.nodes))
    for row in tile.searching:
        candidate_mask = tile.partners_of(row)
        mask_view = np.frombuffer(candidate_mask, bool)
        mask_view &= roots[tile.indexed] != roots[row]
        for other, _ in tile.matches(row, candidate_mask):
            min_root, max_root = sorted((roots[row], roots[other]))
            roots[roots == max_root] = min_root
            mask_view &= roots[tile.indexed] != min_root
    forest = pa.table(
        {"node": tile.nodes, "root": tile.nodes[roots], "anchored": tile.anchor[roots]}
    )
    return forest.filter(np.bincount(roots)[roots] > 1)
