"""Histogram-based regression trees, grown level by level on the full dataset.

Rows are cached once as blocks of bucket indices, at one or two bytes per value. For each level, one Spark job
aggregates the row count and target sum per node, feature and bucket, and only those aggregates reach the driver.
Only the smaller of two siblings is aggregated; the other's histogram is derived by subtraction from the parent's.

Targets are rounded so that their sums are exact, which makes the trees independent of how the blocks are partitioned.
"""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import coalesce_batches

# Large enough to amortize call overhead, small enough to fit in the CPU cache.
BLOCK_ROWS = 60_000

# A pass is so cheap per row that each core gets a single task, subject to these bounds on rows per task.
LEAST_TASK_ROWS = 400_000
MAX_ROWS_PER_TASK = 4_000_000

# If the partial sums exceed this size in total, merge them on the executors before collecting.
COLLECTED_BYTES = 32 << 20

# Number of top tree levels with so few splits that evaluating each on all rows is faster than per-row traversal.
UPPER_LEVELS = 6

# Lookup table from 16 random bits to a Poisson(1) bootstrap weight.
_DRAWS = np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]).searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
)
_DRAWS = _DRAWS.astype(np.uint8)

Node = dict[str, Any]

# Repartitions and sorts rows so that seeded sampling is reproducible. The rows must include the panel key.
Layout = Callable[[DataFrame], DataFrame]


class Block(NamedTuple):
    """A batch of rows: ``buckets`` indexed by feature and row, ``targets``, and random ``keys`` for bootstrapping."""

    buckets: np.ndarray
    targets: np.ndarray
    keys: np.ndarray | None = None


def as_arrays(vectors: DataFrame) -> DataFrame:
    """Convert labelled vectors to ``inputs`` and ``label`` columns, unless they are already in that form."""
    if "inputs" in vectors.columns:
        return vectors
    return vectors.select(vector_to_array("features").alias("inputs"), "label")


def blocks_of(
    vectors: DataFrame,
    edges: Sequence[np.ndarray],
    row_count: int,
    keyed: bool = False,
    layout: Layout | None = None,
) -> RDD:
    """Bucketize labelled vectors into blocks. A value's bucket is the count of its feature's sorted ``edges`` below it.

    If ``keyed``, each row's key is a hash of its position. If a ``layout`` still has to be applied, rows are
    bucketized before the shuffle, so that bucket indices are shuffled instead of raw features.
    """
    bucket_dtype = np.min_scalar_type(max(map(len, edges)))
    feature_count = len(edges)
    row_type = pa.binary(feature_count * bucket_dtype.itemsize)

    def get_buckets(batch: pa.RecordBatch) -> np.ndarray:
        if "buckets" in batch.schema.names:
            packed = batch["buckets"].cast(row_type).buffers()[1]
            return (
                np.frombuffer(packed, bucket_dtype, len(batch) * feature_count)
                .reshape(-1, feature_count)
                .T
            )
        columns = (
            batch["inputs"].flatten().to_numpy().reshape(len(batch), feature_count).T
        )
        if not (
            np.isfinite(batch["label"].to_numpy(zero_copy_only=False)).all()
            and np.isfinite(columns).all()
        ):
            raise ValueError("Trees need finite features and labels")
        return np.array(
            [
                np.searchsorted(feature_edges, column).astype(bucket_dtype)
                for feature_edges, column in zip(edges, columns)
            ]
        )

    def bucketize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            packed = pa.Array.from_buffers(
                row_type,
                len(batch),
                [None, pa.py_buffer(get_buckets(batch).T.tobytes())],
            )
            yield batch.drop_columns("inputs").append_column(
                "buckets", packed.cast(pa.binary())
            )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, BLOCK_ROWS):
            buckets = get_buckets(batch)
            labels = batch["label"].to_numpy(zero_copy_only=False).astype(float)
            keys = batch["key"].to_numpy().tobytes() if keyed else b""
            yield pa.record_batch(
                {
                    "buckets": [buckets.tobytes()],
                    "labels": [labels.tobytes()],
                    "keys": [keys],
                }
            )

    def deserialize_block(row: Sequence[bytes]) -> Block:
        keys = np.frombuffer(row[2], np.uint64) if keyed else None
        return Block(
            np.frombuffer(row[0], bucket_dtype).reshape(feature_count, -1),
            np.frombuffer(row[1]),
            keys,
        )

    cores = vectors.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        1,
        min(
            row_count // LEAST_TASK_ROWS,
            cores * math.ceil(row_count / cores / MAX_ROWS_PER_TASK),
        ),
    )
    df = as_arrays(vectors)
    schema = "buckets binary, labels binary, keys binary"
    if layout and not keyed:
        # Repartition because row counts are heavily skewed across input file splits.
        return (
            df.mapInArrow(serialize_blocks, schema)
            .repartition(partition_count)
            .rdd.map(deserialize_block)
        )
    if layout:
        df = layout(
            df.mapInArrow(
                bucketize_batches,
                df.drop("inputs").selectExpr("*", "binary(NULL) AS buckets").schema,
            )
        )
    if keyed:
        df = df.withColumn("key", F.xxhash64(F.monotonically_increasing_id()))
    return (
        df.coalesce(partition_count)
        .mapInArrow(serialize_blocks, schema)
        .rdd.map(deserialize_block)
    )


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Persist blocks for reuse across passes, spilling to disk if needed, and unpersist them on exit."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def rounding_unit(row_count: int, largest: float) -> float:
    """Return the smallest power of two whose multiples sum exactly, for ``row_count`` targets of magnitude up to ``largest``."""
    return math.ldexp(1.0, math.frexp(row_count * largest)[1] - 52)


def _sum_over_blocks(
    blocks: RDD, measure: Callable[[Block], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``measure`` to each block and sum the resulting arrays of length ``size``."""

    def sum_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        block_sums = map(measure, partition)
        for first in block_sums:
            yield reduce(operator.iadd, block_sums, first)

    partial_sums = blocks.mapPartitions(sum_partition)
    reduce_fn = (
        partial_sums.reduce
        if 8 * size * blocks.getNumPartitions() <= COLLECTED_BYTES
        else partial_sums.treeReduce
    )
    return reduce_fn(operator.add)


class TreeRouter(NamedTuple):
    """An executor-side tree that routes a row to a node's ``left`` child, or to ``left + 1`` if its bucket exceeds ``cut``.

    A leaf is its own left child, and no bucket exceeds its cut.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    def nodes(self, buckets: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        row_count = buckets.shape[1]
        cuts = self.cut.astype(buckets.dtype)
        nodes = np.full(row_count, self._reached(buckets, 0, UPPER_LEVELS), np.intp)
        for _ in range(UPPER_LEVELS, self.depth):
            flat_indices = (self.feature * row_count).take(nodes) + np.arange(row_count)
            nodes = self.left.take(nodes) + (
                buckets.ravel().take(flat_indices) > cuts.take(nodes)
            )
        return nodes

    def _reached(self, buckets: np.ndarray, node: int, levels: int) -> np.ndarray:
        """Return each row's node ``levels`` below ``node``. Numbering is breadth-first, so top-level indices fit in a byte."""
        left = self.left[node]
        if left == node or not levels:
            return np.array([node], np.uint8)
        left_nodes, right_nodes = (
            self._reached(buckets, child, levels - 1) for child in (left, left + 1)
        )
        goes_right = buckets[self.feature[node]] > int(self.cut[node])
        return left_nodes + goes_right.view(np.uint8) * (right_nodes - left_nodes)


class HistogramSpec(NamedTuple):
    """The histogram to compute for one tree, with ``shape`` (slots, features, bins).

    ``slots`` maps each node to its slot, or -1 to skip it. ``bins`` maps each feature's buckets to the tree's own bins.
    A bootstrapped tree has an odd ``multiplier``, which hashes row keys into random bits specific to that tree.
    """

    router: TreeRouter
    slots: np.ndarray
    bins: Sequence[np.ndarray]
    shape: tuple[int, int, int]
    multiplier: np.uint64 | None

    @property
    def size(self) -> int:
        """The length of the array returned by ``measure``."""
        return 2 * math.prod(self.shape)

    def measure(self, block: Block, unit: float) -> np.ndarray:
        """Compute a block's flattened histogram: the row count and the sum of rounded targets for each cell."""
        slot_count, feature_count, bin_count = self.shape
        buckets, targets, slots, weights = (
            block.buckets,
            block.targets,
            np.zeros(len(block.targets), np.int32),
            None,
        )
        if self.router.depth:
            slots = self.slots.astype(np.int32).take(self.router.nodes(buckets))
        if self.multiplier is not None:
            weights = _DRAWS.take((block.keys * self.multiplier >> 48).view(np.int64))
        if self.router.depth or weights is not None:
            row_indices = np.flatnonzero(
                slots >= 0 if weights is None else (slots >= 0) & (weights > 0)
            )
            buckets, targets, slots = (
                buckets.take(row_indices, axis=1),
                targets.take(row_indices),
                slots.take(row_indices),
            )
        # Pack the count and target into one complex number to accumulate both in a single operation.
        row_stats = np.empty(len(targets), complex)
        histogram = np.empty(self.shape, complex)
        row_stats.real = 1 if weights is None else weights.take(row_indices)
        row_stats.imag = np.rint(targets / unit) * unit * row_stats.real
        columns = [
            feature_buckets if bins[-1] == len(bins) - 1 else bins.take(feature_buckets)
            for bins, feature_buckets in zip(self.bins, buckets)
        ]
        # If rows far outnumber its cells, build a joint histogram for each pair of features and take its marginals.
        group_size = 2 if 2 * slot_count * bin_count**2 <= len(targets) else 1
        slots = slots.astype(np.min_scalar_type(slot_count * bin_count**group_size))
        for i in range(0, feature_count, group_size):
            cells, group = slots, columns[i : i + group_size]
            for column in group:
                cells = cells * bin_count + column
            group_histogram = np.zeros((slot_count, *[bin_count] * len(group)), complex)
            np.add.at(group_histogram.ravel(), cells.astype(np.intp), row_stats)
            if len(group) == 2:
                histogram[:, i], histogram[:, i + 1] = group_histogram.sum(
                    axis=2
                ), group_histogram.sum(axis=1)
            else:
                histogram[:, i] = group_histogram
        return histogram.ravel().view(float)


class Bagging(NamedTuple):
    """A tree's random number generator and the number of features to sample at each node."""

    random: np.random.Generator
    features_per_node: int


class TreeBuilder:
    """Builds a tree from ``split_candidates``, given per feature as indices into that feature's ``edges``.

    Each node picks the split with the largest variance reduction that leaves at least ``min_rows`` in each child and
    gains at least ``min_gain``. Ties go to the first candidate. With ``bagging``, the tree uses a bootstrap sample and
    each node considers a random feature subset.
    """

    def __init__(
        self,
        edges: Sequence[np.ndarray],
        split_candidates: Sequence[np.ndarray],
        max_depth: int,
        min_rows: float,
        min_gain: float,
        bagging: Bagging | None = None,
    ) -> None:
        self._edges = edges
        self._offered = split_candidates
        self._bagging = bagging
        self._multiplier = (
            bagging.random.integers(2**64, dtype=np.uint64) | 1 if bagging else None
        )
        self._max_depth = max_depth
        self._least_rows = min_rows
        self._least_gain = min_gain
        bins = (
            np.searchsorted(cuts, np.arange(len(feature_edges) + 1))
            for feature_edges, cuts in zip(edges, split_candidates)
        )
        self._bins = [
            feature_bins.astype(np.min_scalar_type(feature_bins[-1]))
            for feature_bins in bins
        ]
        # (row count, target sum) for every node, and (feature, cut, left child) for internal nodes.
        self._totals: list[tuple[float, float]] = [(0.0, 0.0)]
        self._splits: dict[int, tuple[int, int, int]] = {}
        self._depth = 0
        self._counted = [0]
        self._derived = []
        self._parents = None

    @property
    def is_grown(self) -> bool:
        """Whether there are no nodes left to split."""
        return not self._counted

    @property
    def means(self) -> np.ndarray:
        """The mean target of each node."""
        return np.array([total / count for count, total in self._totals])

    def router(self) -> TreeRouter:
        """Return a router for the splits made so far."""
        leaf_cut = max(map(len, self._edges))
        splits = [
            self._splits.get(node, (0, leaf_cut, node))
            for node in range(len(self._totals))
        ]
        return TreeRouter(*np.array(splits).T.copy(), self._depth)

    def level(self) -> HistogramSpec:
        """Return the spec of the histogram needed to split the current level."""
        slots = np.full(len(self._totals), -1)
        slots[self._counted] = np.arange(len(self._counted))
        shape = len(self._counted), len(self._edges), max(map(len, self._offered)) + 1
        return HistogramSpec(self.router(), slots, self._bins, shape, self._multiplier)

    def split(self, flat_histogram: np.ndarray) -> None:
        """Split the current level's nodes, given the ``level`` histogram aggregated over all rows."""
        histogram = flat_histogram.reshape(-1, 2).T.reshape(
            2, len(self._counted), len(self._edges), -1
        )
        if self._depth:
            histogram = np.concatenate([histogram, self._parents - histogram], axis=1)
        else:
            self._totals[0] = tuple(histogram[:, 0, 0].sum(axis=-1))
        left = histogram.cumsum(axis=-1)
        right = left[..., -1:] - left
        with np.errstate(all="ignore"):
            gains = (
                left[0]
                * right[0]
                * ((left[1] / left[0] - right[1] / right[0]) / (left[0] + right[0]))
                ** 2
            )
        is_valid = (np.minimum(left[0], right[0]) >= self._least_rows) & (
            gains >= self._least_gain
        )
        if self._bagging:
            feature_ranks = self._bagging.random.random(gains.shape[:2]).argsort()
            is_valid &= feature_ranks[..., None] < self._bagging.features_per_node
        gains = np.where(is_valid & (self._depth < self._max_depth), gains, 0).reshape(
            len(gains), -1
        )
        nodes = self._counted + self._derived
        slots_to_split = np.flatnonzero(gains.max(axis=1) > 0)
        self._depth, self._counted, self._derived, self._parents = (
            self._depth + 1,
            [],
            [],
            histogram[:, slots_to_split],
        )
        for slot in slots_to_split:
            (feature, bin_index), left_child = divmod(
                gains[slot].argmax(), histogram.shape[-1]
            ), len(self._totals)
            self._splits[nodes[slot]] = (
                feature,
                self._offered[feature][bin_index],
                left_child,
            )
            self._totals += [
                tuple(side[:, slot, feature, bin_index]) for side in (left, right)
            ]
            if self._depth < self._max_depth:
                smaller, larger = sorted(
                    (left_child, left_child + 1), key=self._totals.__getitem__
                )
                self._counted.append(smaller)
                self._derived.append(larger)

    def records(
        self, tree_no: int, names: Sequence[str], values: np.ndarray
    ) -> list[Node]:
        """Return the node records, numbered depth-first, with leaf values taken from ``values``."""
        records = []

        def visit(node: int) -> int:
            record = dict.fromkeys(
                ("feature", "threshold", "left_no", "right_no", "leaf_value")
            )
            record |= {
                "tree_no": tree_no,
                "node_no": len(records),
                "cover": int(self._totals[node][0]),
            }
            records.append(record)
            if node in self._splits:
                feature, cut, left = self._splits[node]
                record |= {
                    "feature": names[feature],
                    "threshold": self._edges[feature][cut],
                }
                record |= {"left_no": visit(left), "right_no": visit(left + 1)}
            else:
                record["leaf_value"] = values[node]
            return record["node_no"]

        visit(0)
        return records


def grow_trees(blocks: RDD, builders: Sequence[TreeBuilder], unit: float) -> None:
    """Grow all trees to completion, sharing one pass over the blocks per level."""
    while active_builders := [builder for builder in builders if not builder.is_grown]:
        specs = [builder.level() for builder in active_builders]
        end_offsets = np.cumsum([spec.size for spec in specs])

        def compute_histograms(
            block: Block, specs: Sequence[HistogramSpec] = specs
        ) -> np.ndarray:
            return np.concatenate([spec.measure(block, unit) for spec in specs])

        histograms = _sum_over_blocks(blocks, compute_histograms, end_offsets[-1])
        for builder, histogram in zip(
            active_builders, np.split(histograms, end_offsets[:-1])
        ):
            builder.split(histogram)
