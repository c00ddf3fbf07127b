"""Precomputed prediction tables for scoring the many synthetic rows that sampling-based attribution needs.

Small trees split each feature into only a few intervals, so a table can store a group of trees' predictions for every
combination of intervals. A row's cell index is a sum of one term per feature, as is the output of a linear model. A row
that mixes features from two others can therefore be scored from their terms, without being materialized.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from panelcast.models.predictors import Linear, Predictor, Trees, flatten_blend

# A cell index takes 16 bits, so one 64-bit addition updates a row's index in four tables.
TABLE_CELLS = 1 << 16
CELLS_PER_WORD = 4

# Models that need more tables than this fall back to direct prediction.
MAX_TABLES = 64

# Adding and subtracting linear terms above this magnitude would lose precision in the other terms.
MAX_TERM_MAGNITUDE = 1e4

# Split thresholds per feature.
Cuts = list[frozenset[float]]


@dataclass(frozen=True, eq=False)
class LookupTables:
    """A sum of ``tables`` and a linear model. Per feature, ``offsets`` has a row for each interval between its ``edges``."""

    edges: Sequence[np.ndarray]
    offsets: Sequence[np.ndarray]
    tables: Sequence[np.ndarray]
    slopes: np.ndarray
    intercept: float

    def covers(self, inputs: np.ndarray) -> np.ndarray:
        """Return a mask of rows whose linear terms are finite and within bounds. Other rows must be scored by the model."""
        with np.errstate(all="ignore"):
            return (np.abs(inputs * self.slopes) <= MAX_TERM_MAGNITUDE).all(axis=1)

    def terms(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell offsets, indexed by (row, feature, table), and the linear terms, indexed by (row, feature)."""
        buckets = map(np.searchsorted, self.edges, inputs.T)
        with np.errstate(all="ignore"):
            return (
                np.stack(
                    [
                        offsets[indices]
                        for offsets, indices in zip(self.offsets, buckets)
                    ],
                    axis=1,
                ),
                inputs * self.slopes,
            )

    def outputs(self, cell_indices: np.ndarray, linear_sum: np.ndarray) -> np.ndarray:
        """Return predictions from each row's summed terms: ``cell_indices`` (indexed by table first) and ``linear_sum``."""
        predictions = linear_sum + self.intercept
        for table, indices in zip(self.tables, cell_indices):
            predictions += table.take(indices.astype(np.intp))
        return predictions


def build_lookup_tables(
    predictor: Predictor, background: np.ndarray
) -> LookupTables | None:
    """Build lookup tables for a blend of linear models and small trees.

    Return ``None`` if the predictor is unsupported or too large, or if the tables do not cover the ``background``.
    """
    feature_count = background.shape[1]
    components = list(flatten_blend(predictor))
    if any(type(model) not in (Linear, Trees) for _, model in components):
        return None
    groups = _group_trees(
        [
            entry
            for weight, model in components
            if type(model) is Trees
            for entry in _split_ensemble(model, weight, feature_count)
        ]
    )
    if groups is None:
        return None
    edges = [
        np.array(sorted(frozenset().union(*(cuts[i] for cuts, _ in groups))))
        for i in range(feature_count)
    ]
    padded_table_count = CELLS_PER_WORD * max(
        math.ceil(len(groups) / CELLS_PER_WORD), 1
    )
    offsets = [
        np.zeros((len(feature_edges) + 1, padded_table_count), np.uint16)
        for feature_edges in edges
    ]
    tables = []
    for table_index, (cuts, trees) in enumerate(groups):
        grid, stride = np.empty((feature_count, _cell_count(cuts))), 1
        for i, thresholds in enumerate(cuts):
            upper_bounds = np.array([*sorted(thresholds), np.inf])
            grid[i] = upper_bounds[
                np.arange(grid.shape[1]) // stride % len(upper_bounds)
            ]
            offsets[i][:, table_index] = stride * upper_bounds.searchsorted(
                [*edges[i], np.inf]
            )
            stride *= len(upper_bounds)
        tables.append(sum(tree.predict(grid.T) for tree in trees))
    weighted_coefficients = (
        weight * np.array(model.coefficients)
        for weight, model in components
        if type(model) is Linear
    )
    intercept = sum(weight * model.intercept for weight, model in components)
    lookup = LookupTables(
        edges,
        offsets,
        tables,
        sum(weighted_coefficients, np.zeros(feature_count)),
        intercept,
    )
    return lookup if lookup.covers(background).all() else None


def _split_ensemble(
    trees: Trees, weight: float, feature_count: int
) -> list[tuple[Cuts, Trees]]:
    """Return each tree's thresholds and a single-tree model that predicts its weighted contribution."""
    weighted = replace(
        trees, averaged=False, intercept=0.0, value=weight * trees.scale * trees.value
    )
    nodes_by_tree = zip(
        trees.roots[:, None],
        *(
            np.split(array, trees.roots[1:])
            for array in (trees.feature, trees.threshold)
        )
    )
    return [
        (
            [frozenset(threshold[feature == i]) for i in range(feature_count)],
            replace(weighted, roots=root),
        )
        for root, feature, threshold in nodes_by_tree
    ]


def _cell_count(cuts: Cuts) -> int:
    return math.prod(len(thresholds) + 1 for thresholds in cuts)


def _group_trees(
    trees: list[tuple[Cuts, Trees]],
) -> list[tuple[Cuts, list[Trees]]] | None:
    """Greedily pack trees into tables, or return ``None`` if they do not fit.

    Each table starts with the largest remaining tree, then adds the trees that increase its size the least.
    """
    groups = []
    remaining = sorted(trees, key=lambda entry: _cell_count(entry[0]))
    while remaining:
        cuts, *members = remaining.pop()
        if _cell_count(cuts) > TABLE_CELLS or len(groups) == MAX_TABLES:
            return None
        while remaining:
            merged_cuts = [
                list(map(frozenset.union, cuts, tree_cuts))
                for tree_cuts, _ in remaining
            ]
            smallest = min(merged_cuts, key=_cell_count)
            if _cell_count(smallest) > TABLE_CELLS:
                break
            cuts = smallest
            members.append(remaining.pop(merged_cuts.index(smallest))[1])
        groups.append((cuts, members))
    return groups
