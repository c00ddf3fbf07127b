"""Extremely randomized trees (Geurts, Ernst and Wehenkel, 2006).

Each tree samples its own thresholds per feature, and each node picks the best of those random splits using all rows.
Rows are bucketed once, on the union of all thresholds. Each batch of trees then shares one pass over the data per level.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.limits import Deadline
from panelcast.models.histograms import (
    TreeBuilder,
    as_arrays,
    blocks_of,
    grow_trees,
    rounding_unit,
)
from panelcast.models.predictors import Trees
from panelcast.models.sharing import TrainingCache
from panelcast.sources.model_store import build_trees_from_nodes

# Rows sampled as interpolation knots, along with the min and max, so that skewed features get useful thresholds.
KNOT_ROWS = 2048

# Values within this relative tolerance differ only by rounding error, so a threshold between them would not be random.
VALUE_TOLERANCE = 1e-9

# Maximum histogram rows (one per node, feature and bin) for a batch of trees.
TREE_BATCH_ROWS = 1_500_000

# A gain below this is rounding noise.
MIN_GAIN = 1e-9


def fit_extra_trees(
    vectors: DataFrame,
    feature_names: Sequence[str],
    settings: Mapping[str, Any],
    seed: int,
    deadline: Deadline,
    shared: TrainingCache | None = None,
) -> Trees:
    """Fit ``numTrees`` trees with ``maxBins`` random bins per feature, subject to ``maxDepth`` and ``minInstancesPerNode``.

    ``settings`` uses the parameter names and defaults of MLlib's random forests.
    """
    estimator, shared = RandomForestRegressor(**settings), shared or TrainingCache()
    tree_count = estimator.getNumTrees()
    max_bins = estimator.getMaxBins()
    max_depth = estimator.getMaxDepth()
    row_count, (*feature_values, labels) = shared.once(
        "values", lambda: _distinct_values(as_arrays(vectors), len(feature_names))
    )
    knots = [
        values[np.diff(values, append=np.inf) > VALUE_TOLERANCE * (1 + np.abs(values))]
        for values in feature_values
    ]
    thresholds = np.array(
        [
            draw_thresholds(knots, max_bins - 1, seed, tree_no)
            for tree_no in range(tree_count)
        ]
    )
    edges = [np.unique(thresholds[:, i]) for i in range(len(feature_names))]
    min_rows = max(
        estimator.getMinInstancesPerNode(),
        estimator.getMinWeightFractionPerNode() * row_count,
    )
    nodes = []
    with shared.turn(vectors, len(feature_names), deadline), TrainingCache(
        shared.layout
    ) as fit_cache:
        blocks = fit_cache.blocks(
            "fit", lambda: blocks_of(vectors, edges, row_count, False, shared.layout)
        )
        for tree_batch in plan_tree_batches(
            tree_count, max_depth, len(feature_names) * max_bins
        ):
            candidates_by_tree = (
                list(map(np.searchsorted, edges, thresholds[tree_no]))
                for tree_no in tree_batch
            )
            builders = [
                TreeBuilder(edges, candidates, max_depth, min_rows, MIN_GAIN)
                for candidates in candidates_by_tree
            ]
            grow_trees(blocks, builders, rounding_unit(row_count, np.abs(labels).max()))
            for tree_no, builder in zip(tree_batch, builders):
                nodes += builder.records(
                    tree_no, feature_names, builder.means.clip(labels[0], labels[-1])
                )
    return build_trees_from_nodes(nodes, feature_names, averaged=True, intercept=0.0)


def plan_tree_batches(
    tree_count: int, max_depth: int, bins_per_node: int
) -> list[range]:
    """Split tree indices into batches that are trained together. Only half the nodes of a level need a histogram."""
    batch_size = max(TREE_BATCH_ROWS // (2 ** max(max_depth - 2, 0) * bins_per_node), 1)
    return [
        range(start, min(start + batch_size, tree_count))
        for start in range(0, tree_count, batch_size)
    ]


def draw_thresholds(
    knots: Sequence[np.ndarray], threshold_count: int, seed: int, tree_no: int
) -> np.ndarray:
    """Sample one tree's sorted thresholds per feature, each uniform between a random pair of adjacent ``knots``."""
    rng = np.random.default_rng([seed, tree_no])
    return np.array(
        [
            np.interp(
                np.sort(rng.random(threshold_count)),
                np.linspace(0, 1, len(values)),
                values,
            )
            for values in knots
        ]
    )


def _distinct_values(df: DataFrame, feature_count: int) -> tuple[int, list[np.ndarray]]:
    """Return the row count and a sorted sample of distinct values, including min and max, per feature and for the label."""
    columns = [*(f"inputs[{i}]" for i in range(feature_count)), "label"]
    min_max_exprs = (
        f"array({', '.join(f'{agg}({column})' for column in columns)})"
        for agg in ("min", "max")
    )
    row_count, *bounds = df.selectExpr("count(*)", *min_max_exprs).first()
    sample = df.orderBy(F.xxhash64("inputs", "label")).limit(KNOT_ROWS).collect()
    return row_count, list(
        map(
            np.unique,
            np.array([*bounds, *([*row.inputs, row.label] for row in sample)]).T,
        )
    )
