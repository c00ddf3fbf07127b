"""Random forests (Breiman, 2001) trained on compact blocks of rows.

Hyperparameters, thresholds and split selection match MLlib's ``RandomForestRegressor``. The random sampling differs:
bootstrap weights are derived from each row's key, so no pass has to carry a weight per row and tree.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from panelcast.models.extra_trees import plan_tree_batches
from panelcast.models.histograms import Bagging, TreeBuilder, blocks_of, grow_trees
from panelcast.models.predictors import Trees
from panelcast.models.sharing import TrainingCache
from panelcast.sources.model_store import build_trees_from_nodes

# Hyperparameters supported by ``fit_forest``.
FOREST_SETTINGS = {
    "numTrees",
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "featureSubsetStrategy",
}


def fit_forest(
    vectors: DataFrame,
    feature_names: Sequence[str],
    estimator: RandomForestRegressor,
    shared: TrainingCache,
) -> Trees:
    """Fit each tree on its own bootstrap sample of all rows, using a random feature subset at each node."""
    seed = estimator.getSeed()
    max_bins = estimator.getMaxBins()
    max_depth = estimator.getMaxDepth()
    row_count, unit, edges = shared.outline(vectors, len(feature_names), max_bins, seed)
    builder_args = (
        [np.arange(len(feature_edges)) for feature_edges in edges],
        max_depth,
        estimator.getMinInstancesPerNode(),
        estimator.getMinInfoGain(),
    )
    nodes = []
    features_per_node = _features_per_node(estimator, len(feature_names))
    blocks = shared.blocks(
        ("keyed", max_bins, seed),
        lambda: blocks_of(vectors, edges, row_count, True, shared.layout),
    )
    for tree_batch in plan_tree_batches(
        estimator.getNumTrees(), max_depth, len(feature_names) * max_bins
    ):
        rngs = (
            np.random.default_rng([seed % 2**64, tree_no]) for tree_no in tree_batch
        )
        builders = [
            TreeBuilder(edges, *builder_args, Bagging(rng, features_per_node))
            for rng in rngs
        ]
        grow_trees(blocks, builders, unit)
        for tree_no, builder in zip(tree_batch, builders):
            nodes += builder.records(tree_no, feature_names, builder.means)
    return build_trees_from_nodes(nodes, feature_names, averaged=True, intercept=0.0)


def _features_per_node(estimator: RandomForestRegressor, feature_count: int) -> int:
    subset_sizes = {
        "all": feature_count,
        "onethird": feature_count / 3,
        "sqrt": math.sqrt(feature_count),
        "log2": max(math.log2(feature_count), 1),
    }
    subset_sizes["auto"] = subset_sizes[
        "all" if estimator.getNumTrees() == 1 else "onethird"
    ]
    strategy = estimator.getFeatureSubsetStrategy().lower()
    if strategy in subset_sizes:
        return math.ceil(subset_sizes[strategy])
    return (
        int(strategy)
        if strategy.isdigit()
        else math.ceil(float(strategy) * feature_count)
    )
