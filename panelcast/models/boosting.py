"""Gradient boosting with squared loss, following MLlib's ``GBTRegressor`` but operating on compact row blocks."""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from panelcast.limits import Deadline
from panelcast.models.histograms import (
    Block,
    TreeBuilder,
    TreeRouter,
    blocks_of,
    grow_trees,
    kept,
)
from panelcast.models.predictors import Trees
from panelcast.models.sharing import TrainingCache
from panelcast.sources.model_store import build_trees_from_nodes

# The ``GBTRegressor`` params that ``fit_boosted`` supports.
BOOSTING_SETTINGS = {
    "maxIter",
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "stepSize",
    "validationTol",
}

# Residuals are updated incrementally, but recomputed from the labels at this tree interval to bound the RDD lineage.
LINEAGE_TREES = 32

# Floor on the validation error used in the relative-improvement check for early stopping.
MIN_ERROR = 0.01

# A fitted tree and each node's contribution to the prediction.
BoostingStep = tuple[TreeRouter, np.ndarray]


def fit_boosted(
    vectors: DataFrame,
    names: Sequence[str],
    settings: GBTRegressor,
    validation: DataFrame | None,
    deadline: Deadline,
    shared: TrainingCache,
) -> Trees:
    """Fit the first tree to the labels and each subsequent tree to the residuals.

    If ``validation`` is given, training stops early at the first tree whose relative improvement in validation error
    is below ``validationTol``, and that tree is discarded.
    """
    binning = settings.getMaxBins(), settings.getSeed()
    row_count, unit, edges = shared.outline(vectors, len(names), *binning)
    candidate_splits = [np.arange(len(feature_edges)) for feature_edges in edges]
    tree_params = (
        settings.getMaxDepth(),
        settings.getMinInstancesPerNode(),
        settings.getMinInfoGain(),
    )
    labelled = [
        shared.blocks(
            ("fit", binning),
            lambda: blocks_of(vectors, edges, row_count, False, shared.layout),
        )
    ]
    if validation is not None:
        build_blocks = partial(
            blocks_of,
            validation,
            edges,
            shared.once("held", validation.count),
            False,
            shared.layout,
        )
        labelled.append(shared.blocks(("validation", binning), build_blocks))

    nodes, steps, best_error = [], [], np.inf
    with ExitStack() as caches:
        residuals, previous_cache, current_cache = labelled, ExitStack(), ExitStack()
        for tree_index in range(settings.getMaxIter()):
            deadline.check()
            tree = TreeBuilder(edges, candidate_splits, *tree_params)
            grow_trees(residuals[0], [tree], unit)
            previous_cache.close()
            # The gradient of the squared loss is twice the residual.
            node_values = tree.means * (2 * settings.getStepSize() if tree_index else 1)
            steps.append((tree.router(), node_values))
            sources, pending_steps = (
                (residuals, steps[-1:])
                if len(steps) % LINEAGE_TREES
                else (labelled, steps[:])
            )
            previous_cache, current_cache = current_cache, caches.enter_context(
                ExitStack()
            )
            residuals = [
                current_cache.enter_context(
                    kept(rdd.map(partial(_after, pending_steps)))
                )
                for rdd in sources
            ]
            if validation is not None:
                error = _mean_square(residuals[1])
                if best_error - error < settings.getValidationTol() * max(
                    error, MIN_ERROR
                ):
                    break
                best_error = error
            nodes += tree.records(tree_index, names, node_values)
    return build_trees_from_nodes(nodes, names, averaged=False, intercept=0.0)


def _after(steps: Sequence[BoostingStep], block: Block) -> Block:
    residuals = block.targets
    for router, node_values in steps:
        residuals = residuals - node_values.take(router.nodes(block.buckets))
    return block._replace(targets=residuals)


def _mean_square(blocks: RDD) -> float:
    partial_sums = blocks.map(
        lambda block: np.array([len(block.targets), np.square(block.targets).sum()])
    )
    count, sum_squares = partial_sums.fold(np.zeros(2), np.add)
    return sum_squares / max(count, 1)
