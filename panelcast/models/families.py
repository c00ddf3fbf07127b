"""The five model families, trained with Spark on the full dataset and returned as plain parameters."""

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from panelcast.functions.sql import quoted
from panelcast.limits import Deadline, acquire_fit_slot
from panelcast.models.boosting import BOOSTING_SETTINGS, fit_boosted
from panelcast.models.extra_trees import fit_extra_trees
from panelcast.models.forests import FOREST_SETTINGS, fit_forest
from panelcast.models.mllib_trees import extract_nodes
from panelcast.models.predictors import Linear, Trees
from panelcast.models.sharing import TrainingCache
from panelcast.operators.scoring import as_vector
from panelcast.operators.series import PANEL
from panelcast.runtime import cached, estimate_num_tasks
from panelcast.schema import SEED
from panelcast.sources.model_store import build_trees_from_nodes

# Tree training runs one Spark job per level, so tasks smaller than this are mostly overhead.
ROWS_PER_FIT_TASK = 40_000

# Row limit for fitting forests with MLlib. Larger datasets use the same algorithm, but with different random draws.
MLLIB_FOREST_ROWS = 500_000

Settings = Mapping[str, Any]


@dataclass(frozen=True)
class ModelFamily:
    """An estimator with its ``fixed`` hyperparameters and its search space.

    Every search evaluates the ``grid``, whose first entry is also the default for a single fit. A time-limited search
    continues with a random search over ``space``. With ``stops_early``, trees are added until the validation loss
    plateaus. With ``random_thresholds``, candidate split thresholds are sampled separately for each tree.
    """

    estimator: type[Estimator]
    fixed: Settings = field(default_factory=dict)
    grid: tuple[Settings, ...] = ({},)
    space: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    stops_early: bool = False
    random_thresholds: bool = False

    def grid_settings(self) -> list[Settings]:
        """Return each grid entry merged with the fixed settings."""
        return [{**self.fixed, **entry} for entry in self.grid]

    def drawn_settings(self, seed: int) -> Iterator[Settings]:
        """Return the full settings for each search space point not in the grid, in a seeded random order."""
        points = list(product(*self.space.values())) if self.space else []
        grid_candidates = self.grid_settings()
        random.Random(seed).shuffle(points)
        candidates = (
            {**self.fixed, **dict(zip(self.space, point))} for point in points
        )
        return (settings for settings in candidates if settings not in grid_candidates)


_TREE_SPACE = {"minInstancesPerNode": (1, 2, 5, 10, 20, 50), "maxBins": (32, 64, 128)}
_FOREST_SPACE = _TREE_SPACE | {"numTrees": (16, 24, 32, 48), "maxDepth": range(6, 12)}
_BOOSTING_SPACE = _TREE_SPACE | {
    "stepSize": (0.1, 0.15, 0.2, 0.3),
    "subsamplingRate": (0.6, 0.8, 1.0),
}
_FOREST_GRID = (
    {"numTrees": 12, "maxDepth": 6},
    {"numTrees": 16, "maxDepth": 8},
    {"numTrees": 24, "maxDepth": 10, "minInstancesPerNode": 5},
)

FAMILIES = {
    # Some features are sums of others; a negligible penalty keeps the normal equations solvable.
    "linear": ModelFamily(LinearRegression, {"solver": "normal", "regParam": 1e-10}),
    "random_forest": ModelFamily(
        RandomForestRegressor,
        grid=_FOREST_GRID,
        space=_FOREST_SPACE
        | {"featureSubsetStrategy": ("sqrt", "onethird", "0.5", "0.7")},
    ),
    # No row or feature subsampling. Fewer bins give more diverse trees.
    "extra_trees": ModelFamily(
        RandomForestRegressor,
        {"maxBins": 12},
        _FOREST_GRID,
        _FOREST_SPACE | {"maxBins": (4, 8, 16, 32, 64, 128)},
        random_thresholds=True,
    ),
    "boosted_deep": ModelFamily(
        GBTRegressor,
        grid=(
            {"maxDepth": 5, "minInstancesPerNode": 2, "maxIter": 8, "stepSize": 0.3},
            {"maxDepth": 6, "minInstancesPerNode": 20, "maxIter": 16, "stepSize": 0.15},
            {"maxDepth": 7, "minInstancesPerNode": 20, "maxIter": 8, "stepSize": 0.3},
        ),
        space=_BOOSTING_SPACE | {"maxDepth": range(5, 9), "maxIter": (12, 16, 24, 40)},
    ),
    "boosted_shallow": ModelFamily(
        GBTRegressor,
        {"maxIter": 100, "validationTol": 5e-4},
        grid=(
            {"maxDepth": 4, "stepSize": 0.3},
            {"maxDepth": 4, "minInstancesPerNode": 20, "stepSize": 0.2},
            {"maxDepth": 3, "stepSize": 0.4},
        ),
        space=_BOOSTING_SPACE | {"maxDepth": (2, 3, 4)},
        stops_early=True,
    ),
}


@dataclass(frozen=True)
class LeastSquares:
    """Unregularized ordinary least squares with an intercept, for use as a regressor in place of the model search."""

    single_pass = True

    def fit(self, vectors: DataFrame) -> Linear:
        return _fit_linear(LinearRegression(solver="normal"), vectors)


def _fit_linear(estimator: LinearRegression, vectors: DataFrame) -> Linear:
    model = estimator.fit(vectors)
    return Linear(model.intercept, tuple(model.coefficients.toArray().tolist()))


def to_labelled_vectors(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the ``features`` vector and ``label`` columns that MLlib expects."""
    return rows.select(as_vector([quoted(name) for name in names]), "label")


def to_labelled_arrays(
    rows: DataFrame, names: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the ``inputs`` array and ``label`` columns for block-based tree training, plus any ``extra_columns``."""
    inputs_sql = ", ".join(f"double({quoted(name)})" for name in names)
    return rows.selectExpr(f"array({inputs_sql}) AS inputs", "label", *extra_columns)


def _repartition_and_sort(rows: DataFrame, row_count: int) -> DataFrame:
    partition_count = estimate_num_tasks(row_count, ROWS_PER_FIT_TASK)
    return rows.repartition(partition_count, *PANEL.order).sortWithinPartitions(
        *reversed(PANEL.columns)
    )


@contextmanager
def training_vectors(
    rows: DataFrame, names: Sequence[str], row_count: int
) -> Iterator[DataFrame]:
    """Yield cached ``to_labelled_vectors`` output in balanced, deterministic partitions, so seeded fits are reproducible.

    Shuffle files are cleaned up along with the cache. Spark would otherwise keep them on disk until the next driver GC.
    """
    with cached(
        to_labelled_vectors(_repartition_and_sort(rows, row_count), names)
    ) as vectors:
        vectors.count()
        lineage_rdd = vectors.select().rdd
        # Run an action first: Spark only cleans up shuffles that a job has reached through this lineage.
        lineage_rdd.isEmpty()
        yield vectors
    lineage_rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def fit_inputs(
    rows: DataFrame,
    names: Sequence[str],
    row_count: int,
    fits: Iterable[tuple[ModelFamily, Settings]],
) -> Iterator[tuple[DataFrame, TrainingCache]]:
    """Yield the ``vectors`` and ``shared`` cache that ``fit_family`` needs to run ``fits`` on a materialized table.

    A large table is read in place, unless MLlib has to train trees on it. The resulting trees are the same either way.
    """
    if row_count > MLLIB_FOREST_ROWS and all(
        _can_skip_repartition(*fit) for fit in fits
    ):
        with TrainingCache(
            partial(_repartition_and_sort, row_count=row_count)
        ) as shared:
            yield to_labelled_arrays(rows, names, *PANEL.columns), shared
    else:
        with training_vectors(
            rows, names, row_count
        ) as vectors, TrainingCache() as shared:
            yield vectors, shared


def _can_skip_repartition(family: ModelFamily, settings: Settings) -> bool:
    if family.random_thresholds or family.estimator is LinearRegression:
        return True
    supported_settings = {
        GBTRegressor: BOOSTING_SETTINGS,
        RandomForestRegressor: FOREST_SETTINGS,
    }
    return family.estimator in supported_settings and supported_settings[
        family.estimator
    ].issuperset(settings)


def is_large_forest(
    vectors: DataFrame, family: ModelFamily, settings: Settings
) -> bool:
    """Return whether the forest uses block-based training, where each tree is seeded independently by its index."""
    is_supported = (
        family.estimator is RandomForestRegressor
        and FOREST_SETTINGS.issuperset(settings)
    )
    return is_supported and vectors.count() > MLLIB_FOREST_ROWS


def fit_family(
    vectors: DataFrame,
    names: Sequence[str],
    family: ModelFamily,
    settings: Settings,
    validation: DataFrame | None = None,
    seed: int = SEED,
    deadline: Deadline | None = None,
    shared: TrainingCache | None = None,
) -> Linear | Trees:
    """Fit a model family with the given settings. ``validation`` is only used for early stopping.

    Tree fits queue for executor memory, but do not wait past the ``deadline``. Fits that use the same ``shared``
    cache must have the same ``vectors`` and ``validation`` rows.
    """
    deadline = deadline or Deadline()
    if family.random_thresholds:
        return fit_extra_trees(vectors, names, settings, seed, deadline, shared)
    estimator = family.estimator(**settings)
    training_df = vectors
    cache_context = nullcontext(shared) if shared else TrainingCache()
    if isinstance(estimator, LinearRegression):
        if "inputs" in vectors.columns:
            training_df = vectors.select(
                array_to_vector("inputs").alias("features"), "label"
            )
        return _fit_linear(estimator, training_df)
    use_early_stopping = family.stops_early and validation is not None
    if family.estimator is GBTRegressor and BOOSTING_SETTINGS.issuperset(settings):
        validation_df = (
            to_labelled_arrays(validation, names) if use_early_stopping else None
        )
        with cache_context as shared, shared.turn(vectors, len(names), deadline):
            return fit_boosted(
                vectors, names, estimator.setSeed(seed), validation_df, deadline, shared
            )
    if use_early_stopping:
        validation_df = to_labelled_vectors(validation, names)
        training_df = vectors.selectExpr("*", "false AS is_validation").union(
            validation_df.selectExpr("*", "true")
        )
        estimator.setValidationIndicatorCol("is_validation")
    if is_large_forest(vectors, family, settings):
        with cache_context as shared, shared.turn(vectors, len(names), deadline):
            return fit_forest(vectors, names, estimator.setSeed(seed), shared)
    with acquire_fit_slot(vectors, deadline):
        model = estimator.setSeed(seed).fit(training_df)
    nodes = extract_nodes(vectors.sparkSession, model, names)
    return build_trees_from_nodes(
        nodes, names, averaged=not isinstance(model, GBTRegressionModel), intercept=0.0
    )
