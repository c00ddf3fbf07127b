"""Compare model families over a grid of depths and tree counts to measure how model size affects accuracy.

Unlike a hyperparameter search, this uses no blending or early stopping. It also reports training error to expose
overfitting.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame

from panelcast.functions.metrics import OBJECTIVES, search_loss
from panelcast.functions.sql import double, inline, quoted, text
from panelcast.models.families import FAMILIES, Settings, fit_family, is_large_forest
from panelcast.models.predictors import Predictor
from panelcast.models.sharing import TrainingCache
from panelcast.operators.scoring import with_outputs
from panelcast.runtime import run_concurrently
from panelcast.schema import SEED


class GridPoint(NamedTuple):
    """A built-in model family with a depth and tree count. Both are 0 for the linear family."""

    family: str
    max_depth: int = 0
    tree_count: int = 0

    @property
    def is_boosted(self) -> bool:
        """Whether the family uses gradient boosting."""
        return FAMILIES[self.family].estimator is GBTRegressor

    @property
    def extends(self) -> bool:
        """Whether this ensemble is a prefix of one fitted with more trees."""
        return self.is_boosted or FAMILIES[self.family].random_thresholds

    @property
    def settings(self) -> Settings:
        """The family's fixed hyperparameters plus this depth and tree count, keyed by MLlib parameter name."""
        family = FAMILIES[self.family]
        if family.estimator is LinearRegression:
            return family.fixed
        tree_count_param = "maxIter" if self.is_boosted else "numTrees"
        return {
            **family.fixed,
            "maxDepth": self.max_depth,
            tree_count_param: self.tree_count,
        }


def tree_grid(
    depths: Mapping[str, Sequence[int]], tree_counts: Sequence[int]
) -> list[GridPoint]:
    """Return a grid point for every combination of depth and tree count in each family."""
    return [
        GridPoint(family, depth, count)
        for family in depths
        for depth in depths[family]
        for count in tree_counts
    ]


_DEPTHS = {
    "random_forest": (6, 10),
    "extra_trees": (6, 10),
    "boosted_deep": (5, 7),
    "boosted_shallow": (2, 4),
}
SIZE_GRID = (GridPoint("linear"), *tree_grid(_DEPTHS, tree_counts=(20, 50)))


def fit_grid(
    vectors: DataFrame,
    names: Sequence[str],
    grid: Iterable[GridPoint],
    seed: int = SEED,
    shared: TrainingCache | None = None,
) -> dict[GridPoint, Predictor]:
    """Fit all grid points concurrently on the output of ``fit_inputs``.

    A model nested in a larger one is derived by truncating and pruning that model instead of refitting.
    """
    points, sources = sorted(set(grid)), {}
    for largest in reversed(points):
        if largest not in sources:
            sources = (
                dict.fromkeys(_find_nested_points(largest, points, vectors), largest)
                | sources
            )
    fit_tasks = {
        source: partial(
            fit_family,
            vectors,
            names,
            FAMILIES[source.family],
            source.settings,
            seed=seed,
            shared=shared,
        )
        for source in sources.values()
    }
    predictors = dict(
        zip(fit_tasks, run_concurrently(vectors.sparkSession, *fit_tasks.values()))
    )

    def derive_predictor(point: GridPoint) -> Predictor:
        full_model = predictors[sources[point]]
        return (
            full_model
            if point in predictors
            else full_model.first(point.tree_count).pruned(point.max_depth)
        )

    return {point: derive_predictor(point) for point in points}


def _find_nested_points(
    largest: GridPoint, points: Sequence[GridPoint], vectors: DataFrame
) -> list[GridPoint]:
    """Return the grid points whose models can be derived by truncating or pruning the model for ``largest``."""
    candidates = [
        point
        for point in points
        if point.family == largest.family and point.tree_count <= largest.tree_count
    ]
    if largest.is_boosted:
        return [point for point in candidates if point.max_depth == largest.max_depth]
    candidates = [point for point in candidates if point.max_depth <= largest.max_depth]
    if largest.extends:
        return candidates
    if is_large_forest(vectors, FAMILIES[largest.family], largest.settings):
        # A single-tree forest does not subsample features, so it is not a prefix of a larger forest.
        return [largest, *(point for point in candidates if point.tree_count > 1)]
    return [largest]


def rank_grid(
    rows: DataFrame,
    names: Sequence[str],
    predictors: Mapping[GridPoint, Predictor],
    objective: str,
) -> DataFrame:
    """Return one row of training and validation losses per grid point, scoring all points in a single pass.

    ``baseline_rmse`` is the loss of always predicting the mean training label. ``place`` ranks the points by their
    validation loss under ``objective``, then by family and size.
    """
    (mean_label,) = rows.where("NOT is_validation").selectExpr("avg(label)").first()
    inputs = [quoted(name) for name in names]
    output_cols = {point: f"output{i}" for i, point in enumerate(predictors)}
    scored_df = with_outputs(
        rows,
        {column: (predictors[point], inputs) for point, column in output_cols.items()},
    )
    train_label = "if(is_validation, NULL, label)"
    validation_label = "if(is_validation, label, NULL)"
    metric_exprs = (
        {
            "family": text(point.family),
            "max_depth": f"{point.max_depth:d}",
            "tree_count": f"{point.tree_count:d}",
            "fit_rows": "count_if(NOT is_validation)",
            "validation_rows": "count_if(is_validation)",
            "baseline_rmse": search_loss("rmse", validation_label, double(mean_label)),
            "fit_rmse": search_loss("rmse", train_label, column),
            **{
                f"validation_{loss}": search_loss(loss, validation_label, column)
                for loss in OBJECTIVES
            },
        }
        for point, column in output_cols.items()
    )
    order_by = f"validation_{objective} NULLS LAST, {', '.join(GridPoint._fields)}"
    return scored_df.selectExpr(inline(metric_exprs)).selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS place"
    )
