"""Tests that tuning saves the reported best model and that fits shared across grid points match standalone fits."""

import json

import numpy as np
import pytest

from panelcast.features import STANDARD_FEATURES
from panelcast.models import families, tuning
from panelcast.models.families import training_vectors
from panelcast.models.fitting import NoUsableRowsError
from panelcast.models.tuning import GridPoint, fit_grid, tree_grid
from panelcast.operators.series import PANEL
from panelcast.plans.tuning import tune
from panelcast.queries.dataset import Dataset
from panelcast.sources.model_store import load_model


@pytest.fixture(scope="module")
def training(spark, sample_tables):
    return Dataset(spark, str(sample_tables.folder)).labelled().where("NOT is_holdout")


def test_truncated_boosted_model_matches_standalone_fit(training):
    small_params, large_params = tree_grid({"boosted_shallow": [2]}, (2, 4))
    with training_vectors(
        training, STANDARD_FEATURES.names, training.count()
    ) as vectors:
        shared, standalone = (
            fit_grid(vectors, STANDARD_FEATURES.names, grid)[small_params]
            for grid in ([large_params, small_params], [small_params])
        )
    inputs = training.select(*STANDARD_FEATURES.names).toPandas().to_numpy()
    assert len(shared.roots) == 2 and list(shared.cover) == list(standalone.cover)
    assert list(shared.predict(inputs)) == list(standalone.predict(inputs))


def test_tuning_saves_best_model_for_objective(spark, training, tmp_path):
    grid = tree_grid({"random_forest": (1, 4)}, [3])
    leaderboard = (
        tune(training, str(tmp_path), grid, "mae").toPandas().sort_values("place")
    )
    model = load_model(spark, str(tmp_path / "model"))
    assert leaderboard.validation_mae.is_monotonic_increasing and list(
        leaderboard.max_depth
    ) == [4, 1]
    assert (model.name, model.eval_metric) == ("random_forest", "mae")
    assert json.loads(model.settings) == {"maxDepth": 4, "numTrees": 3, "seed": 42}
    train_pdf = training.orderBy(*PANEL.columns).toPandas()
    best = leaderboard.iloc[0]
    errors = train_pdf.label.to_numpy() - model.predictor.predict(
        train_pdf[list(STANDARD_FEATURES.names)].to_numpy()
    )
    assert np.sqrt(np.mean(errors[: best.fit_rows] ** 2)) == pytest.approx(
        best.fit_rmse
    )
    assert np.abs(errors[best.fit_rows :]).mean() == pytest.approx(best.validation_mae)


def test_tuning_rejects_unsupported_objective_and_empty_input(training, tmp_path):
    with pytest.raises(ValueError, match="objectives"):
        tune(training, str(tmp_path), objective="r2")
    with pytest.raises(NoUsableRowsError):
        tune(training.where("false"), str(tmp_path))


@pytest.mark.parametrize("family", ["extra_trees", "random_forest"])
def test_forest_grid_reuses_single_fit_for_large_datasets(
    training, monkeypatch, family
):
    def fit_family_spy(*args, **kwargs):
        fit_calls.append(args)
        return families.fit_family(*args, **kwargs)

    fit_calls = []
    grid = tree_grid({family: (2, 4)}, (2, 3))
    monkeypatch.setattr(families, "MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(tuning, "fit_family", fit_family_spy)
    with training_vectors(
        training, STANDARD_FEATURES.names, training.count()
    ) as vectors:
        shared = fit_grid(vectors, STANDARD_FEATURES.names, grid)[grid[0]]
        assert len(fit_calls) == 1
        standalone = fit_grid(vectors, STANDARD_FEATURES.names, grid[:1])[grid[0]]
    for name in ("roots", "feature", "threshold", "left", "right", "cover"):
        assert list(getattr(shared, name)) == list(getattr(standalone, name))
    assert shared.depth == standalone.depth and shared.value == pytest.approx(
        standalone.value, abs=1e-12
    )
