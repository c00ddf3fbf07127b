"""Test feature attribution methods on models with known Shapley values."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from panelcast.features import STANDARD_FEATURES
from panelcast.models.coalitions import METHODS, build_probe_design
from panelcast.models.families import to_labelled_vectors
from panelcast.models.model import Model
from panelcast.models.tree_paths import expected_output, path_attributions
from panelcast.operators.explain import (
    explain,
    explain_black_box,
    score_for_explanation,
)
from panelcast.operators.forecast import forecast
from panelcast.operators.forecast_start import ForecastStart
from panelcast.runtime import materialize
from panelcast.schema import CLIMATE
from panelcast.sources.model_store import build_trees_from_nodes
from tests.brute_force import ExpandedModel
from tests.support import TYPED_FUTURE, assert_same_frames, panel, series
from tests.worked_example import FUTURE, HISTORY, MODEL, linear_model


def split(node_id, feature, threshold, left, right, cover):
    return make_leaf(node_id, None, cover) | {
        "feature": feature,
        "threshold": threshold,
        "left_no": left,
        "right_no": right,
    }


def make_leaf(node_id, value, cover):
    null_split_fields = dict.fromkeys(["feature", "threshold", "left_no", "right_no"])
    return {
        "tree_no": 0,
        "node_no": node_id,
        **null_split_fields,
        "leaf_value": value,
        "cover": cover,
    }


def random_tree(rng, features, depth, node_id=0):
    """Return the nodes of a random unbalanced tree with repeated splits on the same features, root first."""
    if depth == 0 or (node_id and rng.random() < 0.15):
        return [make_leaf(node_id, rng.normal(), int(rng.integers(1, 50)))]
    left, right = (
        random_tree(rng, features, depth - 1, 2 * node_id + offset) for offset in (1, 2)
    )
    cover = left[0]["cover"] + right[0]["cover"]
    root = split(
        node_id,
        str(rng.choice(features)),
        rng.random(),
        2 * node_id + 1,
        2 * node_id + 2,
        cover,
    )
    return [root, *left, *right]


def test_tree_attributions_match_hand_computed_values():
    nodes = [
        split(0, "a", 0.5, 1, 2, 8),
        make_leaf(1, 1, 4),
        split(2, "b", 0.5, 3, 4, 4),
        make_leaf(3, 3, 3),
        make_leaf(4, 7, 1),
    ]
    tree = build_trees_from_nodes(
        nodes, ["a", "b", "unused"], averaged=True, intercept=0.0
    )
    assert expected_output(tree) == 2.5
    attributions = path_attributions(tree, np.array([[1.0, 1, 9], [1, 0, 9]]))
    assert attributions == pytest.approx(np.array([[2.25, 2.25, 0], [1.25, -0.75, 0]]))


@pytest.mark.parametrize(
    ("kind", "depth"), [("forest", 0), ("boosted", 3), ("forest", 7), ("boosted", 9)]
)
def test_random_tree_attributions_match_brute_force_shapley_values(kind, depth):
    rng = np.random.default_rng(depth)
    features = list("abcdef")
    nodes = [
        node | {"tree_no": tree_id}
        for tree_id in (4, 9)
        for node in random_tree(rng, features, depth)
    ]
    intercept = 0.0 if kind == "forest" else 1.5
    record = {
        "model_type": kind,
        "features": features,
        "fill_values": [0] * 6,
        "intercept": intercept,
        "nodes": nodes,
    }
    reference_model = ExpandedModel(
        {"m": record | {"coefficients": [], "members": []}}, "m"
    )
    trees = build_trees_from_nodes(nodes[::-1], features, kind == "forest", intercept)
    df = pd.DataFrame(rng.random((3000, 6)), columns=features)
    expected_value, exact_attributions = reference_model.by_cover(df[:20])
    assert expected_output(trees) == pytest.approx(expected_value)
    assert path_attributions(trees, df[:20].to_numpy()) == pytest.approx(
        exact_attributions, abs=1e-12
    )
    predictions = trees.predict(df.to_numpy())
    assert predictions == pytest.approx(reference_model.output(df))
    assert list(trees.predict(df[:20].to_numpy())) == list(predictions[:20])


@pytest.mark.parametrize("method", METHODS)
def test_interaction_attributions_match_hand_computed_values(method):
    design = build_probe_design(
        np.array([[0.0] * 5, [1.0] * 5]), method, effort=1, seed=0
    )
    probes = np.where(design.taken, [2, 3, 5, 8, 8], design.background)
    outputs = probes[:, 0] * probes[:, 1] + probes[:, 2]
    assert outputs @ design.weights == pytest.approx([2.5, 3, 4.5, 0, 0, 1])


@pytest.fixture(scope="module")
def forecasts(spark):
    """Forecast the same six months for three locations, so the row count equals the feature count."""

    def replicate(rows):
        return [row | {"location": location} for location in "xyz" for row in rows]

    start = ForecastStart.from_history(panel(spark, replicate(HISTORY)))
    return materialize(
        forecast(panel(spark, replicate(FUTURE), TYPED_FUTURE), start, MODEL),
        "forecasts",
    )


def test_linear_attributions_match_worked_example(forecasts):
    explained_df = explain(forecasts, MODEL).toPandas().sort_values("row_id")
    assert len(explained_df) == len(STANDARD_FEATURES.names)
    assert list(explained_df.expected_value) == pytest.approx([4.740385] * 18, abs=1e-6)
    expected_lag_1_shap = [
        0.194970,
        0.098188,
        0.020894,
        -0.051013,
        -0.111965,
        -0.151075,
    ]
    assert list(explained_df.shap__disease_cases_lag_1) == pytest.approx(
        expected_lag_1_shap * 3, abs=1e-6
    )
    assert list(explained_df.shap__rainfall) == pytest.approx(
        [0.082, 0.052, 0.012, -0.032, -0.052, -0.062] * 3
    )
    assert (explained_df.shap__month_sin == 0).all()


@pytest.mark.parametrize("method", ["permutation", "kernel"])
def test_sampling_is_exact_for_a_linear_model(forecasts, method):
    sampled_df = explain_black_box(forecasts, MODEL, method=method)
    exact_df = explain(forecasts, MODEL)
    assert_same_frames(sampled_df, exact_df.drop("explained_by"))
    assert [df.select("explained_by").first()[0] for df in (sampled_df, exact_df)] == [
        method,
        "structure",
    ]


def test_additivity_violation_fails_the_job(forecasts):
    mismatched_model = replace(MODEL, predictor=replace(MODEL.predictor, intercept=4.1))
    with pytest.raises(Exception, match="do not add up"):
        explain(forecasts, mismatched_model).collect()


def test_overflow_in_one_series_does_not_block_other_series(spark):
    """A huge first forecast overflows the standard deviation from step 3, once two prior rows exist."""
    model = linear_model(1.0, rainfall=1.0, location_case_std_prior=1e-9)
    future_df = panel(
        spark,
        series("wild", "2023-07", rainfall=[600, 0, 0, 0]) + FUTURE[-1:],
        TYPED_FUTURE,
    )
    explained_df = explain(
        forecast(future_df, ForecastStart.from_history(panel(spark, HISTORY)), model),
        model,
    )
    assert sorted(
        row.row_id for row in explained_df.collect() if row.sample_0 is not None
    ) == [1, 2, 5]


def test_mllib_model_attributions_match_equivalent_function(spark):
    grid_df = panel(
        spark,
        series(
            "a", "2020-01", rainfall=[0, 0, 1, 1, 1], mean_temperature=[0, 1, 0, 1, 1]
        ),
    )
    train_df = grid_df.selectExpr(
        "*", "4 * rainfall * mean_temperature + rainfall AS label"
    )
    mllib_tree = DecisionTreeRegressor().fit(to_labelled_vectors(train_df, CLIMATE))
    formula = SimpleNamespace(
        predict=lambda inputs: 4 * inputs[:, 0] * inputs[:, 1] + inputs[:, 0]
    )
    models = (
        Model("m", predictor, CLIMATE, (0.0, 0.0))
        for predictor in (mllib_tree, formula)
    )
    explanations = (
        explain(score_for_explanation(grid_df, model), model, black_box_method="exact")
        for model in models
    )
    assert_same_frames(*explanations)
