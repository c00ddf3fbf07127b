"""Tests for model fitting, hyperparameter search, saving and loading."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelcast.features import STANDARD_FEATURES
from panelcast.models import families
from panelcast.models.analogues import AnalogueCurve
from panelcast.models.families import FAMILIES
from panelcast.models.fitting import fit_model
from panelcast.models.many_models import RIDGE_PENALTY, fit_per_group
from panelcast.operators.splits import holdout_split
from panelcast.plans.per_file import train_per_file
from panelcast.runtime import materialize, create_small_df
from panelcast.sources.model_store import (
    load_model,
    load_models,
    save_model,
    save_models,
)
from tests.support import panel, series, settings
from tests.worked_example import HISTORY, MODEL


def test_models_round_trip_through_save_and_load(spark, sample_tables, tmp_path):
    models = load_models(spark, sample_tables.path("saved_models"))
    assert set(models) == set(sample_tables.models)
    save_models(spark, models.values(), str(tmp_path / "models"))
    reloaded_models = load_models(spark, str(tmp_path / "models"))
    assert set(reloaded_models) == set(models)
    for name, reloaded in reloaded_models.items():
        inputs = (
            np.random.default_rng(0).random((200, len(reloaded.features)))
            * 2
            * reloaded.fill_values
        )
        assert list(reloaded.predictor.predict(inputs)) == list(
            models[name].predictor.predict(inputs)
        )
        assert replace(reloaded, predictor=None) == replace(
            models[name], predictor=None
        )


def test_loading_from_multi_model_table_requires_known_name(spark, sample_tables):
    with pytest.raises(ValueError, match="name one of them"):
        load_model(spark, sample_tables.path("saved_models"))
    with pytest.raises(KeyError, match="no model absent"):
        load_model(spark, sample_tables.path("saved_models"), "absent")


def test_loading_pickled_model_requires_allow_pickle(spark, tmp_path):
    path = str(tmp_path / "model")
    model = replace(MODEL, predictor=AnalogueCurve(0, (0.0, 1.0), (2.0, 3.0)))
    save_model(spark, model, path)
    with pytest.raises(ValueError, match="allow_pickle"):
        load_model(spark, path)
    assert load_model(spark, path, allow_pickle=True) == model


def test_fit_is_independent_of_holdout_cases_and_partitioning(spark):
    modified_rows = [
        row | {"disease_cases": 1.0} if row["time_period"] >= "2023-01" else row
        for row in HISTORY
    ]
    inputs = np.random.default_rng(0).random((100, len(STANDARD_FEATURES.names))) * 200
    predictions = []
    for rows, num_partitions in ((HISTORY, 1), (modified_rows, 3)):
        labelled_df = materialize(
            holdout_split(panel(spark, rows)).repartition(num_partitions), "labelled"
        )
        predictions.append(
            list(
                fit_model(
                    labelled_df.where("NOT is_holdout"), "random_forest"
                ).predictor.predict(inputs)
            )
        )
    assert predictions[0] == predictions[1]


def test_distributed_forest_fit_is_independent_of_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(families, "ROWS_PER_FIT_TASK", 3)
    labelled_df = materialize(holdout_split(panel(spark, HISTORY)), "labelled")
    inputs = np.random.default_rng(0).random((100, len(STANDARD_FEATURES.names))) * 200
    predictions = []
    for num_partitions in ("2", "7"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            predictions.append(
                list(fit_model(labelled_df, "random_forest").predictor.predict(inputs))
            )
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-12)


@pytest.fixture
def four_levels(spark):
    """Return a DataFrame with four distinct labels, so the fit improves at tree depth 2 but not at depth 3."""
    return panel(spark, series("a", "2000-01", rainfall=[1, 2, 3, 4] * 10)).selectExpr(
        "*", "rainfall AS label"
    )


def test_default_grids_include_large_forests_and_small_step_sizes():
    for name in ("random_forest", "extra_trees"):
        assert max(params["numTrees"] for params in FAMILIES[name].grid) >= 24
    assert any(
        params["maxIter"] >= 16 and params["stepSize"] <= 0.15
        for params in FAMILIES["boosted_deep"].grid
    )
    assert sorted(
        params["stepSize"] for params in FAMILIES["boosted_shallow"].grid
    ) == [0.2, 0.3, 0.4]


def test_per_group_models_match_reference_ridge_regression(spark):
    rng = np.random.default_rng(5)
    input_pdf = pd.DataFrame(
        rng.normal(size=(90, 2)) * [1, 1000], columns=["a", "b"]
    ).assign(flat=123_456.7)
    input_pdf = input_pdf.assign(key=np.arange(90) % 3, is_holdout=np.arange(90) >= 72)
    input_pdf["label"] = (
        input_pdf.key * input_pdf.a + input_pdf.b / 1000 + rng.normal(size=90)
    )

    def fit_ridge(pdf):
        scaled = (
            (pdf[["a", "b"]] - pdf[["a", "b"]].mean()) / pdf[["a", "b"]].std(ddof=0)
        ).to_numpy()
        slopes = np.linalg.solve(
            scaled.T @ scaled + RIDGE_PENALTY * np.eye(2), scaled.T @ pdf.label
        )
        slopes /= pdf[["a", "b"]].std(ddof=0).to_numpy()
        return (pdf.label - pdf[["a", "b"]] @ slopes).mean(), slopes

    def compute_rmse(pdf, intercept, slopes):
        return np.sqrt(np.mean((pdf.label - intercept - pdf[["a", "b"]] @ slopes) ** 2))

    schema = (
        "key INT, a DOUBLE, b DOUBLE, flat DOUBLE, label DOUBLE, is_holdout BOOLEAN"
    )
    fits = fit_per_group(
        create_small_df(spark, input_pdf.to_dict("records"), schema),
        "key",
        ["a", "b", "flat"],
    ).collect()
    assert len(fits) == 3
    for fit in fits:
        group_pdf = input_pdf[input_pdf.key == fit.key]
        intercept, slopes = fit_ridge(group_pdf)
        assert [fit.intercept, *fit.coefficients] == pytest.approx(
            [intercept, *slopes, 0]
        )
        assert fit.fit_rmse_log == pytest.approx(
            compute_rmse(group_pdf, intercept, slopes)
        )
        assert fit.rmse_log == pytest.approx(
            compute_rmse(
                group_pdf[group_pdf.is_holdout],
                *fit_ridge(group_pdf[~group_pdf.is_holdout]),
            )
        )


def test_models_trained_per_file_can_be_loaded(spark, awkward_tables, tmp_path):
    report_df = train_per_file(
        spark.read.parquet(awkward_tables.path("panel_files")), str(tmp_path)
    )
    lags_by_model = {
        f"file_{row.file_id}": row.lags
        for row in report_df.where("usable_rows > 0").collect()
    }
    models = load_models(spark, str(tmp_path / "models"))
    assert {
        name: ",".join(map(str, model.lags)) for name, model in models.items()
    } == lags_by_model
    assert set(lags_by_model.values()) == {"", "1,2", "1,2,3"}
    for model in models.values():
        assert (
            model.features == STANDARD_FEATURES.names_with(model.lags)
            and model.target_transform == "log1p"
        )
        assert 0 < model.predictor.predict(np.array([model.fill_values]))[0] < 7
