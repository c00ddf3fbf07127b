"""Tests that forests too large for MLlib are true random forests with accuracy comparable to MLlib's."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from panelcast.models import families, histograms
from panelcast.models.families import FAMILIES, fit_family, training_vectors
from panelcast.runtime import materialize

FEATURE_NAMES = ["smooth", "stepped", "noise"]
SETTINGS = {
    "numTrees": 40,
    "maxDepth": 5,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "2",
}


def test_large_forest_resamples_rows_and_features_regardless_of_task_count(
    spark, monkeypatch
):
    key_exprs = "id AS row_id", "'a' AS location", "'2020-01' AS time_period"
    feature_exprs = (
        "randn(1) AS smooth",
        "double(id % 5) AS stepped",
        "rand(5) AS noise",
    )
    df = spark.range(0, 6000, 1, 2).selectExpr(*key_exprs, *feature_exprs)
    df = materialize(
        df.selectExpr("*", "3 * sin(smooth) + stepped + randn(9) AS label"), "rows"
    )
    monkeypatch.setattr(families, "ROWS_PER_FIT_TASK", 2000)
    with training_vectors(df, FEATURE_NAMES, 6000) as vectors:

        def fit():
            return fit_family(
                vectors, FEATURE_NAMES, FAMILIES["random_forest"], SETTINGS
            )

        mllib_forest = fit()
        monkeypatch.setattr(families, "MLLIB_FOREST_ROWS", 5999)
        monkeypatch.setattr(
            RandomForestRegressor,
            "fit",
            lambda *args: pytest.fail("MLlib was given the rows"),
        )
        forest = fit()
        monkeypatch.setattr(histograms, "LEAST_TASK_ROWS", 1000)
        assert list(fit().value) == list(forest.value)

    pdf = df.toPandas()
    errors = [
        (pdf.label - predictor.predict(pdf[FEATURE_NAMES].to_numpy())).abs().mean()
        for predictor in (forest, mllib_forest)
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.05)
    bootstrap_sizes = forest.cover[forest.roots]
    assert bootstrap_sizes.mean() == pytest.approx(
        6000, rel=0.01
    ) and bootstrap_sizes.std() == pytest.approx(np.sqrt(6000), rel=0.4)
    assert (
        set(forest.feature[forest.roots]) == {0, 1}
        and forest.cover.min() >= 5
        and forest.depth == 5
    )
