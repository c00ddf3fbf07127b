"""Test that boosting on blocks of binned features matches MLlib, regardless of block partitioning."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from panelcast.models import boosting, families, histograms
from panelcast.models.families import FAMILIES, fit_family, training_vectors
from panelcast.runtime import materialize

FEATURE_NAMES = ["smooth", "stepped", "flat"]
SETTINGS = {
    "maxIter": 6,
    "maxDepth": 3,
    "stepSize": 0.4,
    "minInstancesPerNode": 20,
    "validationTol": 0.1,
}


@pytest.fixture(scope="module")
def fit(spark):
    key_exprs = "id AS row_id", "'a' AS location", "'2020-01' AS time_period"
    feature_exprs = "randn(1) AS smooth", "double(id % 5 - 1) AS stepped", "7D AS flat"
    df = spark.range(0, 15_000, 1, 2).selectExpr(*key_exprs, *feature_exprs)
    df = materialize(
        df.selectExpr("*", "3 * sin(smooth) + abs(stepped) + randn(9) / 2 AS label"),
        "rows",
    )
    family = FAMILIES["boosted_shallow"]
    validation_df = df.where("row_id >= 12000")
    with training_vectors(df.where("row_id < 12000"), FEATURE_NAMES, 12_000) as vectors:
        yield lambda validates: fit_family(
            vectors,
            FEATURE_NAMES,
            family,
            SETTINGS,
            validation_df if validates else None,
        )


@pytest.mark.parametrize("validates", [False, True])
def test_trees_match_mllib_without_calling_mllib_fit(fit, monkeypatch, validates):
    with monkeypatch.context() as patch:
        patch.setattr(families, "BOOSTING_SETTINGS", set())
        expected = fit(validates)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *args: pytest.fail("MLlib was given the rows")
    )
    actual = fit(validates)
    assert (len(actual.roots) < SETTINGS["maxIter"]) == validates
    for name in ("roots", "feature", "threshold", "left", "right", "cover"):
        assert list(getattr(actual, name)) == list(getattr(expected, name))
    assert actual.value == pytest.approx(expected.value, abs=1e-9)


def test_model_is_identical_after_block_splitting_and_lineage_truncation(
    fit, monkeypatch
):
    expected = fit(False)

    def build_split_blocks(*args):
        def split_block(block):
            return [
                histograms.Block(
                    block.buckets[:, offset::2].copy(), block.targets[offset::2]
                )
                for offset in (1, 0)
            ]

        return histograms.blocks_of(*args).flatMap(split_block).repartition(2)

    monkeypatch.setattr(boosting, "blocks_of", build_split_blocks)
    monkeypatch.setattr(boosting, "LINEAGE_TREES", 2)
    monkeypatch.setattr(histograms, "COLLECTED_BYTES", 0)
    assert list(fit(False).value) == list(expected.value)
