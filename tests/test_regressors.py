"""Tests that fitting a user-supplied regressor avoids unnecessary passes over the data."""

import numpy as np
import pytest

from panelcast.models import fitting
from panelcast.models.analogues import AnalogueRegressor
from panelcast.operators import quantiles
from panelcast.operators.splits import usable_rows
from tests.support import panel
from tests.worked_example import HISTORY


@pytest.mark.parametrize("errors", [5, 0])
def test_medians_are_exact_whether_or_not_the_sample_brackets_them(
    spark, monkeypatch, errors
):
    monkeypatch.setattr(quantiles, "BRACKET_ROWS", 100)
    monkeypatch.setattr(quantiles, "BRACKET_ERRORS", errors)
    column_exprs = (
        "exp(sin(id)) AS smooth",
        "double(id % 2) AS tied",
        "if(id = 7, 3D, NULL) AS rare",
    )
    df = spark.range(0, 5000, 1, 2).selectExpr(*column_exprs)
    assert list(quantiles.exact_medians(df, df.columns)) == list(
        np.nanmedian(df.toPandas(), axis=0)
    )


def test_aggregate_only_regressor_skips_input_shuffle(spark, monkeypatch):
    train_df = usable_rows(panel(spark, HISTORY))
    with fitting.training_vectors(train_df, ["rainfall"], train_df.count()) as vectors:
        expected = AnalogueRegressor(0).fit(vectors)
    monkeypatch.setattr(
        fitting, "training_vectors", lambda *args: pytest.fail("the rows were laid out")
    )
    actual = fitting.fit_regressor(
        train_df, AnalogueRegressor(0), names=["rainfall"]
    ).predictor
    assert (*actual.levels, *actual.labels) == pytest.approx(
        (*expected.levels, *expected.labels)
    )
