"""Tests that approximate medians of large tables stay accurate when values are condensed before sketching."""

import numpy as np
import pytest

from panelcast.operators import quantiles


@pytest.mark.parametrize("partitions", [2, 300])
def test_condensed_medians_are_within_error_bound(spark, monkeypatch, partitions):
    column_exprs = (
        "exp(randn(1)) AS `a.b`",
        "double(id) AS rising",
        "if(id % 3 = 0, NULL, rand(2)) AS holes",
    )
    df = spark.range(0, 600_000, 1, partitions).selectExpr(
        *column_exprs, "if(id = 7, 3D, NULL) AS rare"
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_condensed = quantiles._condensed

    def spy_condensed(batches):
        return original_condensed(
            rows_read.add(len(batch)) or batch for batch in batches
        )

    monkeypatch.setattr(quantiles, "_condensed", spy_condensed)
    *medians, all_null_median = quantiles.approximate_medians(
        df.selectExpr("*", "double(NULL) AS no"), [*df.columns, "no"]
    )
    assert rows_read.value == 600_000 and all_null_median is None and medians[-1] == 3
    for median, (_, column) in zip(medians[:-1], df.toArrow().to_pandas().items()):
        assert np.mean(column.dropna() <= median) == pytest.approx(
            0.5, abs=1 / quantiles.ACCURACY
        )
