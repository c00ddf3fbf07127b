"""Test that approximate counts and quantiles stay within error bounds and that blending matches a direct search."""

import numpy as np
import pytest

from panelcast.features import STANDARD_FEATURES
from panelcast.queries import features, features_sql, inputs, inputs_sql


def assert_is_quantile(values, estimate, probability, tolerance):
    assert np.mean(values < estimate - 1e-6) <= probability + tolerance
    assert np.mean(values <= estimate + 1e-6) >= probability - tolerance


def test_approx_monthly_coverage_is_within_tolerance(tables):
    approx = (
        tables.run(inputs.monthly_coverage_approx).set_index("time_period").sort_index()
    )
    exact = (
        tables.sql(inputs_sql.MONTHLY_COVERAGE).set_index("time_period").sort_index()
    )
    assert approx.history_rows.to_dict() == exact.history_rows.to_dict()
    assert ((approx - exact).abs() <= np.maximum(0.05 * exact, 2)).all().all()


def test_approx_feature_quantiles_are_within_tolerance(tables):
    features_df = tables.sql(features_sql.FEATURE_TABLE)
    profile_df = tables.run(features.feature_quantiles_approx)
    assert sorted(profile_df.feature) == sorted(STANDARD_FEATURES.names)
    for row in profile_df.itertuples():
        values = features_df[row.feature].dropna().to_numpy()
        assert (row.value_rows, row.null_rows) == (
            len(values),
            len(features_df) - len(values),
        )
        for estimate, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_is_quantile(values, estimate, probability, 0.01)


LOSSES = {
    "rmse": lambda label, prediction: np.sqrt(np.mean((label - prediction) ** 2)),
    "mae": lambda label, prediction: np.mean(np.abs(label - prediction)),
    "mape": lambda label, prediction: np.mean(
        np.abs((label - prediction) / label)[np.abs(label) > 1e-6]
    ),
}
