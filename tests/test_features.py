"""Tests for feature definitions, splits and metrics, using series that can be verified by hand."""

import numpy as np
import pytest

from panelcast.features import (
    STANDARD_FEATURES,
    FeatureSet,
    Formula,
    Lag,
    RollingMean,
    RunningStd,
)
from panelcast.functions.metrics import METRICS
from panelcast.operators import evaluation
from panelcast.operators.feature_table import build_features, select_lags
from panelcast.operators.parity import check_feature_parity
from panelcast.operators.splits import holdout_split, sample_rows
from panelcast.runtime import create_small_df
from tests import worked_example
from tests.support import panel, series


def build_features_pdf(spark, rows, features=STANDARD_FEATURES):
    return (
        build_features(panel(spark, rows), features)
        .toPandas()
        .sort_values("row_id")
        .set_index("time_period")
    )


def test_features_match_worked_example(spark):
    features_pdf = build_features_pdf(spark, worked_example.HISTORY)[
        list(STANDARD_FEATURES.derived)
    ]
    april = [
        0.866025,
        -0.5,
        35,
        101.666667,
        101.666667,
        1.354167,
        259.9948,
        1160,
        10.333333,
        24.333333,
    ]
    june = [0, -1, 35, 166.666667, 122.5, 1.19883, 409.9918, 2640, 43.333333, 29]
    assert list(features_pdf.loc["2022-04"]) == pytest.approx(
        [*april, 101.666667, 25.658007, 130, 95, 80], abs=1e-6
    )
    assert list(features_pdf.loc["2023-06"]) == pytest.approx(
        [*june, 130.588235, 46.632954, 205, 170, 125], abs=1e-6
    )


def test_features_do_not_leak_current_or_future_cases(spark):
    original_rows = worked_example.HISTORY
    modified_rows = [
        row | {"disease_cases": 1e6} if row["time_period"] >= "2022-10" else row
        for row in original_rows
    ]
    before, after = (
        build_features_pdf(spark, rows)[list(STANDARD_FEATURES.names)]
        for rows in (original_rows, modified_rows)
    )
    assert before[:"2022-10"].equals(after[:"2022-10"])
    assert not before.loc["2022-11"].equals(after.loc["2022-11"])


def test_running_std_is_numerically_stable_across_blocks(spark, tiny_pieces):
    cases = 1e9 + np.random.default_rng(3).random(300)
    running_std = build_features_pdf(
        spark, series("a", "1990-01", disease_cases=cases)
    ).location_case_std_prior
    assert list(running_std[2:]) == pytest.approx(
        [cases[:size].std(ddof=1) for size in range(2, 300)], abs=1e-6
    )


@pytest.mark.parametrize(
    ("shortest", "lags"), [(1, ()), (2, (1,)), (3, (1, 2)), (4, (1, 2, 3))]
)
def test_shortest_series_limits_lags_for_all_locations(spark, shortest, lags):
    rows = worked_example.HISTORY + series(
        "short", "2022-01", disease_cases=[1] * shortest
    )
    assert select_lags(panel(spark, rows)) == lags


def test_custom_features_match_between_training_and_forecasting(spark):
    features = STANDARD_FEATURES.without("cases_roll_mean_6").plus(
        RollingMean("people", "population", 2),
        RunningStd("rain_spread", "rainfall"),
        Formula(
            "damped",
            lambda row, fn: fn.log1p(row["cases_diff_1"])
            - fn.sqrt(1 - row["cases_growth"]),
        ),
        Formula(
            "wet",
            lambda row, fn: fn.where(
                row["rainfall"] >= 3, fn.divide(1, -row["people"]), 0.0
            ),
        ),
    )
    covariates_with_nulls = {
        "rainfall": [1, None, 3, 9, None, 2, 7],
        "population": [5, None, None, 0, 0, 8, 9],
    }
    rows = series(
        "a", "2020-01", disease_cases=[3, 3.5, 0, -1, 4, 9, 1], **covariates_with_nulls
    )
    parity = (
        check_feature_parity(panel(spark, rows), features)
        .toPandas()
        .set_index("feature")
    )
    assert set(parity.index) == set(features.names)
    assert (
        parity.equal_rows > 0
    ).all() and parity.different_rows.sum() == parity.training_only_rows.sum() == 0


@pytest.mark.parametrize(
    "features",
    [
        (Lag("now", "disease_cases", 0),),
        (Lag("damp", "humidity", 1),),
        (Lag("disease_cases", "disease_cases", 1),),
        (Lag("twice", "rainfall", 1), Lag("twice", "rainfall", 2)),
    ],
)
def test_rejects_invalid_features(features):
    with pytest.raises(ValueError):
        FeatureSet(features)


def test_sample_depends_on_seed_but_not_on_row_order(spark):
    history_df = panel(spark, worked_example.HISTORY)

    def sample_row_ids(df, seed):
        return [
            row.row_id
            for row in sorted(
                sample_rows(df, 5, seed).select("draw_no", "row_id").collect()
            )
        ]

    assert (
        sample_row_ids(history_df, 1)
        == sample_row_ids(history_df.repartition(5, "rainfall"), 1)
        != sample_row_ids(history_df, 2)
    )


def test_holdout_metrics_match_worked_example(spark):
    split_df = holdout_split(panel(spark, worked_example.HISTORY))
    mean_label = evaluation.mean_training_label(split_df)
    assert mean_label == pytest.approx(4.882338, abs=1e-6)
    constant = evaluation.constant_baseline(mean_label)
    baselines = {
        "log_mean": constant,
        "rmse": constant,
        "mae": evaluation.PREVIOUS_ROW_BASELINE,
        "mape": evaluation.PREVIOUS_ROW_BASELINE,
    }
    ranked_df = evaluation.rank_objectives(
        evaluation.compare_predictors(split_df.where("is_holdout"), {}, baselines)
    )
    best, second, last = ranked_df.orderBy("place").collect()
    assert [best.eval_metric, second.eval_metric, last.eval_metric] == [
        "mae",
        "mape",
        "rmse",
    ]
    assert (best.score, last.score) == pytest.approx((0.544347, 0.975), abs=1e-6)
    assert list(best.metrics) == pytest.approx(
        [26.666667, 29.860788, 0.608656, 0.218955, 17.99308, 2 / 3], abs=1e-6
    )
    assert list(last.metrics) == pytest.approx(
        [44.166667, 48.748083, -0.042969, 0.367445, 34.86751, 1 / 6], abs=1e-6
    )


def test_all_zero_holdout_selects_first_objective(spark):
    holdout_df = create_small_df(
        spark, [{"disease_cases": 0.0}] * 3, "disease_cases DOUBLE"
    )
    labels = {"log_mean": 1.0, "rmse": 3.0, "mae": 0.0, "mape": 2.0}
    metrics_df = evaluation.compare_predictors(
        holdout_df,
        {},
        {name: evaluation.constant_baseline(label) for name, label in labels.items()},
    )
    ranked = evaluation.rank_objectives(metrics_df).orderBy("place").collect()
    assert [(row.eval_metric, row.score, row.metrics.r2) for row in ranked] == [
        ("rmse", None, 0.0),
        ("mae", None, 1.0),
        ("mape", None, 0.0),
    ]
    assert [ranked[0].metrics[name] for name in METRICS[-2:]] == [None, None]
