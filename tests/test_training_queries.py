"""Tests that evaluate newly trained models on holdout data and check their metadata against reference SQL."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from panelcast.features import STANDARD_FEATURES
from panelcast.models import families
from panelcast.models.tuning import GridPoint, tree_grid
from panelcast.queries import exports_sql, inputs_sql, training, updates_sql
from panelcast.queries.dataset_sql import FUTURE, LABELLED, features_cte, build_query
from tests.brute_force import ExpandedModel
from tests.seasonal_by_hand import seasonal_forecasts
from tests.support import discover_queries

FEATURE_NAMES = list(STANDARD_FEATURES.names)
FAMILIES = ["boosted_deep", "boosted_shallow", "extra_trees", "linear", "random_forest"]
# With patience=0, the search stops as soon as every model family has a result, regardless of machine load.
BRIEF_SEARCH = partial(
    training.time_budget_search, evaluation_seconds=2000, final_seconds=5000, patience=0
)
SMALL_GRID = [
    GridPoint("linear"),
    *tree_grid({name: (2, 3) for name in FAMILIES if name != "linear"}, (3, 6)),
]
BRIEF_TUNING = partial(training.tune_model_settings, grid=SMALL_GRID)
BRIEF_BOOSTING = partial(training.boosted_length_selection, tree_count=8)


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


def get_usable_lags_and_rows(tables, history, lags=None):
    """Return the lags the history supports and its usable rows, with ``label`` and ``is_holdout`` columns."""
    if lags is None:
        lags = [
            lag for lag in (1, 2, 3) if lag < history.groupby("location").size().min()
        ]
    tables.duck.register("given", history)
    pdf = tables.sql(
        build_query(features_cte("given", "time_period, row_id"), "FROM featured")
    )
    pdf = (
        pdf.dropna(subset=FEATURE_NAMES[: 15 + len(lags)])
        .query("disease_cases > -1")
        .sort_values("series_position")
    )
    is_holdout = pdf.groupby("location").cumcount(ascending=False) < 6
    return lags, pdf.assign(label=np.log1p(pdf.disease_cases), is_holdout=is_holdout)


def baseline_error(pdf):
    return rms(pdf.label[pdf.is_holdout] - pdf.label[~pdf.is_holdout].mean())


def median_error(forecasts, column):
    observed = forecasts[forecasts.actual >= 0]
    return (
        (np.log1p(observed[column]) - np.log1p(observed.actual))
        .abs()
        .fillna(np.inf)
        .median()
    )


def assert_beats_baseline(forecasts, mean_label):
    assert (forecasts.sample_0 >= 0).all()
    assert forecasts.baseline.to_numpy() == pytest.approx(np.expm1(mean_label))
    assert median_error(forecasts, "sample_0") < median_error(forecasts, "baseline")


@pytest.fixture(scope="module", autouse=True)
def _queries(tables):
    overrides = {
        "time_budget_search": BRIEF_SEARCH,
        "tune_model_settings": BRIEF_TUNING,
    }
    overrides["boosted_length_selection"] = BRIEF_BOOSTING
    with tables.running_ahead((discover_queries(training) | overrides).values()):
        yield


@pytest.fixture(scope="module")
def labelled(tables):
    query = "SELECT l.*, is_validation FROM labelled l LEFT JOIN positioned USING (row_id) ORDER BY row_id"
    return tables.sql(build_query(LABELLED, query))


@pytest.fixture(scope="module")
def history(tables):
    return tables.sql(inputs_sql.HISTORY_INGEST)


def test_linear_fit_matches_least_squares(tables, labelled):
    scaled = (labelled[FEATURE_NAMES] - labelled[FEATURE_NAMES].mean()) / labelled[
        FEATURE_NAMES
    ].std()
    design_matrix = scaled.assign(one=1.0).to_numpy()
    is_holdout = labelled.is_holdout.to_numpy()
    weights = np.linalg.lstsq(
        design_matrix[~is_holdout], labelled.label[~is_holdout], rcond=1e-10
    )[0]
    result = tables.run(training.fit_linear).sort_values("row_id")
    assert result.raw.to_numpy() == pytest.approx(
        design_matrix[is_holdout] @ weights, abs=1e-5
    )


@pytest.mark.parametrize("family", [name for name in FAMILIES if name != "linear"])
def test_tree_family_beats_baseline(tables, labelled, family):
    result = tables.run(getattr(training, f"fit_{family}")).sort_values("row_id")
    holdout_pdf = labelled[labelled.is_holdout]
    train_labels = labelled.label[~labelled.is_holdout]
    assert list(result.row_id) == list(holdout_pdf.row_id)
    assert result.label.to_numpy() == pytest.approx(holdout_pdf.label.to_numpy())
    assert result.prediction.to_numpy() == pytest.approx(
        np.expm1(result.raw).clip(0).to_numpy()
    )
    assert rms(result.label - result.raw) <= 0.8 * baseline_error(labelled)
    if family in ("random_forest", "extra_trees"):
        assert result.raw.between(train_labels.min(), train_labels.max()).all()
    if family == "boosted_shallow":
        assert (
            result.tree_count.nunique() == 1
            and 1
            <= result.tree_count.min()
            < families.FAMILIES[family].fixed["maxIter"]
        )


def test_model_search(tables, labelled):
    leaderboard = tables.run(training.model_search).set_index("family")
    train_pdf = labelled[~labelled.is_holdout]
    fit_labels = train_pdf.label[~train_pdf.is_validation]
    val_labels = train_pdf.label[train_pdf.is_validation]
    assert sorted(leaderboard.index) == sorted([*FAMILIES, "ensemble"])
    assert (set(leaderboard.fit_rows), set(leaderboard.validation_rows)) == (
        {len(fit_labels)},
        {len(val_labels)},
    )
    assert leaderboard.baseline_loss.to_numpy() == pytest.approx(
        rms(val_labels - fit_labels.mean())
    )
    assert leaderboard.weight[FAMILIES].min() >= 0 and leaderboard.weight[
        FAMILIES
    ].sum() == pytest.approx(1)
    assert np.isnan(leaderboard.weight["ensemble"])
    assert list(leaderboard.validation_loss[leaderboard.is_best]) == [
        leaderboard.validation_loss.min()
    ]
    assert (
        leaderboard.validation_loss["ensemble"]
        == leaderboard.validation_loss.min()
        <= 0.8 * leaderboard.baseline_loss["ensemble"]
    )


def test_tuning_ranks_every_grid_point(tables, labelled):
    leaderboard = tables.run(BRIEF_TUNING).sort_values(
        ["validation_rmse", *GridPoint._fields]
    )
    train_pdf = labelled[~labelled.is_holdout]
    fit_labels = train_pdf.label[~train_pdf.is_validation]
    val_labels = train_pdf.label[train_pdf.is_validation]
    assert sorted(
        zip(leaderboard.family, leaderboard.max_depth, leaderboard.tree_count)
    ) == sorted(SMALL_GRID)
    assert list(leaderboard.place) == list(range(1, len(SMALL_GRID) + 1))
    assert (set(leaderboard.fit_rows), set(leaderboard.validation_rows)) == (
        {len(fit_labels)},
        {len(val_labels)},
    )
    assert leaderboard.baseline_rmse.to_numpy() == pytest.approx(
        rms(val_labels - fit_labels.mean())
    )
    for family, family_results in leaderboard[leaderboard.family != "linear"].groupby(
        "family"
    ):
        errors = family_results.pivot(
            index="max_depth", columns="tree_count", values="fit_rmse"
        )
        assert (
            family_results.validation_rmse.min()
            <= 0.8 * family_results.baseline_rmse.min()
        )
        assert (errors.loc[3] < errors.loc[2]).all()
        assert not family.startswith("boosted") or (errors[6] < errors[3]).all()


def test_time_budget_search_selects_best_evaluated_model(tables):
    leaderboard = tables.run(BRIEF_SEARCH)
    assert leaderboard.groupby("stage").time_limit_seconds.first().to_dict() == {
        "evaluation": 2000,
        "final": 5000,
    }
    searches = leaderboard.groupby(["stage", "objective"])
    assert len(searches) == 6
    for _, results in searches:
        assert set(results.family) == {*FAMILIES, "ensemble"}
        assert list(results.validation_loss[results.is_best]) == [
            results.validation_loss.min()
        ]
        assert results.validation_loss.min() < results.baseline_loss.min()


def test_each_objective_selects_tree_count_with_lowest_validation_loss(
    tables, labelled
):
    curves = tables.run(BRIEF_BOOSTING)
    train_pdf = labelled[~labelled.is_holdout]
    fit_labels = train_pdf.label[~train_pdf.is_validation]
    val_labels = train_pdf.label[train_pdf.is_validation]
    assert len(curves) == 2 * 3 * 8
    assert set(zip(curves.fit_rows, curves.validation_rows)) == {
        (len(fit_labels), len(val_labels))
    }
    for (_, objective), curve in (
        curves.set_index("tree_count").sort_index().groupby(["family", "objective"])
    ):
        assert list(curve.index[curve.is_kept]) == [curve.validation_loss.idxmin()]
        if objective == "rmse":
            assert curve.baseline_loss.to_numpy() == pytest.approx(
                rms(val_labels - fit_labels.mean())
            )
            assert (
                curve.fit_loss.is_monotonic_decreasing
                and curve.validation_loss.min() <= 0.8 * curve.baseline_loss[1]
            )
    losses = curves.pivot(
        index=["family", "tree_count"], columns="objective", values="validation_loss"
    )
    assert (losses.mae <= losses.rmse).all()


def test_extra_trees_nodes_match_training_data_and_thresholds_differ_across_trees(
    tables, labelled
):
    nodes = tables.run(training.extra_trees_nodes)
    is_holdout = labelled.is_holdout
    for _, forest in nodes.groupby("seed"):
        prediction_sum = pd.Series(0.0, labelled.index)
        for _, tree in forest.set_index("node_no").groupby("tree_no"):
            queue = [(0, pd.Series(True, labelled.index))]
            for node_id, node_mask in queue:
                node = tree.loc[node_id]
                assert node.cover == (node_mask & ~is_holdout).sum() > 0
                if pd.isna(node.feature):
                    assert node.leaf_value == pytest.approx(
                        labelled.label[node_mask & ~is_holdout].mean()
                    )
                    prediction_sum += node_mask * node.leaf_value
                else:
                    left_mask = labelled[node.feature] <= node.threshold
                    queue += [
                        (node.left_no, node_mask & left_mask),
                        (node.right_no, node_mask & ~left_mask),
                    ]
            assert len(queue) == len(tree)
        holdout_rmse = rms(
            (labelled.label - prediction_sum / forest.tree_no.nunique())[is_holdout]
        )
        assert (
            forest.tree_no.nunique() >= 10
            and forest.rmse_log.to_numpy() == pytest.approx(holdout_rmse)
        )
    assert set(nodes.seed) == {42, 43} and set(nodes.train_rows) == {
        (~is_holdout).sum()
    }
    assert nodes.baseline_rmse_log.to_numpy() == pytest.approx(baseline_error(labelled))
    splits = (
        nodes[["seed", "tree_no", "feature", "threshold"]].dropna().drop_duplicates()
    )
    assert not splits.duplicated(["feature", "threshold"]).any()


def test_challenger_is_compared_with_current_model_on_upserted_panel(tables):
    _, usable_pdf = get_usable_lags_and_rows(
        tables, tables.sql(updates_sql.PANEL_UPSERT).assign(row_id=0), [1, 2, 3]
    )
    decision = tables.run(training.retrain_and_promote).set_index("role")
    holdout_pdf = usable_pdf[usable_pdf.is_holdout]
    assert set(zip(decision.train_rows, decision.test_rows)) == {
        (len(usable_pdf) - len(holdout_pdf), len(holdout_pdf))
    }
    assert decision.baseline_rmse_log.to_numpy() == pytest.approx(
        baseline_error(usable_pdf)
    )
    current_rmse = rms(
        holdout_pdf.label
        - ExpandedModel(tables.models, "final_blend").output(holdout_pdf)
    )
    assert decision.rmse_log["current"] == pytest.approx(current_rmse)
    assert decision.rmse_log["challenger"] <= 0.8 * baseline_error(usable_pdf)
    assert list(decision.index[decision.is_live]) == [decision.score.idxmin()]


def test_training_report(tables, history):
    lags, usable_pdf = get_usable_lags_and_rows(tables, history)
    (report,) = tables.run(training.train_model).itertuples()
    assert (report.lags, report.feature_count) == (
        ",".join(map(str, lags)),
        15 + len(lags),
    )
    assert (report.usable_rows, report.test_rows) == (
        len(usable_pdf),
        usable_pdf.is_holdout.sum(),
    )
    assert report.baseline_rmse_log == pytest.approx(baseline_error(usable_pdf))
    assert report.selected_eval_metric in ("rmse", "mae", "mape")
    assert (
        report.rmse_log <= 0.8 * report.baseline_rmse_log and report.mae <= report.rmse
    )


@pytest.mark.parametrize(
    ("query", "lags"),
    [
        (training.train_then_predict, None),
        (training.fit_custom_model, [1, 2, 3]),
        (training.fit_mllib_estimator, [1, 2, 3]),
    ],
)
def test_new_model_forecasts_beat_baseline(tables, history, query, lags):
    result = tables.run(query).sort_values("row_id")
    actuals = tables.sql(updates_sql.ACTUALS_UPSERT)
    expected = tables.sql(build_query(FUTURE, "FROM future ORDER BY row_id")).merge(
        actuals, how="left"
    )
    keys = ["row_id", "location", "time_period", "step"]
    assert result[keys].to_numpy().tolist() == expected[keys].to_numpy().tolist()
    np.testing.assert_array_equal(result.actual, expected.disease_cases)
    assert_beats_baseline(
        result, get_usable_lags_and_rows(tables, history, lags)[1].label.mean()
    )


def test_forecasts_from_saved_feature_definitions(tables, history):
    future_pdf = tables.sql(build_query(FUTURE, "FROM future"))
    forecast_pdfs = tables.run(training.custom_feature_bundle), seasonal_forecasts(
        history, future_pdf
    )
    result, expected = (pdf.set_index("row_id").sort_index() for pdf in forecast_pdfs)
    has_forecast = expected.sample_0.notna()
    assert result.sample_0.notna().equals(has_forecast)
    pd.testing.assert_frame_equal(
        result[has_forecast],
        expected[has_forecast],
        check_dtype=False,
        rtol=1e-7,
        atol=1e-6,
    )


def test_export_to_forecast(tables):
    panel = (
        tables.sql(exports_sql.CONVERT_WIDE_EXPORT)
        .sort_values(["location", "time_period"])
        .assign(row_id=0)
    )
    is_future = panel.time_period.isin(sorted(set(panel.time_period))[-6:])
    holdout_pdf = panel[is_future].assign(
        step=lambda pdf: pdf.groupby("location").cumcount() + 1
    )
    result = tables.run(training.export_to_forecast).sort_values(
        ["location", "time_period"]
    )
    keys = ["location", "time_period", "step"]
    assert result[keys].to_numpy().tolist() == holdout_pdf[keys].to_numpy().tolist()
    np.testing.assert_array_equal(result.actual, holdout_pdf.disease_cases)
    assert_beats_baseline(
        result,
        get_usable_lags_and_rows(
            tables, panel[~is_future].fillna({"disease_cases": 0})
        )[1].label.mean(),
    )


def test_backtest_with_refit(tables, history):
    results = tables.run(training.backtest_with_refit).set_index("origin")
    horizon_ends = {"2022-06": "2022-12", "2022-12": "2023-06", "2023-06": "2023-12"}
    assert sorted(results.index) == list(horizon_ends)
    for origin, end in horizon_ends.items():
        _, train_pdf = get_usable_lags_and_rows(
            tables, history[history.time_period <= origin], [1, 2, 3]
        )
        horizon_pdf = history[
            (history.time_period > origin) & (history.time_period <= end)
        ].sort_values("row_id")
        holdout_pdf = horizon_pdf.drop_duplicates(
            ["location", "time_period"], keep="last"
        )
        holdout_pdf = holdout_pdf.assign(
            actual=holdout_pdf.disease_cases, baseline=np.expm1(train_pdf.label.mean())
        )
        result = results.loc[origin]
        assert (result.train_rows, result.test_rows) == (
            len(train_pdf),
            (holdout_pdf.actual >= 0).sum(),
        )
        assert result.baseline_median_log_error == pytest.approx(
            median_error(holdout_pdf, "baseline")
        )
        assert result.median_log_error < result.baseline_median_log_error


def test_fits_one_model_per_file(tables):
    results = tables.run(training.fit_per_file)
    assert sorted(results.file_id) == sorted(
        tables.sql("FROM panel_files WHERE file_kind = 'history'").file_id
    )
    ingested_pdf = (
        tables.sql(inputs_sql.CSV_FILES_INGEST)
        .fillna({"disease_cases": 0})
        .rename(columns={"line_no": "row_id"})
    )
    for result in results.itertuples():
        file_pdf = ingested_pdf[ingested_pdf.file_id == result.file_id]
        lags, usable_pdf = (
            get_usable_lags_and_rows(tables, file_pdf)
            if len(file_pdf)
            else ([], file_pdf)
        )
        assert (result.lags, result.usable_rows) == (
            ",".join(map(str, lags)),
            len(usable_pdf),
        )
        if usable_pdf.empty:
            assert (
                result.status == "no_usable_rows"
                and np.isnan([result.label_std, result.fit_rmse_log]).all()
            )
        else:
            assert result.label_std == pytest.approx(
                usable_pdf.label.std(ddof=0), abs=1e-9
            )
            assert result.fit_rmse_log <= result.label_std + 1e-6
            assert result.status == (
                "no_holdout" if usable_pdf.is_holdout.all() else "evaluated"
            )
        if result.status == "evaluated":
            assert (
                result.test_rows == usable_pdf.is_holdout.sum() and result.rmse_log >= 0
            )
            assert result.baseline_rmse_log == pytest.approx(
                baseline_error(usable_pdf), abs=1e-9
            )
        else:
            assert (
                result.test_rows == 0
                and np.isnan([result.baseline_rmse_log, result.rmse_log]).all()
            )
