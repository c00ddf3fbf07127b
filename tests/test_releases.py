"""Tests that forecasts, explanations and live models are published atomically."""

from dataclasses import replace

import numpy as np
import pytest

from panelcast.__main__ import main
from panelcast.models.families import FAMILIES
from panelcast.plans import prediction, publication
from panelcast.plans.prediction import ForecastInputs, predict_on_panel
from panelcast.plans.publication import (
    publish_forecasts,
    read_published,
    compare_releases,
)
from panelcast.sources.releases import ReleaseStore
from tests.support import (
    TYPED_FUTURE,
    panel,
    read_csv_folder,
    series,
    measure_shuffle_rows,
)
from tests.worked_example import (
    EXPECTED_FORECASTS,
    FUTURE,
    HISTORY,
    MODEL,
    linear_model,
)


def power_cut(*arguments):
    raise OSError("power cut")


@pytest.fixture
def inputs(spark):
    return ForecastInputs(
        MODEL, panel(spark, HISTORY), panel(spark, FUTURE, TYPED_FUTURE)
    )


def test_releases_are_visible_only_after_commit(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path / "a [b]"))
    with pytest.raises(OSError), releases.publishing() as failed_path:
        power_cut()
    with releases.publishing() as outer_path, releases.publishing() as inner_path:
        assert releases.is_empty()
    releases.restore(1)
    assert releases.all() == [
        (1, inner_path),
        (2, outer_path),
        (3, inner_path),
    ] and releases.get() == (3, inner_path)
    assert [(path[-8:], error) for path, error in releases.failures().items()] == [
        (failed_path[-8:], "OSError: power cut")
    ]
    with pytest.raises(LookupError, match="none is number 0"):
        releases.get(0)


def test_failed_explanation_preserves_previous_outputs(inputs, tmp_path, monkeypatch):
    predict_on_panel(
        MODEL, inputs.history, inputs.future, str(tmp_path / "forecasts.csv")
    )
    monkeypatch.setattr(prediction, "explain", power_cut)
    with pytest.raises(OSError, match="power cut"):
        predict_on_panel(
            linear_model(1.0),
            inputs.history,
            inputs.future,
            str(tmp_path / "forecasts.csv"),
        )
    forecasts, shap_values = (
        read_csv_folder(tmp_path / name)
        for name in ("forecasts.csv", "shap_values.csv")
    )
    raw_predictions = shap_values.expected_value + shap_values.filter(
        like="shap__"
    ).sum(axis=1)
    assert (
        list(forecasts.sample_0)
        == pytest.approx(EXPECTED_FORECASTS, abs=1e-6)
        == list(np.expm1(raw_predictions))
    )


def test_publish_recovers_from_failure_and_reports_release_diff(
    spark, inputs, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    five_months_df = inputs.future.where("row_id < 6")
    publish_forecasts(
        replace(inputs, model=linear_model(1.0), future=five_months_df), output_dir
    )
    first_release = read_published(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(publication, "explain", power_cut)
        publish_forecasts(inputs, output_dir)
    assert ReleaseStore(spark, output_dir).get().number == 1
    publish_forecasts(
        replace(inputs, model=linear_model(1.0, rainfall=0.01)), output_dir
    )
    assert [row.sample_0 for row in first_release.forecasts.collect()] == pytest.approx(
        [np.expm1(1)] * 5
    )

    *matched_rows, new_row = sorted(compare_releases(spark, output_dir).collect())
    rainfall = np.array([row["rainfall"] for row in FUTURE])
    assert {
        (row.release_no, row.previous_explained_raw, row.main_feature)
        for row in matched_rows
    } == {(2, 1, "rainfall")}
    assert [row.main_change for row in matched_rows] == pytest.approx(
        0.01 * (rainfall - rainfall.mean())[:5]
    )
    assert [row.explained_raw for row in matched_rows] == pytest.approx(
        1 + 0.01 * rainfall[:5]
    )
    assert (new_row.step, new_row.previous_sample_0, new_row.main_feature) == (
        6,
        None,
        None,
    )
    main(["restore", output_dir, "2"])
    assert set(
        compare_releases(spark, output_dir)
        .select("main_feature", "main_change")
        .collect()
    ) == {("cases_diff_1", 0)}


def test_single_shuffle_sorts_both_outputs(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(prediction, "FORECASTS_PER_TASK", 200, raising=False)
    rows = [
        row
        for i in range(50)
        for row in series(f"place {i * 7 % 50}", "2023-07", rainfall=range(12))
    ]
    large_inputs = replace(inputs, future=panel(spark, rows[::-1], TYPED_FUTURE))
    assert measure_shuffle_rows(
        spark, lambda: publish_forecasts(large_inputs, str(tmp_path))
    )[1] < len(rows)
    for name in ("forecasts.csv", "shap_values.csv"):
        output_pdf = read_csv_folder(next(tmp_path.rglob(name)))
        keys = list(zip(output_pdf.location, output_pdf.time_period))
        assert keys == sorted((row["location"], row["time_period"]) for row in rows)


def test_forecast_start_is_cached_per_history_across_models(inputs):
    assert replace(inputs, model=linear_model(1.0)).start() is inputs.start()
    assert (
        replace(inputs, history=inputs.history.where("row_id < 9")).start().defaults
        != inputs.start().defaults
    )
