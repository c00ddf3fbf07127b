"""Tests for custom feature definitions from CLI to saved model to forecast, including validation errors."""

import json

import numpy as np
import pytest

from panelcast.__main__ import main
from panelcast.features import FeatureSet, Formula, Lag, LogLag
from panelcast.models.fitting import build_model
from panelcast.models.predictors import Linear
from panelcast.operators.feature_table import build_features
from panelcast.plans.prediction import predict_on_panel
from tests.support import TYPED_FUTURE, panel, read_csv_folder, series, write_csv_file
from tests.worked_example import FUTURE, HISTORY


def test_train_cli_accepts_feature_definitions(spark, tmp_path):
    definitions = [
        {"kind": "LogLag", "name": "level", "measure": "disease_cases", "rows": 2},
        {
            "kind": "Formula",
            "name": "root_rain",
            "rule": ["sqrt", ["input", "rainfall"]],
        },
    ]
    (tmp_path / "features.json").write_text(
        json.dumps({"features": definitions}, indent=2)
    )
    short_series_row = HISTORY[0] | {"location": "new"}
    history_path = write_csv_file(
        tmp_path / "history.csv", [*HISTORY, short_series_row], list(short_series_row)
    )
    future_path = write_csv_file(tmp_path / "future.csv", FUTURE, list(FUTURE[0]))
    model_path = str(tmp_path / "model")
    main(
        [
            "train",
            history_path,
            model_path,
            "--features",
            str(tmp_path / "features.json"),
            "--all-lags",
            "--least-squares",
        ]
    )
    main(
        [
            "predict",
            model_path,
            history_path,
            future_path,
            str(tmp_path / "forecasts.csv"),
        ]
    )

    forecasts, shap_values = (
        read_csv_folder(tmp_path / name)
        for name in ("forecasts.csv", "shap_values.csv")
    )
    assert forecasts.level[0] == pytest.approx(np.log1p(HISTORY[-2]["disease_cases"]))
    assert forecasts.level[2] == pytest.approx(np.log1p(forecasts.sample_0[0]))
    assert list(forecasts.root_rain) == pytest.approx(list(np.sqrt(forecasts.rainfall)))
    raw_predictions = (
        shap_values.expected_value
        + shap_values.shap__level
        + shap_values.shap__root_rain
    )
    assert list(raw_predictions) == pytest.approx(list(np.log1p(forecasts.sample_0)))


@pytest.mark.parametrize(
    "definition",
    [
        {"kind": "Lead", "measure": "rainfall", "rows": 1},
        {"kind": "Lag", "measure": "rainfall"},
        {"kind": "Lag", "measure": "rainfall", "rows": "2"},
        {"kind": "Formula", "rule": ["cube", ["input", "rainfall"]]},
        {"kind": "Formula", "rule": ["divide", ["input", "rainfall"]]},
        {"kind": "Formula", "rule": ["input", "humidity"]},
    ],
)
def test_invalid_definition_error_includes_feature_name(spark, definition):
    features_json = json.dumps({"features": [{"name": "broken", **definition}]})
    with pytest.raises(ValueError, match="'broken'"):
        build_features(panel(spark, HISTORY), FeatureSet.from_json(features_json))


def forecast_by_location(spark, output_dir, feature, cases, locations):
    features = FeatureSet((feature,))
    model = build_model("line", Linear(0.0, (1.0,)), features.names, [0.0], features)
    history_df = panel(
        spark,
        [
            row
            for name, counts in cases.items()
            for row in series(name, "2023-11", disease_cases=counts)
        ],
    )
    future_rows = [
        row for name in locations for row in series(name, "2024-01", rainfall=[1.0] * 4)
    ]
    future_df = panel(spark, future_rows, TYPED_FUTURE)
    forecasts = (
        predict_on_panel(
            model, history_df, future_df, str(output_dir / "forecasts.csv"), features
        )
        .orderBy("step")
        .collect()
    )
    return {
        name: [row.sample_0 for row in forecasts if row.location == name]
        for name in locations
    }


def test_log_lag_clips_negatives_and_imputes_mean_for_new_locations(spark, tmp_path):
    result = forecast_by_location(
        spark,
        tmp_path,
        LogLag("level", "disease_cases", 1),
        {"old": [17.0, -3.0]},
        ["old", "new"],
    )
    assert result == {"old": [0.0] * 4, "new": pytest.approx([7.0] * 4)}


def test_recursive_forecast_overflow_is_isolated_per_location(spark, tmp_path):
    cases = {"calm": [0.0, 0.0], "wild": [1.0, 500.0]}
    result = forecast_by_location(
        spark, tmp_path, Lag("last", "disease_cases", 1), cases, list(cases)
    )
    assert result == {
        "calm": [0.0] * 4,
        "wild": [pytest.approx(np.expm1(500)), None, None, None],
    }
