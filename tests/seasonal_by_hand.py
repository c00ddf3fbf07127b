"""Row-by-row reference implementation of the seasonal least-squares forecast, without Spark."""

from collections import defaultdict

import numpy as np
import pandas as pd


def _mean(values):
    non_missing = [value for value in values if not np.isnan(value)]
    return np.mean(non_missing) if non_missing else np.nan


def _features(history, row):
    def lag(column, offset):
        return history[-offset][column] if len(history) >= offset else np.nan

    prior_mean_temperature = _mean(
        prior_row["mean_temperature"] for prior_row in history
    )
    return {
        "rainfall": row["rainfall"],
        "cases_lag_12": lag("disease_cases", 12),
        "rainfall_lag_2": lag("rainfall", 2),
        "cases_roll_mean_12": _mean(
            prior_row["disease_cases"] for prior_row in history[-12:]
        ),
        "temp_mean_prior": prior_mean_temperature,
        "temp_anomaly": row["mean_temperature"] - prior_mean_temperature,
        "log_cases_lag_1": np.log1p(np.maximum(lag("disease_cases", 1), 0)),
    }


def seasonal_forecasts(history, future):
    """Return the expected ``custom_feature_bundle`` output for typed history and future rows with a ``step`` column.

    Once a location's forecast overflows, it and all later forecasts for that location are NaN.
    """
    history_by_location = defaultdict(list)
    training_rows = []
    for row in history.sort_values(["time_period", "row_id"]).to_dict("records"):
        training_rows.append(
            _features(history_by_location[row["location"]], row)
            | {"cases": row["disease_cases"]}
        )
        history_by_location[row["location"]].append(row)
    train_df = pd.DataFrame(training_rows).dropna().query("cases > -1")
    labels = np.log1p(train_df.pop("cases"))
    *coefficients, intercept = np.linalg.lstsq(train_df.assign(one=1.0), labels)[0]
    medians = train_df.median()
    overflowed_locations = set()
    forecasts = []
    for row in future.sort_values("step").to_dict("records"):
        features = _features(history_by_location[row["location"]], row)
        with np.errstate(over="ignore"):
            cases = max(
                np.expm1(
                    pd.Series(features).fillna(medians) @ coefficients + intercept
                ),
                0.0,
            )
        if np.isinf(cases) or row["location"] in overflowed_locations:
            overflowed_locations.add(row["location"])
            cases = np.nan
        history_by_location[row["location"]].append(row | {"disease_cases": cases})
        keys = {
            name: row[name] for name in ("row_id", "location", "time_period", "step")
        }
        forecasts.append(
            {**keys, "train_rows": len(train_df), **features, "sample_0": cases}
        )
    return pd.DataFrame(forecasts)
