"""DuckDB reference SQL for the ``evaluation`` queries."""

from panelcast.queries.dataset_sql import (
    ACTUALS,
    FORECASTS,
    HISTORY,
    KEY,
    LABELLED,
    period_to_date,
    metrics,
    recursive_forecast_cte,
    scored_cte,
    build_query,
)

_HOLDOUT = "(FROM labelled WHERE is_holdout)"
_MAIN_MODEL_FILTER = "model_name = 'final_blend'"
_BASE_MODEL_FILTER = "model_name IN ('linear', 'random_forest', 'extra_trees', 'boosted_deep', 'boosted_shallow')"
_ONE_STEP_METRICS = metrics("disease_cases", "prediction", "raw")
_FORECAST_METRICS = metrics("actual", "sample_0", "ln(1 + sample_0)")

ONE_STEP_SCORES = build_query(
    LABELLED,
    scored_cte("labelled", _MAIN_MODEL_FILTER),
    f"SELECT {KEY}, disease_cases, is_holdout, raw, prediction FROM scored",
)

_BASELINES = f"""tested AS (
    SELECT *, (SELECT avg(label) FROM positioned) AS mean_label FROM labelled
    WHERE is_holdout AND EXISTS (FROM positioned)),
baselines AS (
    SELECT 'log_mean' AS predictor, {_ONE_STEP_METRICS}
    FROM (SELECT disease_cases, mean_label AS raw, greatest(exp(raw) - 1, 0) AS prediction FROM tested)
    UNION ALL
    SELECT 'previous_row', {_ONE_STEP_METRICS}
    FROM (SELECT disease_cases, greatest(disease_cases_lag_1, 0) AS prediction, ln(1 + prediction) AS raw FROM tested))
"""

BASELINE_METRICS = build_query(LABELLED, _BASELINES, "SELECT * FROM baselines")

_BY_MODEL = f"""{scored_cte(_HOLDOUT, "target_transform = 'log1p'")},
by_model AS (
    SELECT model_name, {_ONE_STEP_METRICS}
    FROM saved_models m LEFT JOIN scored USING (model_name) WHERE m.target_transform = 'log1p' GROUP BY model_name)"""

HOLDOUT_METRICS_BY_MODEL = build_query(LABELLED, _BY_MODEL, "SELECT * FROM by_model")

HOLDOUT_METRICS_BY_LOCATION = build_query(
    LABELLED,
    scored_cte(_HOLDOUT, _MAIN_MODEL_FILTER),
    f"SELECT location, {_ONE_STEP_METRICS} FROM scored GROUP BY location",
)


def _baseline_ratio(metric: str) -> str:
    return f"CASE WHEN b.{metric} IS NOT NULL THEN m.{metric} / greatest(b.{metric}, 1e-8) END"


CANDIDATE_SELECTION = build_query(
    LABELLED,
    _BASELINES,
    _BY_MODEL,
    f"""scores AS (
        SELECT model_name[6:] AS eval_metric, {_baseline_ratio('rmse')} AS rmse_ratio, {_baseline_ratio('mae')} AS mae_ratio,
               {_baseline_ratio('mape_pct_nonzero_targets')} AS mape_ratio,
               1 - m.within_20pct_accuracy_nonzero_targets AS within_gap,
               0.35 * rmse_ratio + 0.25 * mae_ratio + 0.25 * mape_ratio + 0.15 * within_gap AS score
        FROM by_model m JOIN baselines b ON predictor = 'log_mean'
        WHERE model_name IN ('eval_rmse', 'eval_mae', 'eval_mape'))""",
    """SELECT *, row_number() OVER (ORDER BY score NULLS LAST, list_position(['rmse', 'mae', 'mape'], eval_metric))
                 AS place, place = 1 AS is_selected
       FROM scores""",
)

_SCORED_VALIDATION = scored_cte(
    "(FROM positioned WHERE is_validation)", _BASE_MODEL_FILTER
)

# The base model outputs on the validation set, which ``ensemble_weights`` blends.
VALIDATION_OUTPUTS = build_query(
    LABELLED, _SCORED_VALIDATION, "SELECT row_id, model_name, label, raw FROM scored"
)

VALIDATION_LEADERBOARD = build_query(
    LABELLED,
    _SCORED_VALIDATION,
    f"""losses AS (
        SELECT unnest(['rmse', 'mae', 'mape']) AS objective, model_name,
               unnest([sqrt(avg(pow(label - raw, 2))), avg(abs(label - raw)),
                       avg(abs((label - raw) / label)) FILTER (abs(label) > 1e-6)]) AS validation_loss
        FROM saved_models LEFT JOIN scored USING (model_name) WHERE {_BASE_MODEL_FILTER} GROUP BY model_name)""",
    """SELECT *, row_number() OVER (PARTITION BY objective ORDER BY validation_loss NULLS LAST, model_name) AS place
       FROM losses""",
)

MATCHED = f"""{FORECASTS},
{ACTUALS},
matched_rows AS (
    SELECT location, time_period, step, sample_0, disease_cases AS actual
    FROM forecasts JOIN actuals USING (location, time_period) WHERE sample_0 IS NOT NULL)"""

FORECAST_ACCURACY = build_query(
    MATCHED,
    f"SELECT coalesce(m.step, 0) AS step, {_FORECAST_METRICS} FROM matched_rows m GROUP BY ROLLUP (m.step)",
)

WORST_FORECAST_LOCATIONS = build_query(
    MATCHED,
    """errors AS (
        SELECT location, count(*) AS test_rows, avg(abs(sample_0 - actual)) AS mae, avg(sample_0 - actual) AS bias
        FROM matched_rows GROUP BY location)""",
    "SELECT row_number() OVER (ORDER BY mae DESC, location) AS place, * FROM errors QUALIFY place <= 100",
)

_BACKTEST_FORECASTS = build_query(
    HISTORY,
    "dated AS (SELECT *, unnest(['2022-06', '2022-12', '2023-06']) AS past FROM history)",
    f"""hidden AS (
        FROM dated WHERE date_diff('month', {period_to_date('past')}, {period_to_date('time_period')}) BETWEEN 1 AND 6
        QUALIFY row_id = max(row_id) OVER (PARTITION BY past, location, time_period))""",
    recursive_forecast_cte(
        "FROM dated WHERE time_period <= past",
        """SELECT * RENAME (disease_cases AS actual), past AS run, 'final_blend' AS model_name,
                  CAST(NULL AS DOUBLE) AS observed,
                  row_number() OVER (PARTITION BY past, location ORDER BY time_period) AS step
           FROM hidden""",
    ),
    "SELECT run AS origin, step, sample_0, actual FROM forecasts WHERE actual >= 0 AND sample_0 IS NOT NULL",
)

BACKTEST_ROLLING_ORIGIN = f"SELECT origin, step, {_FORECAST_METRICS} FROM ({_BACKTEST_FORECASTS}) GROUP BY origin, step"


def _interval_bound_sql(decile: int) -> str:
    bound = f"(1 + sample_0) * exp(errors[({decile} * len(errors) + 9) // 10]) - 1"
    return f"if({bound} < 0, 0, {bound})"


FORECAST_INTERVALS = f"""
    SELECT {KEY}, step, sample_0, coalesce(len(errors), 0) AS error_rows,
           {_interval_bound_sql(1)} AS lower_cases, {_interval_bound_sql(9)} AS upper_cases
    FROM ({build_query(FORECASTS, f"SELECT {KEY}, step, sample_0 FROM forecasts")})
    LEFT JOIN (SELECT step, list_sort(list(ln(1 + actual) - ln(1 + sample_0))) AS errors
               FROM ({_BACKTEST_FORECASTS}) GROUP BY step) USING (step)"""
