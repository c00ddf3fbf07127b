"""SQL equivalents of the queries in ``features``."""

from panelcast.queries.dataset_sql import (
    ALL_FEATURES,
    FEATURED,
    FEATURES,
    HISTORY,
    KEY,
    LABELLED,
    build_query,
)

FEATURE_TABLE = build_query(
    FEATURED, f"SELECT {KEY}, disease_cases, {ALL_FEATURES} FROM featured"
)

CUSTOM_FEATURE_TABLE = build_query(
    HISTORY,
    f"""SELECT {KEY}, lag(disease_cases, 12) OVER w AS cases_lag_12, lag(rainfall, 2) OVER w AS rainfall_lag_2,
               avg(disease_cases) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS cases_roll_mean_12,
               avg(mean_temperature) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS temp_mean_prior,
               mean_temperature - temp_mean_prior AS temp_anomaly
        FROM history WINDOW w AS (PARTITION BY location ORDER BY time_period, row_id)""",
)

LAG_SELECTION = build_query(
    HISTORY,
    "sizes AS (SELECT count(*) AS size FROM history GROUP BY location)",
    """lags AS (
        SELECT lag_no, (SELECT min(size) FROM sizes) AS smallest_size,
               (SELECT count(*) FROM sizes WHERE size <= lag_no) AS short_locations
        FROM (VALUES (1), (2), (3)) candidates(lag_no))""",
    "SELECT *, coalesce(lag_no < smallest_size, false) AS is_kept FROM lags",
)

HOLDOUT_SPLIT = build_query(
    LABELLED, f"SELECT {KEY}, disease_cases, label, is_holdout FROM labelled"
)

VALIDATION_SPLIT = build_query(
    LABELLED, f"SELECT {KEY}, position, is_validation FROM positioned"
)

TRAINING_ROW_COUNTS = build_query(
    LABELLED,
    """SELECT f.location, count(*) AS history_rows, count(*) FILTER (f.series_position <= 3) AS warmup_rows,
              count(*) FILTER (f.series_position > 3 AND is_holdout IS NULL) AS incomplete_rows,
              count(*) FILTER (NOT is_holdout) AS train_rows, count(*) FILTER (is_holdout) AS holdout_rows
       FROM featured f LEFT JOIN labelled USING (row_id) GROUP BY ALL""",
)

TRAINING_SAMPLE = build_query(
    LABELLED,
    f"""SELECT row_number() OVER (ORDER BY md5('42:' || row_id), row_id) AS draw_no, {KEY}, label, {ALL_FEATURES}
        FROM labelled QUALIFY draw_no <= 30""",
)

# Conditions under which forecasting imputes a feature that is null in training.
_IMPUTATION_CONDITIONS = {
    "population": "default_population IS NOT NULL",
    "cases_diff_1": "true",
    "cases_roll_mean_3": "true",
    "cases_roll_mean_6": "true",
    "cases_growth": "series_position = 1 OR series_position = 2 AND default_cases <> -1",
    "cases_per_100k": "coalesce(population, default_population) <> -1",
    "rainfall_roll_mean_3": "series_position = 1 AND default_rainfall IS NOT NULL",
    "temp_roll_mean_3": "series_position = 1 AND default_temperature IS NOT NULL",
    "location_case_mean_prior": "true",
    "disease_cases_lag_1": "true",
    "disease_cases_lag_2": "true",
    "disease_cases_lag_3": "true",
}

FEATURE_PARITY_CHECK = build_query(
    FEATURED,
    """with_defaults AS (
        SELECT *, avg(disease_cases) OVER w AS default_cases, avg(population) OVER w AS default_population,
               avg(rainfall) OVER w AS default_rainfall, avg(mean_temperature) OVER w AS default_temperature
        FROM featured WINDOW w AS (PARTITION BY location))""",
    " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count({name}) AS equal_rows, 0 AS different_rows,
                   count(*) FILTER ({name} IS NULL AND ({_IMPUTATION_CONDITIONS.get(name, "false")})) AS forecast_only_rows,
                   0 AS training_only_rows, count(*) - equal_rows - forecast_only_rows AS null_rows
            FROM with_defaults"""
        for name in FEATURES
    ),
)
