"""SQL equivalents of the queries in ``forecasts``."""

from panelcast.queries.dataset_sql import (
    ACTUALS,
    DERIVED_FEATURES,
    FEATURES,
    FORECASTS,
    FUTURE,
    HISTORY,
    KEY,
    LABELLED,
    MEASURES,
    DEFAULT_RUN,
    UPLOADS,
    WHOLE_HISTORY,
    recursive_forecast_cte,
    scored_cte,
    build_query,
)

_COVARIATE_COLUMNS = "rainfall, mean_temperature, population"

PREDICT_CASES = build_query(
    FORECASTS,
    f"SELECT {KEY}, step, {_COVARIATE_COLUMNS}, remark, sample_0, {DERIVED_FEATURES} FROM forecasts",
)

PREDICT_BARE_MODEL = build_query(
    FUTURE,
    scored_cte("future", "model_name = 'bare'", FEATURES[:3]),
    f"SELECT {KEY}, {_COVARIATE_COLUMNS}, remark, raw AS sample_0 FROM scored",
)

HISTORY_DEFAULTS = build_query(
    HISTORY,
    f"""SELECT if(grouping(location) = 1, 'global', 'location') AS scope, coalesce(location, '') AS location,
               count(*) AS history_rows,
               {", ".join(f"if(count(*) = 0, 0, avg({name})) AS {name}" for name in MEASURES.split(", "))}
        FROM history GROUP BY ROLLUP (history.location)""",
)

FORECAST_STATE = build_query(
    HISTORY,
    """SELECT location, count(*) AS history_rows, max(time_period) AS last_period,
              list(disease_cases ORDER BY time_period, row_id)[-6:] AS cases_tail,
              list(rainfall ORDER BY time_period, row_id)[-3:] AS rainfall_tail,
              list(mean_temperature ORDER BY time_period, row_id)[-3:] AS temperature_tail,
              avg(disease_cases) AS case_mean, coalesce(stddev_samp(disease_cases), 0) AS case_std
       FROM history GROUP BY location""",
)

POPULATION_IMPUTATION = build_query(
    HISTORY,
    FUTURE,
    "means AS (SELECT location, avg(population) AS mean, true AS known FROM history GROUP BY location)",
    f"""SELECT {KEY},
               coalesce(f.population, if(known, mean, (SELECT if(count(*) = 0, 0, avg(population)) FROM history)))
                   AS population,
               CASE WHEN f.population IS NOT NULL THEN 'row' WHEN known THEN 'location' ELSE 'global' END
                   AS population_source
        FROM future f LEFT JOIN means USING (location)""",
)

CLIMATE_MEDIAN_FILL = build_query(
    LABELLED,
    FUTURE,
    f"""SELECT {KEY}, coalesce(f.rainfall, (SELECT median(rainfall) FROM labelled)) AS rainfall,
               coalesce(f.mean_temperature, (SELECT median(mean_temperature) FROM labelled)) AS mean_temperature,
               f.rainfall IS NULL AS rainfall_filled, f.mean_temperature IS NULL AS temperature_filled
        FROM future f""",
)

FIRST_STEP_FEATURES = build_query(
    FORECASTS,
    f"""SELECT {KEY}, rainfall, mean_temperature, population_used AS population, {DERIVED_FEATURES}
        FROM forecasts WHERE step = 1""",
)

EXTEND_HISTORY = build_query(
    FORECASTS,
    f"""SELECT false AS is_forecast, {KEY}, {MEASURES} FROM history
        UNION ALL SELECT true, {KEY}, {_COVARIATE_COLUMNS}, sample_0 FROM forecasts""",
)

FORECAST_ALL_BUNDLES = build_query(
    HISTORY,
    FUTURE,
    recursive_forecast_cte(
        WHOLE_HISTORY,
        """SELECT future.*, model_name, model_name AS run, 'all' AS past, CAST(NULL AS DOUBLE) AS observed
           FROM future JOIN saved_models ON is_bundle""",
    ),
    f"SELECT model_name, {KEY}, step, raw, sample_0 FROM forecasts",
)

FORECAST_CLIMATE_SCENARIOS = build_query(
    HISTORY,
    FUTURE,
    recursive_forecast_cte(
        WHOLE_HISTORY,
        f"""SELECT * REPLACE (rainfall * CASE run WHEN 'wet' THEN 1.25 WHEN 'dry' THEN 0.75 ELSE 1 END AS rainfall,
                              mean_temperature + if(run = 'warm', 2, 0) AS mean_temperature), {DEFAULT_RUN}
            FROM (SELECT *, unnest(['base', 'wet', 'dry', 'warm']) AS run FROM future)""",
    ),
    f"""SELECT run AS scenario, {KEY}, step, sample_0,
               sample_0 - sum(sample_0) FILTER (run = 'base') OVER (PARTITION BY row_id) AS change_from_base
        FROM forecasts""",
)

CUSTOM_FEATURE_FORECAST = build_query(
    HISTORY,
    FUTURE,
    """pasts AS (
        SELECT location, list(disease_cases ORDER BY time_period, row_id) AS cases,
               list(rainfall ORDER BY time_period, row_id) AS rains,
               list(mean_temperature ORDER BY time_period, row_id) AS heats
        FROM history GROUP BY location)""",
    """walk AS (
        SELECT location, 0 AS done, coalesce(cases, []) AS cases, coalesce(rains, []) AS rains,
               coalesce(heats, []) AS heats, CAST(NULL AS DOUBLE[]) AS shown
        FROM future LEFT JOIN pasts USING (location) WHERE step = 1
        UNION ALL
        SELECT location, step,
               list_append(cases, greatest(0, 0.4 * coalesce(x[1], 0) + 0.5 * coalesce(x[3], 0)
                                              + 0.02 * coalesce(x[2], 0) + 0.3 * coalesce(x[5], 0))),
               list_append(rains, rainfall), list_append(heats, mean_temperature), x
        FROM (SELECT *, [cases[-12], rains[-2], list_avg(cases[-12:]), list_avg(heats),
                         mean_temperature - list_avg(heats)] AS x
              FROM walk JOIN future USING (location) WHERE step = done + 1))""",
    f"""SELECT {KEY}, step, cases[-1] AS sample_0, shown[1] AS cases_lag_12, shown[2] AS rainfall_lag_2,
               shown[3] AS cases_roll_mean_12, shown[4] AS temp_mean_prior, shown[5] AS temp_anomaly
        FROM walk JOIN future USING (location) WHERE step = done""",
)

FORECAST_PER_FILE = build_query(
    HISTORY,
    UPLOADS,
    recursive_forecast_cte(
        WHOLE_HISTORY,
        f"""SELECT file_id AS run, line_no, location, time_period, rainfall, mean_temperature, {DEFAULT_RUN},
                   if(list_contains(header, 'population'), population,
                      (SELECT if(count(*) = 0, 0, avg(population)) FROM history)) AS population,
                   row_number() OVER (PARTITION BY file_id, location ORDER BY time_period, line_no) AS step
            FROM uploads WHERE file_kind = 'future'""",
    ),
    """SELECT run AS file_id, line_no, location, time_period, step, population_used AS population, sample_0
       FROM forecasts""",
)

FORECAST_RESUME = build_query(
    FORECASTS,
    f"SELECT {KEY}, step, if(step <= 3, 1, 2) AS run_no, sample_0 FROM forecasts",
)

REFORECAST_WITH_ACTUALS = build_query(
    HISTORY,
    FUTURE,
    ACTUALS,
    recursive_forecast_cte(
        WHOLE_HISTORY,
        """SELECT f.*, 'all' AS past, 'final_blend' AS model_name,
                  if(run = 'revised' AND time_period <= '2024-03', disease_cases, NULL) AS observed
           FROM (SELECT *, unnest(['first', 'revised']) AS run FROM future) f
           LEFT JOIN actuals USING (location, time_period)""",
    ),
    f"""SELECT {KEY}, step, observed AS observed_cases,
               sum(f.sample_0) FILTER (run = 'first') OVER (PARTITION BY row_id) AS previous_sample_0,
               if(observed IS NULL, f.sample_0, NULL) AS sample_0
        FROM forecasts f QUALIFY run = 'revised'""",
)
