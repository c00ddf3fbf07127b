"""Batch SQL equivalents of the final tables produced by ``streams``."""

from panelcast.queries.dataset_sql import (
    ACTUALS,
    FORECASTS,
    HISTORY,
    KEY,
    MEASURES,
    UPLOADS,
    period_to_date,
    build_query,
)
from panelcast.queries.evaluation_sql import MATCHED
from panelcast.queries.features_sql import FEATURE_TABLE
from panelcast.queries.forecasts_sql import PREDICT_BARE_MODEL

STREAM_CSV_INGEST = build_query(
    UPLOADS,
    f"""SELECT file_kind, location, time_period, file_id, line_no, {MEASURES} FROM uploads
        QUALIFY row_number() OVER (PARTITION BY file_kind, location, time_period
                                   ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1""",
)

STREAM_HISTORY_STATE = build_query(
    HISTORY,
    """SELECT location, count(*) AS history_rows, max(time_period) AS last_period,
              last(disease_cases ORDER BY time_period, row_id) AS last_cases,
              list_avg(list(disease_cases ORDER BY time_period, row_id)[-3:]) AS recent_mean_3,
              list_avg(list(disease_cases ORDER BY time_period, row_id)[-6:]) AS recent_mean_6,
              avg(disease_cases) AS case_mean, coalesce(stddev_samp(disease_cases), 0) AS case_std,
              avg(rainfall) AS rainfall_mean, avg(mean_temperature) AS temperature_mean,
              avg(population) AS population_mean
       FROM history GROUP BY location""",
)

STREAM_FEATURES = FEATURE_TABLE

STREAM_FORECAST_REFRESH = build_query(
    FORECASTS,
    "sizes AS (SELECT location, count(*) AS history_rows FROM history GROUP BY location)",
    f"SELECT {KEY}, step, history_rows, sample_0 FROM forecasts JOIN sizes USING (location)",
)

STREAM_BARE_FORECAST = f"SELECT {KEY}, sample_0 FROM ({PREDICT_BARE_MODEL})"

STREAM_MONTHLY_CASES = build_query(
    ACTUALS,
    f"""SELECT c.time_period, count(*) AS reports,
               count(*) FILTER (received_at >= {period_to_date('c.time_period')} + INTERVAL 1 MONTH + INTERVAL 30 DAY)
                   AS late_reports,
               count(DISTINCT c.location) AS locations, sum(a.disease_cases) AS total_cases
        FROM counted c LEFT JOIN actuals a USING (report_id) GROUP BY c.time_period""",
)

STREAM_FORECAST_ACCURACY = build_query(
    MATCHED,
    """SELECT time_period, count(*) AS test_rows, avg(abs(sample_0 - actual)) AS mae,
              sqrt(avg(pow(sample_0 - actual, 2))) AS rmse, avg(sample_0 - actual) AS bias
       FROM matched_rows GROUP BY time_period""",
)
