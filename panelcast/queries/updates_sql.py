"""Non-incremental SQL equivalents of the queries in ``updates``."""

from panelcast.queries.dataset_sql import (
    ACTUALS,
    ALL_FEATURES,
    EXPORT,
    HISTORY,
    MEASURES,
    UPLOADS,
    features_cte,
    build_query,
)

_VERSIONS = """every_version AS (
    SELECT *, false AS is_new FROM history
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(disease_cases, 0) AS disease_cases), true AS is_new
    FROM uploads WHERE file_kind = 'history')"""

PANEL_UPSERT = build_query(
    HISTORY,
    UPLOADS,
    _VERSIONS,
    f"""SELECT location, time_period, {MEASURES}, file_id AS source_file_id, count(*) OVER same_key AS versions
        FROM every_version WINDOW same_key AS (PARTITION BY location, time_period)
        QUALIFY row_number() OVER (same_key ORDER BY is_new DESC, received_at DESC, file_id DESC, line_no DESC,
                                                     row_id DESC) = 1""",
)

ACTUALS_UPSERT = build_query(ACTUALS, "SELECT * FROM actuals")

WIDE_EXPORT_MERGE = build_query(
    HISTORY,
    EXPORT,
    "old_rows AS (FROM history QUALIFY row_id = max(row_id) OVER (PARTITION BY location, time_period))",
    """merged AS (
        SELECT location, time_period, coalesce(n.rainfall, o.rainfall) AS rainfall,
               coalesce(n.mean_temperature, o.mean_temperature) AS mean_temperature,
               coalesce(n.population, o.population) AS population,
               coalesce(n.disease_cases, o.disease_cases, 0) AS disease_cases,
               o.row_id, [o.rainfall, o.mean_temperature, o.population, o.disease_cases] AS old_values
        FROM old_rows o FULL JOIN converted n USING (location, time_period))""",
    f"""SELECT location, time_period, {MEASURES},
               CASE WHEN row_id IS NULL THEN 'inserted' WHEN old_values IS DISTINCT FROM [{MEASURES}] THEN 'updated'
                    ELSE 'unchanged' END AS action
        FROM merged""",
)

FEATURE_TABLE_REFRESH = build_query(
    HISTORY,
    UPLOADS,
    _VERSIONS,
    features_cte("every_version", "time_period, is_new, row_id, file_id, line_no"),
    f"""SELECT location, series_position, time_period, is_new, disease_cases, {ALL_FEATURES}
        FROM featured QUALIFY bool_or(is_new) OVER (PARTITION BY location ORDER BY series_position)""",
)
