"""DuckDB reference SQL for the ``exports`` queries."""

from panelcast.queries.dataset_sql import EXPORT, build_query

CONVERT_WIDE_EXPORT = build_query(EXPORT, "SELECT * FROM converted")

WIDE_EXPORT_LONG_FORM = build_query(
    EXPORT, "SELECT * EXCLUDE (panel_column) FROM export_cells"
)

WIDE_INDICATOR_AUDIT = build_query(
    EXPORT,
    """SELECT coalesce(dataname, '') AS dataname, panel_column, count(DISTINCT row_id) AS export_rows,
              count(DISTINCT organisationunitname) FILTER (organisationunitname <> '') AS locations,
              count(cell_value) AS number_cells, count(*) - count(cell_value) AS missing_cells,
              min(time_period) FILTER (cell_value IS NOT NULL) AS first_period,
              max(time_period) FILTER (cell_value IS NOT NULL) AS last_period
       FROM export_cells GROUP BY 1, 2""",
)

WIDE_NAMESAKE_CONFLICTS = build_query(
    EXPORT,
    """SELECT location, time_period, panel_column, count(*) AS source_rows,
              count(DISTINCT organisationunitid) AS units, arg_min(cell_value, row_id) AS kept_value,
              min(cell_value) AS min_value, max(cell_value) AS max_value
       FROM export_numbers GROUP BY ALL HAVING count(DISTINCT cell_value) > 1""",
)
