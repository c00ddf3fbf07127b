"""SQL equivalents of the queries in ``inputs``."""

from panelcast.queries.dataset_sql import (
    FUTURE,
    HISTORY,
    MEASURES,
    UPLOADS,
    period_to_date,
    parse_month,
    number,
    build_query,
)

HISTORY_INGEST = build_query(HISTORY, "SELECT * FROM history")

FUTURE_INGEST = build_query(FUTURE, "SELECT * FROM future")

CSV_FILES_INGEST = build_query(
    UPLOADS,
    f"SELECT file_id, line_no, file_kind, location, time_period, {MEASURES} FROM uploads",
)

CSV_FILES_SCHEMA_CHECK = build_query(
    UPLOADS,
    """expected AS (
        SELECT *, ['time_period', 'location', 'rainfall', 'mean_temperature', 'population', 'disease_cases'] AS known,
               if(file_kind = 'history', known, known[:5]) AS required
        FROM headers)""",
    """repeats AS (SELECT file_id FROM uploads GROUP BY file_id, location, time_period HAVING count(*) > 1)""",
    """findings AS (
        SELECT file_id, file_kind,
               coalesce(array_to_string(list_sort(list_filter(required, lambda n: NOT list_contains(header, n))), ','),
                        '') AS missing_columns,
               coalesce(array_to_string(list_sort(list_distinct(list_filter(header,
                   lambda n: NOT list_contains(known || ['', 'Unnamed: 0'], n)))), ','), '') AS extra_columns,
               list_has_any(header, ['', 'Unnamed: 0']) AS has_index_column,
               (SELECT count(*) FROM data_lines l WHERE l.file_id = e.file_id) AS data_lines,
               (SELECT count(*) FROM data_lines l WHERE l.file_id = e.file_id AND NOT accepted) AS rejected_lines,
               (SELECT count(*) FROM repeats r WHERE r.file_id = e.file_id) AS repeated_keys
        FROM expected e)""",
    """SELECT *, data_lines > 0 AND missing_columns || extra_columns = '' AND rejected_lines + repeated_keys = 0
                 AS is_valid
       FROM findings""",
)

_VALIDATION_RULES = {
    "no_location": "coalesce(location, '') = ''",
    "bad_period": "period IS NULL",
}
for _name in MEASURES.split(", "):
    _VALIDATION_RULES[f"blank_{_name}"] = f"coalesce(trim({_name}, ' '), '') = ''"
    _VALIDATION_RULES[f"junk_{_name}"] = (
        f"trim({_name}, ' ') <> '' AND {number(_name)} IS NULL"
    )
_VALIDATION_RULES["negative_cases"] = f"{number('disease_cases')} < 0"
_VALIDATION_RULES["repeated_key"] = (
    "location <> '' AND period IS NOT NULL AND row_id > first_of_key"
)

HISTORY_VALIDATION = build_query(
    f"""checked AS (
        SELECT *, {parse_month('time_period')} AS period, min(row_id) OVER (PARTITION BY location, period) AS first_of_key
        FROM case_history)""",
    " UNION ALL ".join(
        f"SELECT '{rule}' AS rule, count(*) AS violations, min(row_id) AS first_row_id FROM checked WHERE {predicate}"
        for rule, predicate in _VALIDATION_RULES.items()
    ),
)

FORECAST_REQUEST_CHECK = build_query(
    HISTORY,
    FUTURE,
    "known AS (SELECT location, count(*) AS size, max(time_period) AS last_history FROM history GROUP BY ALL)",
    f"""SELECT location, count(*) AS future_rows, coalesce(size, 0) AS history_rows,
               min(time_period) AS first_future, last_history,
               CASE WHEN size > 0 THEN
                   greatest(date_diff('month', {period_to_date('last_history')}, {period_to_date('first_future')}) - 1, 0)
               END AS gap_months,
               count(*) FILTER (time_period <= last_history) AS overlap_rows,
               count(*) - count(DISTINCT time_period) AS repeated_rows,
               count(*) - count(rainfall + mean_temperature) AS incomplete_rows, history_rows < 3 AS cold_start
        FROM future LEFT JOIN known USING (location) GROUP BY location, size, last_history""",
)

CALENDAR_GAPS = build_query(
    HISTORY,
    f"""neighbours AS (
        SELECT location, day, lead(day) OVER (PARTITION BY location ORDER BY day) AS next_day
        FROM (SELECT DISTINCT location, {period_to_date('time_period')} AS day FROM history))""",
    """SELECT location, strftime(day + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
              strftime(next_day - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
              date_diff('month', day, next_day) - 1 AS missing_months
       FROM neighbours WHERE missing_months > 0""",
)

ADAPTER_COLUMNS = build_query(
    HISTORY,
    f"""SELECT *, disease_cases AS cases, population AS e, month({period_to_date('time_period')}) AS month,
               year({period_to_date('time_period')}) AS id_year, location AS id_spat, rainfall AS rainsum,
               mean_temperature AS meantemperature
        FROM history""",
)

PANEL_SORTED_EXPORT = build_query(
    HISTORY,
    """SELECT row_number() OVER (ORDER BY location, time_period, row_id) AS position,
              row_number() OVER (PARTITION BY location ORDER BY time_period, row_id) AS series_position, *
       FROM history""",
)

# The exact counts that ``monthly_coverage_approx`` estimates.
MONTHLY_COVERAGE = build_query(
    HISTORY,
    """SELECT time_period, count(*) AS history_rows, count(DISTINCT location) AS locations,
              count(DISTINCT location) FILTER (disease_cases > 0) AS locations_with_cases
       FROM history GROUP BY ALL""",
)
