"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour clarity over scalability and are meant for small data, using whole-location windows, lists and recursion.
"""

FEATURES = (
    "rainfall",
    "mean_temperature",
    "population",
    "month_sin",
    "month_cos",
    "cases_diff_1",
    "cases_roll_mean_3",
    "cases_roll_mean_6",
    "cases_growth",
    "cases_per_100k",
    "rain_temp_interaction",
    "rainfall_roll_mean_3",
    "temp_roll_mean_3",
    "location_case_mean_prior",
    "location_case_std_prior",
    "disease_cases_lag_1",
    "disease_cases_lag_2",
    "disease_cases_lag_3",
)
ALL_FEATURES = ", ".join(FEATURES)
DERIVED_FEATURES = ", ".join(FEATURES[3:])
KEY = "row_id, location, time_period"
MEASURES = "rainfall, mean_temperature, population, disease_cases"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by the final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def number(column: str) -> str:
    """Return SQL that parses a string column as a finite double, or null if invalid."""
    is_decimal = rf"regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"


def parse_month(column: str) -> str:
    """Return SQL that parses a string column as a ``YYYY-MM`` period, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '(19|20)[0-9]{{2}}-[0-9]{{2}}(-[0-9]{{2}})?')
        AND try_cast(left({trimmed} || '-01', 10) AS DATE) IS NOT NULL THEN left({trimmed}, 7) END"""


def period_to_date(period: str) -> str:
    """Return SQL that converts a period to the first day of its month."""
    return f"CAST({period} || '-01' AS DATE)"


def metrics(y: str, y_pred: str, raw: str) -> str:
    """Return a select list that computes ``test_rows`` and the six holdout metrics."""
    rel_error = f"CASE WHEN abs({y}) > 1e-6 THEN abs(({y} - {y_pred}) / ({y} + 1)) END"
    return f"""count({y}) AS test_rows, avg(abs({y} - {y_pred})) AS mae, sqrt(avg(pow({y} - {y_pred}, 2))) AS rmse,
        CASE WHEN count({y}) < 2 THEN NULL
             WHEN count(DISTINCT {y}) = 1 THEN CAST(bool_and({y} = {y_pred}) AS DOUBLE)
             ELSE 1 - avg(pow({y} - {y_pred}, 2)) / var_pop({y}) END AS r2,
        sqrt(avg(pow(ln(1 + {y}) - {raw}, 2))) AS rmse_log, 100 * avg({rel_error}) AS mape_pct_nonzero_targets,
        avg(CAST({rel_error} <= 0.2 AS DOUBLE)) AS within_20pct_accuracy_nonzero_targets"""


_COVARIATES = ", ".join(f"{number(f't.{name}')} AS {name}" for name in FEATURES[:3])
_TYPED = f"t.location, {parse_month('t.time_period')} AS time_period"
_HAS_KEY = f"t.location <> '' AND {parse_month('t.time_period')} IS NOT NULL"

HISTORY = f"""history AS (
    SELECT row_id, {_TYPED}, {_COVARIATES}, coalesce({number('t.disease_cases')}, 0) AS disease_cases
    FROM case_history t WHERE {_HAS_KEY})"""

FUTURE = f"""future AS (
    SELECT {KEY}, CAST(row_number() OVER (PARTITION BY location ORDER BY time_period, row_id) AS INT) AS step,
           rainfall, mean_temperature, population, remark
    FROM (SELECT row_id, {_TYPED}, {_COVARIATES}, remark FROM future_climate t WHERE {_HAS_KEY}))"""

ACTUALS = f"""counted AS (
    SELECT DISTINCT report_id, {_TYPED}, {number('t.disease_cases')} AS disease_cases, received_at
    FROM case_reports t WHERE {_HAS_KEY} AND {number('t.disease_cases')} >= 0),
actuals AS (
    SELECT location, time_period, disease_cases, report_id,
           count(*) OVER (PARTITION BY location, time_period) AS reports
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY location, time_period ORDER BY received_at DESC, report_id DESC) = 1)"""

_CELLS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}"
    for name in ("location", "time_period", *MEASURES.split(", "))
)

UPLOADS = f"""file_lines AS (
    SELECT file_id, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
    FROM (SELECT file_id, string_split_regex(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n') AS texts
          FROM panel_files)),
file_fields AS (
    SELECT file_id, line_no,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM file_lines WHERE line <> ''),
headers AS (
    SELECT p.file_id, file_kind, received_at, coalesce(fields, []) AS header
    FROM panel_files p LEFT JOIN file_fields f ON f.file_id = p.file_id AND line_no = 1),
data_lines AS (
    SELECT file_id, CAST(line_no AS INT) AS line_no, file_kind, received_at, header, {_TYPED}, {_COVARIATES},
           {number('t.disease_cases')} AS disease_cases,
           coalesce(len(fields) <= len(header) AND {_HAS_KEY}, false) AS accepted
    FROM (SELECT *, {_CELLS} FROM headers JOIN file_fields USING (file_id) WHERE line_no > 1) t),
uploads AS (SELECT * FROM data_lines WHERE accepted)"""

EXPORT = f"""export_cells AS (
    SELECT row_id, strftime(try_strptime(header, '%B_%Y'), '%Y-%m') AS time_period, organisationunitid,
           organisationunitname, dataname, {number('cell')} AS cell_value,
           CASE dataname WHEN 'NCLE: 7. Dengue cases (any)' THEN 'disease_cases'
                         WHEN 'LSB: Population (Estimated-single age)' THEN 'population'
                         WHEN 'CCH - Precipitation (ERA5-Land)' THEN 'rainfall'
                         WHEN 'CCH - Air temperature (ERA5-Land)' THEN 'mean_temperature' END AS panel_column
    FROM wide_export UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('_[0-9]{{4}}$')))
    WHERE lower(strftime(try_strptime(header, '%B_%Y'), '%B_%Y')) = header),
export_numbers AS (
    SELECT *, organisationunitname AS location FROM export_cells
    WHERE cell_value IS NOT NULL AND panel_column IS NOT NULL AND organisationunitname <> ''),
converted AS (
    SELECT time_period, location,
           arg_min(cell_value, row_id) FILTER (panel_column = 'rainfall') AS rainfall,
           arg_min(cell_value, row_id) FILTER (panel_column = 'mean_temperature') AS mean_temperature,
           arg_min(cell_value, row_id) FILTER (panel_column = 'population') AS population,
           arg_min(cell_value, row_id) FILTER (panel_column = 'disease_cases') AS disease_cases
    FROM export_numbers GROUP BY ALL)"""


def features_cte(panel: str, order_by: str) -> str:
    """Build the ``featured`` CTE: ``panel`` plus the built-in features, computed per location in ``order_by`` order."""

    def rolling_mean(measure: str, window_size: int | str) -> str:
        return f"avg({measure}) OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"

    return f"""featured AS (
    SELECT *, row_number() OVER w AS series_position,
           sin(2 * pi() * month({period_to_date('time_period')}) / 12) AS month_sin,
           cos(2 * pi() * month({period_to_date('time_period')}) / 12) AS month_cos,
           lag(disease_cases, 1) OVER w AS disease_cases_lag_1,
           lag(disease_cases, 2) OVER w AS disease_cases_lag_2,
           lag(disease_cases, 3) OVER w AS disease_cases_lag_3,
           disease_cases_lag_1 - disease_cases_lag_2 AS cases_diff_1,
           disease_cases_lag_1 / nullif(disease_cases_lag_2 + 1, 0) AS cases_growth,
           100000 * disease_cases_lag_1 / nullif(population + 1, 0) AS cases_per_100k,
           rainfall * mean_temperature AS rain_temp_interaction,
           {rolling_mean('disease_cases', 3)} AS cases_roll_mean_3,
           {rolling_mean('disease_cases', 6)} AS cases_roll_mean_6,
           {rolling_mean('rainfall', 3)} AS rainfall_roll_mean_3,
           {rolling_mean('mean_temperature', 3)} AS temp_roll_mean_3,
           {rolling_mean('disease_cases', 'UNBOUNDED')} AS location_case_mean_prior,
           coalesce(stddev_samp(disease_cases) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS location_case_std_prior
    FROM {panel} WINDOW w AS (PARTITION BY location ORDER BY {order_by}))"""


FEATURED = f"{HISTORY},\n{features_cte('history', 'time_period, row_id')}"

LABELLED = f"""{FEATURED},
labelled AS (
    SELECT *, ln(1 + disease_cases) AS label,
           row_number() OVER (PARTITION BY location ORDER BY time_period DESC, row_id DESC) <= 6 AS is_holdout
    FROM featured WHERE disease_cases > -1 AND list_count([{ALL_FEATURES}]) = {len(FEATURES)}),
positioned AS (
    SELECT *, row_number() OVER (ORDER BY location, time_period, row_id) AS position,
           position > 4 * count(*) OVER () // 5 AS is_validation
    FROM labelled WHERE NOT is_holdout)"""

# Flatten each saved model into an intercept, a list of linear terms, and parallel lists of all its tree nodes.
MODELS = """parts AS (
    SELECT whole.model_name, whole.features, part.model_name AS part_name, part.features AS part_features,
           part.model_type, part.intercept, part.coefficients, part.nodes, member.weight AS weight
    FROM (SELECT *, unnest(if(model_type = 'ensemble', members, [{'model_name': model_name, 'weight': 1e0}])) AS member
          FROM saved_models) whole
    JOIN saved_models part ON part.model_name = member.model_name),
part_nodes AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY part_name, tree_no, node_no) AS id,
           weight / if(model_type = 'forest', count(DISTINCT tree_no) OVER (PARTITION BY model_name, part_name), 1)
               AS tree_weight
    FROM (SELECT model_name, features, part_name, model_type, weight, unnest(nodes, recursive := true) FROM parts)),
model_trees AS (
    SELECT n.model_name, list(n.id) FILTER (n.node_no = 0) AS roots,
           list(list_position(n.features, n.feature) ORDER BY n.id) AS split_inputs,
           list(n.threshold ORDER BY n.id) AS thresholds,
           list(coalesce(l.id, n.id) ORDER BY n.id) AS lefts, list(coalesce(r.id, n.id) ORDER BY n.id) AS rights,
           list(n.leaf_value * n.tree_weight ORDER BY n.id) AS leaves
    FROM part_nodes n
    LEFT JOIN part_nodes l ON (l.model_name, l.part_name, l.tree_no, l.node_no)
                            = (n.model_name, n.part_name, n.tree_no, n.left_no)
    LEFT JOIN part_nodes r ON (r.model_name, r.part_name, r.tree_no, r.node_no)
                            = (n.model_name, n.part_name, n.tree_no, n.right_no)
    GROUP BY n.model_name),
model_lines AS (
    SELECT model_name, sum(if(model_type = 'forest', 0, weight * intercept)) AS base,
           flatten(list(list_transform(coefficients,
               lambda c, i: {'input': list_position(features, part_features[i]), 'slope': weight * c}))) AS slopes
    FROM parts GROUP BY model_name),
models AS (
    SELECT * EXCLUDE (nodes, members) FROM saved_models
    JOIN model_lines USING (model_name) LEFT JOIN model_trees USING (model_name))"""

MAX_TREE_DEPTH = 8

# The raw output of a ``models`` row for the feature vector ``inputs``, and its prediction as a case count.
RAW_OUTPUT = f"""base + coalesce(list_sum(list_transform(slopes, lambda s: s.slope * inputs[s.input])), 0)
    + coalesce(list_sum(list_transform(roots, lambda root: leaves[list_reduce(range({MAX_TREE_DEPTH}),
        lambda n, level: if(inputs[split_inputs[n]] <= thresholds[n], lefts[n], rights[n]), root)])), 0)"""
PREDICTION = "if(target_transform = 'log1p', greatest(exp(raw) - 1, 0), raw)"


def model_inputs(columns: tuple[str, ...] = FEATURES) -> str:
    """Return SQL that assembles the ``inputs`` vector for a ``models`` row from the available feature ``columns``."""
    return f"""list_transform(features, lambda name, i: CASE
        WHEN NOT list_contains({list(columns)}, name) THEN 0
        WHEN name LIKE 'disease_cases_lag_%' AND NOT list_contains(coalesce(lags, []), try_cast(name[-1] AS INT)) THEN 0
        ELSE coalesce([{", ".join(columns)}][list_position({list(columns)}, name)], fill_values[i]) END)"""


def scored_cte(
    source: str, model_filter: str, columns: tuple[str, ...] = FEATURES
) -> str:
    """Build the ``scored`` CTE: ``source`` with the ``raw`` output and ``prediction`` of each matching model."""
    return f"""{MODELS},
scored AS (
    SELECT *, {PREDICTION} AS prediction
    FROM (SELECT *, {RAW_OUTPUT} AS raw
          FROM (SELECT *, {model_inputs(columns)} AS inputs FROM {source} JOIN models ON {model_filter})))"""


def recursive_forecast_cte(history_query: str, steps_query: str) -> str:
    """Build the ``forecasts`` CTE, which forecasts each run recursively, one step at a time.

    ``history_query`` selects history rows, with a ``past`` column identifying their history snapshot. ``steps_query``
    selects future rows with their ``past`` snapshot, ``run`` ID, ``model_name`` and ``observed`` cases, if any.
    """
    means = ", ".join(f"avg({name}) AS {name}" for name in MEASURES.split(", "))
    defaults = ", ".join(
        f"if(own.past IS NOT NULL, own.{name}, if(overall.past IS NULL, 0, overall.{name})) AS default_{name}"
        for name in MEASURES.split(", ")
    )

    def mean_or_default(values: str, measure: str) -> str:
        return f"if(len(cases) = 0, default_{measure}, list_avg({values}))"

    return f"""{MODELS},
pasts AS ({history_query}),
steps AS MATERIALIZED ({steps_query}),
starts AS MATERIALIZED (
    SELECT run, location, {defaults},
           coalesce(own.cases, []) AS cases, coalesce(own.rains, []) AS rains, coalesce(own.heats, []) AS heats
    FROM steps
    LEFT JOIN (SELECT past, location, {means}, list(disease_cases ORDER BY time_period, row_id) AS cases,
                      list(rainfall ORDER BY time_period, row_id) AS rains,
                      list(mean_temperature ORDER BY time_period, row_id) AS heats
               FROM pasts GROUP BY ALL) own USING (past, location)
    LEFT JOIN (SELECT past, {means} FROM pasts GROUP BY ALL) overall ON overall.past = steps.past
    WHERE step = 1),
walk AS (
    SELECT run, location, 0 AS done, cases, rains, heats, CAST(NULL AS DOUBLE[]) AS shown,
           CAST(NULL AS DOUBLE) AS raw, CAST(NULL AS DOUBLE) AS sample_0
    FROM starts
    UNION ALL
    SELECT run, location, done + 1, list_append(cases, coalesce(observed, {PREDICTION})),
           list_append(rains, rainfall), list_append(heats, mean_temperature), [{ALL_FEATURES}], raw, {PREDICTION}
    FROM (SELECT *, {RAW_OUTPUT} AS raw FROM (SELECT *, {model_inputs()} AS inputs FROM (
        SELECT * EXCLUDE (population), coalesce(next_row.population, default_population) AS population,
               sin(2 * pi() * month({period_to_date('time_period')}) / 12) AS month_sin,
               cos(2 * pi() * month({period_to_date('time_period')}) / 12) AS month_cos,
               coalesce(cases[-1], default_disease_cases) AS disease_cases_lag_1,
               coalesce(cases[-2], default_disease_cases) AS disease_cases_lag_2,
               coalesce(cases[-3], default_disease_cases) AS disease_cases_lag_3,
               coalesce(cases[-1] - cases[-2], 0) AS cases_diff_1,
               if(len(cases) = 0, 0, disease_cases_lag_1 / nullif(disease_cases_lag_2 + 1, 0)) AS cases_growth,
               100000 * disease_cases_lag_1 / nullif(coalesce(next_row.population, default_population) + 1, 0)
                   AS cases_per_100k,
               rainfall * mean_temperature AS rain_temp_interaction,
               {mean_or_default('cases[-3:]', 'disease_cases')} AS cases_roll_mean_3,
               {mean_or_default('cases[-6:]', 'disease_cases')} AS cases_roll_mean_6,
               {mean_or_default('rains[-3:]', 'rainfall')} AS rainfall_roll_mean_3,
               {mean_or_default('heats[-3:]', 'mean_temperature')} AS temp_roll_mean_3,
               {mean_or_default('cases', 'disease_cases')} AS location_case_mean_prior,
               coalesce(list_stddev_samp(cases), 0) AS location_case_std_prior
        FROM (SELECT steps.*, done, walk.cases, walk.rains, walk.heats, default_rainfall, default_mean_temperature,
                     default_population, default_disease_cases
              FROM walk JOIN starts USING (run, location) JOIN steps USING (run, location)
              WHERE step = done + 1) next_row
    ) JOIN models USING (model_name)))),
forecasts AS (
    SELECT steps.*, raw, sample_0, shown[3] AS population_used,
           {", ".join(f"shown[{i}] AS {name}" for i, name in enumerate(FEATURES[3:], 4))}
    FROM walk JOIN steps USING (run, location) WHERE step = done)"""


WHOLE_HISTORY = "SELECT 'all' AS past, * FROM history"
DEFAULT_RUN = (
    "'all' AS past, 'final_blend' AS model_name, CAST(NULL AS DOUBLE) AS observed"
)

FORECASTS = f"{HISTORY},\n{FUTURE},\n{recursive_forecast_cte(WHOLE_HISTORY, f'SELECT *, 0 AS run, {DEFAULT_RUN} FROM future')}"
