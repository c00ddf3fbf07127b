"""Reshape a wide export (one row per organisation unit and indicator, one column per month) into a monthly panel."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelcast.functions.cells import is_non_empty, parse_number
from panelcast.functions.periods import parse_month_label
from panelcast.functions.sql import to_aliased_columns, quoted, text, with_expressions
from panelcast.schema import (
    MEASURES,
    ORIGIN,
    EXTRA_FIELDS_FLAG,
    PANEL_COLUMNS,
    PANEL_KEY,
    require_columns,
)

# Maps the export's indicator labels to the four panel measures.
INDICATORS = {
    "NCLE: 7. Dengue cases (any)": "disease_cases",
    "LSB: Population (Estimated-single age)": "population",
    "CCH - Precipitation (ERA5-Land)": "rainfall",
    "CCH - Air temperature (ERA5-Land)": "mean_temperature",
}

# Export columns that describe a row's organisation unit and indicator.
METADATA_COLUMNS = (
    "organisationunitid",
    "organisationunitname",
    "organisationunitcode",
    "organisationunitdescription",
    "dataid",
    "dataname",
    "datacode",
    "datadescription",
)


def month_columns(export: DataFrame) -> dict[str, str]:
    """Map each column whose header is a full month name and a year to its period."""
    require_columns(export, ("row_id", "organisationunitname", "dataname"), "export")
    candidate_cols = [
        name
        for name in export.columns
        if name not in ("row_id", ORIGIN, EXTRA_FIELDS_FLAG, *METADATA_COLUMNS)
    ]
    if not candidate_cols:
        raise ValueError("The export has only metadata columns")
    return {
        name: period for name in candidate_cols if (period := parse_month_label(name))
    }


def unpivot_months(export: DataFrame) -> DataFrame:
    """Unpivot the month columns into ``time_period`` and ``cell_value``, keeping row metadata. Requires no shuffle."""
    months = month_columns(export)
    if EXTRA_FIELDS_FLAG in export.columns:
        error_message = (
            "concat('Export row ', row_id, ' has more fields than the header')"
        )
        export = export.where(
            f"assert_true(NOT {EXTRA_FIELDS_FLAG}, {error_message}) IS NULL"
        )
    if ORIGIN in export.columns:
        error_message = f"concat('Unreadable record in ', {ORIGIN}.file, ', line ', {ORIGIN}.line_no)"
        export = export.where(
            f"assert_true(row_id IS NOT NULL AND NOT {ORIGIN}.is_broken, {error_message}) IS NULL"
        )
    id_cols = [name for name in export.columns if name in ("row_id", *METADATA_COLUMNS)]
    cells = f"CAST(array({', '.join(f'string({quoted(name)})' for name in months)}) AS ARRAY<STRING>)"
    periods = f"CAST(array({', '.join(map(text, months.values()))}) AS ARRAY<STRING>)"
    return export.selectExpr(
        *id_cols, f"posexplode({cells}) AS (_at, _cell)"
    ).selectExpr(
        *id_cols,
        f"{periods}[_at] AS time_period",
        f"{parse_number('_cell')} AS cell_value",
    )


def _panel_column(indicators: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {text(label)} THEN {text(measure)}"
        for label, measure in indicators.items()
    )
    return f"CASE dataname {branches} END"


def map_indicator_cells(
    export: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Unpivot rows with a unit name and a known indicator, adding ``location`` and ``panel_column``."""
    cells_df = unpivot_months(export)
    is_valid = f"{is_non_empty('organisationunitname')} AND dataname IN ({', '.join(map(text, indicators))})"
    return with_expressions(
        cells_df.where(is_valid),
        {"location": "organisationunitname", "panel_column": _panel_column(indicators)},
    )


def wide_to_panel(
    export: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Build the six-column panel, merging same-named units and keeping each cell's first non-null value by row ID."""
    first_value_aggs = {
        measure: f"min_by(cell_value, row_id) FILTER (WHERE cell_value IS NOT NULL AND panel_column = {text(measure)})"
        for measure in MEASURES
    }
    panel = (
        map_indicator_cells(export, indicators)
        .groupBy(*PANEL_KEY)
        .agg(*to_aliased_columns(first_value_aggs))
    )
    return panel.dropna(how="all", subset=MEASURES).select(*PANEL_COLUMNS)


def audit_indicators(
    export: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Report each indicator label's mapped measure (if any), row, location and cell counts, and period range."""
    month_count = len(month_columns(export))
    export = with_expressions(export, {"dataname": "coalesce(dataname, '')"})
    row_aggs = {
        "export_rows": "count(*)",
        "locations": "count(DISTINCT nullif(organisationunitname, ''))",
    }
    monthly_df = (
        unpivot_months(export)
        .groupBy("dataname", "time_period")
        .agg(*to_aliased_columns({"n": "count(cell_value)"}))
    )
    cell_aggs = {
        "numbers": "sum(n)",
        "first_period": "min(time_period)",
        "last_period": "max(time_period)",
    }
    cell_stats_df = (
        monthly_df.where("n > 0")
        .groupBy("dataname")
        .agg(*to_aliased_columns(cell_aggs))
    )
    return (
        export.groupBy("dataname")
        .agg(*to_aliased_columns(row_aggs))
        .join(cell_stats_df, "dataname", "left")
        .selectExpr(
            "dataname",
            f"{_panel_column(indicators)} AS panel_column",
            *row_aggs,
            "coalesce(numbers, 0) AS number_cells",
            f"export_rows * {month_count} - coalesce(numbers, 0) AS missing_cells",
            "first_period",
            "last_period",
        )
    )


def find_conflicting_values(
    export: DataFrame, indicators: Mapping[str, str] = INDICATORS
) -> DataFrame:
    """Find panel cells with conflicting values in the export. ``wide_to_panel`` keeps only the first value."""
    conflict_aggs = {
        "source_rows": "count(*)",
        "units": "count(DISTINCT organisationunitid)",
        "kept_value": "min_by(cell_value, row_id)",
        "min_value": "min(cell_value)",
        "max_value": "max(cell_value)",
    }
    non_null_df = map_indicator_cells(export, indicators).where(
        "cell_value IS NOT NULL"
    )
    return (
        non_null_df.groupBy(*PANEL_KEY, "panel_column")
        .agg(*to_aliased_columns(conflict_aggs))
        .where("min_value < max_value")
    )
