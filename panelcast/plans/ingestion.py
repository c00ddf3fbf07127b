"""Jobs that ingest typed inputs and export panels."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import to_aliased_columns, text, with_expressions
from panelcast.operators.ingest import (
    BROKEN_QUOTING,
    ValidatedInput,
    fill_target,
    screen,
)
from panelcast.operators.reshape import INDICATORS, wide_to_panel
from panelcast.operators.series import PANEL, sort_and_number
from panelcast.runtime import run_concurrently
from panelcast.schema import MEASURES, ORIGIN, PANEL_KEY, ROW_KEY, require_columns
from panelcast.sources.readers import read_csv, read_rows, repartition_if_few_files
from panelcast.sources.sinks import write_csv, write_table


def write_validated_input(validated: ValidatedInput, folder: str) -> DataFrame:
    """Write valid rows to ``rows`` and rejected rows to ``quarantine``, and return the valid rows."""
    written_df, _ = run_concurrently(
        validated.kept.sparkSession,
        partial(write_table, validated.kept, f"{folder}/rows"),
        partial(write_table, validated.rejected, f"{folder}/quarantine"),
    )
    return written_df


def recover_history(
    spark: SparkSession, csv_path: str, folder: str, strict: bool = False
) -> DataFrame:
    """Ingest the valid records of possibly malformed CSV files, and report every record by its starting ``line_no``.

    Under ``folder``, typed rows and their extra columns go to ``rows``, and the rest go to ``quarantine`` with
    ``file``, ``line_no``, ``text`` and ``reject_reason``. Returns the union of both with a ``status`` of ``kept``,
    ``broken`` (fields could not be parsed reliably) or ``no_key``. With ``strict``, malformed quoting fails the job
    instead. The added columns overwrite extra columns of the same name.
    """
    raw = read_rows(spark, csv_path, strict)
    require_columns(raw, (*ROW_KEY, ORIGIN), "CSV history")
    valid, rejected = screen(
        with_expressions(
            raw, {name: f"{ORIGIN}.{name}" for name in ("file", "line_no")}
        ),
        MEASURES,
    )
    quarantine = rejected.select("file", "line_no", f"{ORIGIN}.text", "reject_reason")
    rows = write_validated_input(ValidatedInput(fill_target(valid), quarantine), folder)
    status = f"if(reject_reason IN ({text(BROKEN_QUOTING)}, 'too_many_fields'), 'broken', 'no_key')"
    rejections = spark.read.parquet(f"{folder}/quarantine").select(
        "file", "line_no", *to_aliased_columns({"status": status})
    )
    return rejections.unionByName(
        with_expressions(rows, {"status": "'kept'"}), allowMissingColumns=True
    )


def convert(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    indicators: Mapping[str, str] = INDICATORS,
) -> DataFrame:
    """Convert a wide export to a panel CSV sorted by location and month, and return the written rows.

    Malformed CSV quoting fails the job, because dropping a row would silently change the panel's values.
    """
    export = repartition_if_few_files(
        read_rows(spark, export_path, strict=True), export_path, "row_id"
    )
    panel = wide_to_panel(export, indicators)
    write_csv(panel.orderBy(*PANEL_KEY), output_path)
    return read_csv(spark, output_path, panel.schema)


def export_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write a panel as CSV in panel order with global and per-location row numbers, and return the written rows."""
    position_cols = "position", "series_position"
    sorted_df = sort_and_number(panel, PANEL, *position_cols).select(
        *position_cols, *panel.columns
    )
    write_csv(sorted_df, path)
    return read_csv(panel.sparkSession, path, sorted_df.schema)
