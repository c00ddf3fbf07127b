"""Queries for ingesting, validating and exporting panel data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.sql import quoted
from panelcast.operators import quality
from panelcast.operators.ingest import (
    ADAPTERS,
    ValidatedInput,
    apply_adapters,
    add_step_numbers,
    parse_future,
    parse_history,
)
from panelcast.plans.ingestion import export_panel, write_validated_input
from panelcast.queries.dataset import Dataset
from panelcast.schema import COVARIATES, ROW_KEY
from panelcast.sources.sinks import write_csv
from panelcast.sources.uploads import check_uploads, read_uploads


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the case history as a typed panel, quarantining rows with a missing location or an unparseable month."""
    dataset = Dataset(spark, data_dir)
    return write_validated_input(
        parse_history(dataset.table("case_history")), dataset.output("history")
    )


def future_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest future rows as a typed table with per-location step numbers, quarantining invalid rows."""
    dataset = Dataset(spark, data_dir)
    future_df, rejected_df = parse_future(dataset.table("future_climate"))
    ingested_df = write_validated_input(
        ValidatedInput(add_step_numbers(future_df), rejected_df),
        dataset.output("future"),
    )
    leading_cols = [
        name for name in (*ROW_KEY, "step", *COVARIATES) if name in ingested_df.columns
    ]
    return ingested_df.select(
        *leading_cols,
        *(quoted(name) for name in ingested_df.columns if name not in leading_cols)
    )


def csv_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded CSV files into one typed table, quarantining invalid lines."""
    dataset = Dataset(spark, data_dir)
    ingested_df = write_validated_input(
        read_uploads(dataset.uploads()), dataset.output("uploads")
    )
    return ingested_df.select(
        "file_id",
        "line_no",
        "file_kind",
        "location",
        "time_period",
        *COVARIATES,
        "disease_cases"
    )


def csv_files_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for missing or extra columns, invalid lines and duplicate keys."""
    return check_uploads(Dataset(spark, data_dir).uploads())


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw history rows that violate each validation rule."""
    return quality.validate_history(Dataset(spark, data_dir).table("case_history"))


def forecast_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history coverage and data quality for each location in the forecast request."""
    dataset = Dataset(spark, data_dir)
    return quality.check_request(dataset.future(), dataset.history())


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive months missing from each location's history."""
    return quality.find_gaps(Dataset(spark, data_dir).history())


def monthly_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting locations per month to identify months with low coverage."""
    return quality.monthly_coverage(Dataset(spark, data_dir).history())


def adapter_columns(
    spark: SparkSession, data_dir: str, adapters: Mapping[str, str] = ADAPTERS
) -> DataFrame:
    """Write the history as CSV with the aliases downstream tools expect, and return it with lowercase column names."""
    dataset = Dataset(spark, data_dir)
    adapted_df = apply_adapters(dataset.history(), adapters)
    write_csv(adapted_df, dataset.output("adapted"))
    return adapted_df.toDF(*(name.lower() for name in adapted_df.columns))


def panel_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV sorted by location and month, then read it back."""
    dataset = Dataset(spark, data_dir)
    return export_panel(dataset.history(), dataset.output("panel"))
