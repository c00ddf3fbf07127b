"""Queries that convert and audit the wide export."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.reshape import (
    audit_indicators,
    find_conflicting_values,
    unpivot_months,
)
from panelcast.plans.ingestion import convert
from panelcast.queries.dataset import Dataset
from panelcast.sources.sinks import write_table


def convert_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export to the six-column panel and write it as CSV."""
    dataset = Dataset(spark, data_dir)
    return convert(spark, dataset.path("wide_export"), dataset.output("panel"))


def wide_export_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the export to one row per cell and write it, including unknown indicators and empty cells."""
    dataset = Dataset(spark, data_dir)
    long_df = unpivot_months(dataset.export())
    columns = (
        "row_id",
        "time_period",
        "organisationunitid",
        "organisationunitname",
        "dataname",
        "cell_value",
    )
    return write_table(long_df.select(*columns), dataset.output("cells"))


def wide_indicator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's completeness and whether the conversion maps or drops it."""
    return audit_indicators(Dataset(spark, data_dir).export())


def wide_namesake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells where deduplication drops a conflicting value from a same-named location or a revised row."""
    return find_conflicting_values(Dataset(spark, data_dir).export())
