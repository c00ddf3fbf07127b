"""Output writers. Each sink creates parent directories and replaces existing output only after the write succeeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.sql import quoted
from panelcast.sources.files import replacing
from panelcast.sources.readers import CSV_DIALECT


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return (
        stored_df.selectExpr(*map(quoted, rows.columns)) if partition_by else stored_df
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header. Reading them in file name order preserves the row order."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.options(**CSV_DIALECT).csv(staging_path)


def write_json(rows: DataFrame, path: str) -> None:
    """Write a directory of JSON Lines files, keeping null fields so that missing metrics remain visible."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.json(staging_path, ignoreNullFields=False)
