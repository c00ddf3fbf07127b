"""Read panels and exports from CSV files, Parquet files or catalog tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.functions.csv_text import split_fields, unquote
from panelcast.functions.sql import to_aliased_columns, inline, quoted, with_expressions
from panelcast.operators.series import Series, running_total
from panelcast.runtime import materialize
from panelcast.schema import INDEX_HEADERS, ORIGIN, EXTRA_FIELDS_FLAG
from panelcast.sources.csv_records import CsvRecords, read_records
from panelcast.sources.files import count_matching_entries

# Quotes inside quoted fields are escaped by doubling, and whitespace around values is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TABLE_PREFIX = "table:"

_CSV_GLOB = "*.{csv,CSV}{,.*}"


def read_rows(spark: SparkSession, source: str, strict: bool = False) -> DataFrame:
    """Read ``table:<name>``, or the CSV or Parquet files at a path, keeping the source column names.

    CSV values stay strings, ``EXTRA_FIELDS_FLAG`` marks records with too many fields, and ``ORIGIN`` holds their source
    location. A line with malformed quoting yields one row of null values, or raises ``MalformedQuotingError`` if
    ``strict``. Each CSV file is parsed with its own header, and missing columns are null. If the source has no
    ``row_id``, one is generated in order of file name and row position.
    """
    if source.startswith(TABLE_PREFIX):
        df = spark.table(source.removeprefix(TABLE_PREFIX))
    elif source.lower().endswith(".csv") or count_matching_entries(
        spark, source, _CSV_GLOB
    ):
        records = read_records(spark, source)
        if strict:
            records.require_sound()
        return _parse_records(records)
    else:
        df = spark.read.parquet(source)
    df = df.drop(*INDEX_HEADERS)
    if "row_id" in df.columns:
        return with_expressions(df, {"row_id": "bigint(row_id)"})
    return _number_in_source_order(df)


def repartition_if_few_files(
    df: DataFrame, source: str, partition_key: str
) -> DataFrame:
    """Repartition ``df`` by ``partition_key`` if its source has fewer files than the cluster has cores.

    Use this before exploding each row into many. A small input can be a single Parquet row group, and so a single
    task, while the shuffle is cheap compared with the explode. A source with many files is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = (
        not source.startswith(TABLE_PREFIX)
        and 0 < count_matching_entries(spark, source, "*.{parquet,csv}*") < num_cores
    )
    return df.repartition(num_cores, partition_key) if has_few_files else df


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv`` from a DataFrame with the given schema."""
    has_unclosed_quote = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    if spark.read.text(path).where(has_unclosed_quote).isEmpty():
        return spark.read.options(**CSV_DIALECT).csv(path, schema)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cast_exprs = {
        field.name: f"CAST({_field_expr(i)} AS {field.dataType.simpleString()})"
        for i, field in enumerate(fields)
    }
    return _with_fields(read_records(spark, path).rows).selectExpr(inline([cast_exprs]))


def _parse_records(records: CsvRecords) -> DataFrame:
    """Parse records into their header's columns. A SQL generator splits each record once, regardless of later filters."""
    fields_df = _with_fields(records.rows)
    metadata_exprs = (
        "record_no AS _record_no",
        f"struct(file, line_no, text, is_broken) AS {ORIGIN}",
    )

    def parse_layout(layout: int, column_names: list[str]) -> DataFrame:
        column_exprs = {
            name: _field_expr(i)
            for i, name in enumerate(column_names)
            if name not in INDEX_HEADERS
        }
        column_exprs[EXTRA_FIELDS_FLAG] = f"size(fields) > {len(column_names)}"
        return fields_df.where(f"layout = {layout:d}").selectExpr(
            inline([column_exprs]), *metadata_exprs
        )

    layout_dfs = (
        parse_layout(*header) for header in (records.headers or {0: []}).items()
    )
    parsed_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layout_dfs
    )
    if "row_id" in parsed_df.columns:
        return with_expressions(
            parsed_df, {"row_id": "try_cast(row_id AS BIGINT)"}
        ).drop("_record_no")
    return parsed_df.selectExpr("_record_no AS row_id", "*").drop("_record_no")


def _with_fields(records_df: DataFrame) -> DataFrame:
    return with_expressions(
        records_df, {"fields": f"if(is_broken, array(), {split_fields('text')})"}
    )


def _field_expr(index: int) -> str:
    return f"nullif({unquote(f'get(fields, {index})')}, '')"


def _number_in_source_order(df: DataFrame) -> DataFrame:
    """Assign ``row_id`` from the cumulative row counts of the file splits, without sorting the rows themselves."""
    split_key_exprs = {
        "_file": "input_file_name()",
        "_start": "input_file_block_start()",
        "_task": "spark_partition_id()",
    }
    tagged_df = materialize(
        with_expressions(
            df, split_key_exprs | {"_serial": "monotonically_increasing_id()"}
        ),
        "source",
    )
    counts_df = tagged_df.groupBy(*split_key_exprs).agg(
        *to_aliased_columns({"_rows": "count(*)", "_last": "max(_serial)"})
    )
    end_offsets_df = materialize(
        running_total(counts_df, Series((), tuple(split_key_exprs)), "_rows", "_end"),
        "splits",
    )
    joined_df = tagged_df.join(end_offsets_df, list(split_key_exprs))
    return joined_df.selectExpr(
        "_end - (_last - _serial) AS row_id", *map(quoted, df.columns)
    )
