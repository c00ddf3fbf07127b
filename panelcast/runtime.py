"""Spark session utilities for scratch storage, caching and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Recommended session settings. They affect performance only, not results.
PREFERRED_SETTINGS = {
    # The JVM never JIT-compiles methods above this size, and whole-stage codegen for all features is three times larger.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A few megabytes of Parquet hold hundreds of thousands of text rows to parse, enough to justify several tasks.
    "spark.sql.files.openCostInBytes": "1m",
}

# At the soft limit, the work per task grows by up to the growth factor before more tasks are added.
TASK_COUNT_SOFT_LIMIT = 256
TASK_GROWTH_FACTOR = 25

# Thread pool size per ``run_concurrently`` call. Concurrent model fits are capped across all calls in ``limits``.
MAX_CONCURRENT_ACTIONS = 16


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="panelcast-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/panelcast-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    compression: str | None = None,
    dictionaries: bool = True,
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and later reads benefit from column pruning.
    Setting ``dictionaries=False`` disables dictionary encoding, which writes computed numbers faster but uses more space.
    """
    path = new_scratch_path(rows.sparkSession, label)
    writer = (
        rows.write
        if dictionaries
        else rows.write.option("parquet.enable.dictionary", "false")
    )
    writer.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(total_work: int, work_per_task: int) -> int:
    """Estimate the task count for a stage whose cost Spark cannot infer from its input size.

    The count depends only on the workload, so work per task is bounded and session settings cannot affect seeded results.
    """
    base_num_tasks = math.ceil(total_work / work_per_task)
    return max(
        1,
        min(base_num_tasks, TASK_COUNT_SOFT_LIMIT),
        math.ceil(base_num_tasks / TASK_GROWTH_FACTOR),
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's Arrow batches so that all but the last have at least ``rows`` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a report or a model. Reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
