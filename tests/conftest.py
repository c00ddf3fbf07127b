"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from panelcast.operators.series import MIN_BLOCK_ROWS
from panelcast.runtime import PREFERRED_SETTINGS
from tests import awkward
from tests.support import TABLE_NAMES, Tables, settings

# Forces long series to span multiple blocks and Arrow batches, even on tables of a few hundred rows.
SMALL_BATCH_CONF = {
    MIN_BLOCK_ROWS: "16",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xmn512m"


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="what every query is tested on: awkward, empty, or a folder under TEST_DATA_DIR such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=PREFERRED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The suite runs thousands of tiny jobs, so planning, compilation and bookkeeping dominate the runtime.
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_pieces(spark):
    with settings(spark, SMALL_BATCH_CONF):
        yield


@pytest.fixture(scope="session")
def sample_tables(spark):
    return Tables(spark, data_folder("sf0.001"), {})


@pytest.fixture(scope="session")
def awkward_tables(spark, sample_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, sample_tables.folder)
    return Tables(
        spark,
        data_dir,
        SMALL_BATCH_CONF | {"spark.sql.session.timeZone": "Pacific/Auckland"},
    )


@pytest.fixture(scope="session")
def empty_tables(spark, sample_tables, tmp_path_factory):
    """Return a dataset in which every table except ``saved_models`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_NAMES:
        pq.write_table(
            pq.read_schema(sample_tables.path(name)).empty_table(),
            data_dir / f"{name}.parquet",
        )
    shutil.copyfile(
        sample_tables.path("saved_models"), data_dir / "saved_models.parquet"
    )
    return Tables(spark, data_dir, {})


@pytest.fixture(scope="session")
def tables(spark, request):
    dataset_name = request.config.getoption("--tables", "awkward")
    if dataset_name in ("awkward", "empty"):
        return request.getfixturevalue(f"{dataset_name}_tables")
    return Tables(spark, data_folder(dataset_name), {})
