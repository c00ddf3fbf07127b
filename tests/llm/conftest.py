"""Corpus test fixtures. Small Arrow batches let a few rows exercise the same batch boundaries as a large table."""

import duckdb
import pytest

from tests.conftest import data_folder
from tests.support import settings

SMALL_BATCH_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="module", autouse=True)
def _small_pieces(spark):
    with settings(spark, SMALL_BATCH_CONF):
        yield


@pytest.fixture(scope="session")
def corpus_dir():
    return str(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def duck(corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings", "conversations"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection
