"""Test that executor disk usage stays low regardless of the number of backtest origins."""

from pathlib import Path

from pyspark import SparkFiles

from panelcast.models.families import training_vectors
from panelcast.operators.splits import usable_rows
from tests.support import panel
from tests.worked_example import HISTORY


def test_training_vectors_removes_shuffle_files_on_exit(spark):
    def find_large_shuffle_files():
        files = (
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )
        return {
            file for file in files if file.exists() and file.stat().st_size > 500_000
        }

    key_exprs = "id AS row_id", "'a' AS location", "'2020-01' AS time_period"
    df = spark.range(0, 100_000, 1, 1).selectExpr(*key_exprs, "sin(id) AS label")
    existing_files = find_large_shuffle_files()
    with training_vectors(df, ["label"], 100_000) as vectors:
        new_files = find_large_shuffle_files() - existing_files
    assert new_files and not new_files & find_large_shuffle_files()
    assert vectors.count() == 100_000
