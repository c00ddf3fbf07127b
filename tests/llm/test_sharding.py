"""Test that shards are balanced, stratified by source and deterministic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.llm.frames import seeded_fraction
from panelcast.llm.sharding import interleave_shards, write_shards
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_native_plan,
    create_df,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import settings

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 400 + ["warm"] * 150 + [None] * 40 + [""] * 9 + ["lone"]
ROWS = [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(SOURCES)]
ROWS_WITH_EDGE_CASES = ROWS + [
    ROWS[0],
    ROWS[0],
    (0, "same id", "hot"),
    (None, None, None),
    (None, "", None),
    (-1, "x" * 10**6, ""),
]


def test_blockwise_ranking_matches_window_rank_and_global_sort(spark, capsys):
    df = create_df(spark, ROWS, SCHEMA)
    source_key = F.to_json(F.struct("source"))
    window = Window.partitionBy("source")
    rank = F.row_number().over(window.orderBy(seeded_fraction(7, "doc_id"))) - 1
    ranked_df = df.withColumn(
        "fraction", (rank + seeded_fraction(7, source_key)) / F.count("*").over(window)
    )
    sharded_df = interleave_shards(df, 7, seed=7)
    expected = ranked_df.sort("fraction").select("doc_id").collect()
    assert sharded_df.sort("shard", "slot").select("doc_id").collect() == expected
    assert_native_plan(sharded_df, capsys)


def test_assigns_unique_slots_and_preserves_source_distribution(spark):
    actual = interleave_shards(
        with_clashing_columns(
            create_df(spark, ROWS_WITH_EDGE_CASES, SCHEMA), "shard", "SLOT"
        ),
        8,
    ).collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(ROWS_WITH_EDGE_CASES)
    assert_extra_columns_preserved(actual[0])
    source_totals = Counter(source for *_, source in ROWS_WITH_EDGE_CASES)
    for shard in range(8):
        rows = [row for row in actual if row.shard == shard]
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and abs(len(rows) - len(ROWS_WITH_EDGE_CASES) / 8) < 1
        )
        counts = Counter(row.source for row in rows)
        assert all(
            abs(counts[source] - total / 8) < 3
            for source, total in source_totals.items()
        )


def test_layout_depends_on_seed_but_not_on_partitioning(spark):
    df = create_df(spark, ROWS_WITH_EDGE_CASES, SCHEMA)
    baseline = sorted_rows(interleave_shards(df, 3).collect())
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            sorted_rows(interleave_shards(df.repartition(5), 3).collect()) == baseline
        )
        assert sorted_rows(interleave_shards(df, 3, seed=1).collect()) != baseline


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    actual = interleave_shards(create_df(spark, ROWS[:count], SCHEMA), 8).collect()
    assert len({row.shard for row in actual}) == count and all(
        row.slot == 0 for row in actual
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        interleave_shards(create_df(spark, ROWS, SCHEMA), 2), str(tmp_path / "shards")
    )
    file_slots = sorted(
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=1/*.parquet")
    )
    assert [slot for slots in file_slots for slot in slots] == list(
        range(len(ROWS) // 2)
    )
