"""Tests for connected components, tile replication and lookup table joins."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelcast.llm.components import with_component_ids
from panelcast.llm.frames import BROADCAST_BYTES, materialize_lookup_table
from panelcast.llm.tiles import replicate_to_tiles
from tests.llm.support import connected_components, create_df
from tests.support import settings


def test_components_of_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(60, 100))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    ids = rng.sample(range(-500, 500), 200)
    nodes_df = create_df(spark, enumerate(ids), "node long, id long")
    actual_df = with_component_ids(nodes_df, create_df(spark, edges, "a long, b long"))
    expected = [
        min(ids[node] for node in component)
        for component in connected_components(200, edges)
    ]
    assert [row.component_id for row in sorted(actual_df.collect())] == expected


def test_each_query_candidate_pair_shares_exactly_one_bounded_tile(spark):
    rows = [(node % 7 // 6, node, node % 3 > 0, node % 5 > 0) for node in range(210)]
    members_df = create_df(
        spark, rows, "cell long, node long, resident boolean, visitor boolean"
    )
    tiles = defaultdict(list)
    for row in replicate_to_tiles(members_df, F.lit(1), 30).collect():
        tiles[row.cell, row.tile].append(row)
    pair_counts = Counter(
        (a.node, b.node)
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a.searching and b.indexed
    )
    assert pair_counts == Counter(
        (a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[3] and b[2]
    )
    assert max(map(len, tiles.values())) < 90


@pytest.mark.parametrize(
    ("limit", "join"), [("100000", "BroadcastHashJoin"), ("1000", "ShuffledHashJoin")]
)
def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys, limit, join):
    with settings(spark, {BROADCAST_BYTES: limit}):
        spark.range(9).join(
            materialize_lookup_table(
                spark.range(3).selectExpr("id", "repeat('x', 999)"), "wide"
            ),
            "id",
        ).explain()
    assert join in capsys.readouterr().out
