"""Test the metric range join against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from panelcast.llm.vector_dedup import (
    CellPartitioning,
    find_candidate_cells,
    find_near_duplicate_vectors,
)
from tests.llm.support import (
    connected_components,
    create_df,
    sorted_rows,
    min_non_null,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0, 0.0],
    [1.0, None, 0.0],
    [math.nan, 1.0, 1.0],
    [-math.inf, 1.0, 1.0],
]


def unit_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def brute_force_dedup(rows, min_cosine):
    normalized = [
        None if label is None else unit_vector(vector) for _, vector, label in rows
    ]
    valid_indices = [i for i, vector in enumerate(normalized) if vector is not None]
    candidates = (
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a][2], len(normalized[a])) == (rows[b][2], len(normalized[b]))
    )
    edges = [
        (a, b) for a, b in candidates if normalized[a] @ normalized[b] >= min_cosine
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    group_ids = [
        min_non_null(rows[i][0] for i in group)
        for group in connected_components(len(rows), edges)
    ]
    return [
        (row[0], degree, group_id, row[0] == group_id)
        for row, degree, group_id in zip(rows, degrees, group_ids)
    ]


@pytest.mark.parametrize(
    ("min_cosine", "cells"),
    [
        (0.985, CellPartitioning(cell_rows=8, tile_rows=12)),
        (0.93, CellPartitioning(min_pivots=1)),
    ],
)
def test_degrees_and_groups_match_brute_force(spark, min_cosine, cells):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(260, 3)).tolist()
        + (1 + rng.normal(size=(60, 3)) / 50).tolist()
    )
    vectors += (
        INVALID_VECTORS * 2
        + [[1.0, 2.0, -3.0]] * 40
        + [[1e300, 2e300, -3e300], [1e-300, 2e-300, -3e-300]] * 2
    )
    vectors += [[1.0, 1.0], [2.0, 2.0], [3.0, 3.1]]
    labels = rng.choice([0, 0, 0, 0, 1, None], len(vectors)).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))
    rows += [rows[0], (None, [1.0, 1.0, 1.0], 0), (None, None, None)]
    df = with_clashing_columns(create_df(spark, rows, VECTOR_SCHEMA), "kept", "vector")
    actual_df = find_near_duplicate_vectors(
        df, min_cosine, label_col="label", cells=cells
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        brute_force_dedup(rows, min_cosine)
    )


def test_boundary_replication_is_low_and_colocates_each_close_pair_once():
    points = np.random.default_rng(0).normal(size=(1500, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cell_ids = list(find_candidate_cells(points, points[[0, *range(60)]], 0.1))
    assert np.mean([len(cells) for cells in cell_ids]) < 3
    for a, b in np.argwhere(np.linalg.norm(points[:, None] - points, axis=2) <= 0.1):
        assert cell_ids[a][0] == cell_ids[b][0] or (cell_ids[b][0] in cell_ids[a]) != (
            cell_ids[a][0] in cell_ids[b]
        )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_input_without_valid_vectors_has_no_duplicates(spark, vectors):
    df = create_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    assert sorted(find_near_duplicate_vectors(df, 0.9).collect()) == [
        (i, 0, i, True) for i in range(len(vectors))
    ]
