"""Tests that optimized per-block histograms and node routing match a naive reference implementation."""

from types import SimpleNamespace

import numpy as np
import pytest

from panelcast.models import histograms
from panelcast.models.histograms import Block, TreeBuilder

WIDTH, UNIT = 5, 2.0**-20


def make_block_and_tree(num_rows, num_bins, depth):
    rng = np.random.default_rng(0)
    edges = [np.arange(num_bins - 1)] * WIDTH
    buckets = rng.integers(num_bins, size=(WIDTH, num_rows)).astype(
        np.min_scalar_type(num_bins - 1)
    )
    targets = buckets.sum(axis=0) + rng.integers(9, size=num_rows) / 4
    return Block(buckets, targets), TreeBuilder(edges, edges, depth, 1, 0)


def reference_node_assignments(router, buckets):
    nodes = np.zeros(buckets.shape[1], int)
    for _ in range(router.depth):
        nodes = router.left[nodes] + (
            buckets[router.feature[nodes], np.arange(len(nodes))] > router.cut[nodes]
        )
    return nodes


@pytest.mark.parametrize(
    ("height", "bins"), [(50, 16), (6000, 16), (6000, 256), (6000, 300)]
)
def test_bin_counts_and_sums_match_reference_at_every_level(height, bins):
    block, tree = make_block_and_tree(height, bins, 6)
    while not tree.is_grown:
        level = tree.level()
        slots = level.slots[reference_node_assignments(level.router, block.buckets)]
        expected = np.zeros((*level.shape, 2))
        for row in np.flatnonzero(slots >= 0):
            expected[slots[row], np.arange(WIDTH), block.buckets[:, row]] += (
                1,
                block.targets[row],
            )
        assert np.array_equal(level.measure(block, UNIT), expected.ravel())
        tree.split(expected.ravel())


def test_large_block_aggregates_two_features_per_pass(monkeypatch):
    (block, tree), add_at_calls = make_block_and_tree(6000, 16, 1), []
    level = tree.level()
    monkeypatch.setattr(
        np, "add", SimpleNamespace(at=lambda *args: add_at_calls.append(1))
    )
    level.measure(block, UNIT)
    assert len(add_at_calls) == 3


@pytest.mark.parametrize("bins", [16, 300])
def test_node_assignments_match_reference_in_and_below_upper_levels(bins):
    block, tree = make_block_and_tree(6000, bins, histograms.UPPER_LEVELS + 3)
    assert list(tree.router().nodes(block.buckets)) == [0] * 6000
    while not tree.is_grown:
        tree.split(tree.level().measure(block, UNIT))
        assert np.array_equal(
            tree.router().nodes(block.buckets),
            reference_node_assignments(tree.router(), block.buckets),
        )
    assert tree.router().nodes(block.buckets).max() > 255
