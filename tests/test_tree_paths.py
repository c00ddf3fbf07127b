"""Tests that lookup-table attributions for large batches match those computed by tree traversal."""

import numpy as np
import pytest

from panelcast.models import tree_paths
from panelcast.models.predictors import LEAF, Trees


def random_trees(rng, depths, num_features):
    nodes = []

    def build_subtree(depth, cover):
        node_id = len(nodes)
        nodes.append((LEAF, 0.0, node_id, node_id, rng.normal(), cover))
        if depth and (cover > 300 or rng.random() < 0.8):
            left_fraction = rng.uniform(0.02, 0.98)
            children = build_subtree(depth - 1, cover * left_fraction), build_subtree(
                depth - 1, cover * (1 - left_fraction)
            )
            nodes[node_id] = (
                rng.integers(num_features),
                round(rng.normal(), 1),
                *children,
                0.0,
                cover,
            )
        return node_id

    roots = [build_subtree(depth, 1000.0) for depth in depths]
    return Trees(True, 0.0, max(depths), np.array(roots), *map(np.array, zip(*nodes)))


@pytest.mark.parametrize("width", [1, 3, 12])
def test_lookup_attributions_match_tree_traversal(monkeypatch, width):
    rng = np.random.default_rng(width)
    trees = random_trees(rng, [0, 1, 4, 9], width)
    inputs = rng.normal(size=(2000, width)).round(1)
    table_sizes = []
    original_credits = tree_paths._Path.credits

    def credits_spy(path, *args):
        table_sizes.append(path.product.shape[1])
        return original_credits(path, *args)

    monkeypatch.setattr(tree_paths._Path, "credits", credits_spy)
    lookup_result = tree_paths.path_attributions(trees, inputs)
    traversal_result = np.concatenate(
        [tree_paths.path_attributions(trees, batch) for batch in np.split(inputs, 4)]
    )
    assert (
        len(table_sizes) == np.sum(trees.feature[1:] == LEAF)
        and max(table_sizes) <= 2**9
    )
    np.testing.assert_allclose(lookup_result, traversal_result, rtol=0, atol=1e-12)
    assert lookup_result.sum(axis=1) + tree_paths.expected_output(
        trees
    ) == pytest.approx(trees.predict(inputs))
