"""Brute-force reference implementations of predictions and Shapley values, computed from saved model records."""

from itertools import combinations
from math import factorial

import numpy as np


def compute_shapley_values(players, value_fn):
    """Compute exact Shapley values by enumerating every coalition of players."""
    n = len(players)
    coalition_values = {
        frozenset(s): value_fn(frozenset(s))
        for size in range(n + 1)
        for s in combinations(players, size)
    }
    return {
        player: sum(
            factorial(len(coalition))
            * factorial(n - len(coalition) - 1)
            * (coalition_values[coalition | {player}] - value)
            for coalition, value in coalition_values.items()
            if player not in coalition
        )
        / factorial(n)
        for player in players
    }


class ExpandedModel:
    """A saved model decomposed into an intercept, per-feature coefficients, and leaves with their decision paths.

    Shapley values are linear in the model, so each leaf is a separate game over the few features on its path.
    Inputs are pandas DataFrames with one column per feature.
    """

    def __init__(self, records, name):
        self.features = records[name]["features"]
        self.fills = dict(zip(self.features, records[name]["fill_values"]))
        self.constant, self.slopes, self.leaves = (
            0.0,
            dict.fromkeys(self.features, 0.0),
            [],
        )
        for member in records[name]["members"] or [{"model_name": name, "weight": 1.0}]:
            self._add(records[member["model_name"]], member["weight"])

    def _add(self, record, weight):
        self.constant += weight * record["intercept"]
        for feature, coefficient in zip(record["features"], record["coefficients"]):
            self.slopes[feature] += weight * coefficient
        nodes = {(node["tree_no"], node["node_no"]): node for node in record["nodes"]}
        stack = [(node, []) for node in record["nodes"] if node["node_no"] == 0]
        weight /= len(stack) if record["model_type"] == "forest" else 1
        while stack:
            node, path = stack.pop()
            if node["feature"] is None:
                self.leaves.append((weight * node["leaf_value"], path))
                continue
            for side in ("left_no", "right_no"):
                child = nodes[node["tree_no"], node[side]]
                split = (
                    node["feature"],
                    node["threshold"],
                    side == "left_no",
                    child["cover"] / node["cover"],
                )
                stack.append((child, [*path, split]))

    @staticmethod
    def _passes(rows, splits):
        mask = np.ones(len(rows))
        for feature, threshold, is_left, _ in splits:
            mask = mask * ((rows[feature].to_numpy() <= threshold) == is_left)
        return mask

    def output(self, rows):
        linear_term = sum(
            slope * rows[feature].to_numpy() for feature, slope in self.slopes.items()
        )
        return (
            self.constant
            + linear_term
            + sum(value * self._passes(rows, path) for value, path in self.leaves)
        )

    def _attributions(self, rows, background, path_probability):
        """Return the expected value and attributions, weighting splits on absent features by ``path_probability``."""
        means = background[self.features].mean()
        attributions = {
            name: slope * (rows[name].to_numpy() - means[name])
            for name, slope in self.slopes.items()
        }
        expected_value = self.constant + sum(
            slope * means[name] for name, slope in self.slopes.items()
        )
        for value, path in self.leaves:

            def coalition_value(coalition, value=value, path=path):
                mask = self._passes(
                    rows, [split for split in path if split[0] in coalition]
                )
                return (
                    value
                    * mask
                    * path_probability(
                        [split for split in path if split[0] not in coalition]
                    )
                )

            expected_value += value * path_probability(path)
            for feature, contribution in compute_shapley_values(
                {split[0] for split in path}, coalition_value
            ).items():
                attributions[feature] = attributions[feature] + contribution
        return expected_value, np.column_stack(
            [attributions[name] for name in self.features]
        )

    def by_cover(self, rows):
        """Compute path-dependent SHAP values: absent features follow both branches, weighted by cover.

        The linear term uses ``rows`` as its background.
        """
        return self._attributions(
            rows, rows, lambda splits: np.prod([split[3] for split in splits])
        )

    def by_background(self, rows, background):
        """Compute interventional SHAP values, marginalizing absent features over the background rows."""
        return self._attributions(
            rows, background, lambda splits: self._passes(background, splits).mean()
        )
