"""Compute exact Shapley values of a tree ensemble for a batch of rows.

An unknown feature sends a row down both branches in proportion to their cover (Lundberg, Erion and Lee, 2018). A
leaf's weight is then a product with one factor per feature on its path, and a Shapley value is the integral of that
product's partial derivative as every feature goes from unknown (t = 0) to known (t = 1) (Owen, 1972). The integrand is
a polynomial, so Gauss-Legendre quadrature is exact with a few points and one visit to each node.

A leaf's contribution depends only on the row's *pattern*: the branch it takes at each split above that leaf. When rows
outnumber patterns, the integrals are computed once per pattern and stored in lookup tables.
"""

from typing import NamedTuple

import numpy as np

from panelcast.models.predictors import LEAF, Trees

# Minimum batch size that justifies the overhead of building lookup tables.
MIN_TABLE_ROWS = 1024


class _Path(NamedTuple):
    """A root-to-node path: its distinct ``features`` and the cover fraction (``shares``) passing each one's splits.

    ``follows`` is a (features, patterns) mask of whether a row passes those splits. ``product`` holds the path
    weight, with shape (quadrature points, patterns).
    """

    features: tuple[int, ...]
    shares: np.ndarray
    follows: np.ndarray
    product: np.ndarray

    def branches(
        self, feature: int, shares: np.ndarray, t: np.ndarray
    ) -> list["_Path"]:
        """Return the paths to a split's left and right children. The second half of their patterns branches left."""
        features, parent_shares, parent_mask, other_factors = self
        num_patterns = other_factors.shape[1]
        if feature in features:
            idx = features.index(feature)
            other_factors = other_factors / (
                parent_shares[idx] + t * (parent_mask[idx] - parent_shares[idx])
            )
        else:
            idx = len(features)
            features = (*features, feature)
            parent_shares = np.append(parent_shares, 1.0)
            parent_mask = np.concatenate(
                [parent_mask, np.ones((1, num_patterns), bool)]
            )
        paths = []
        other_factors = np.concatenate([other_factors, other_factors], axis=1)
        for share, off_path in zip(
            parent_shares[idx] * shares,
            (slice(num_patterns), slice(num_patterns, None)),
        ):
            child_shares = parent_shares.copy()
            mask = np.concatenate([parent_mask, parent_mask], axis=1)
            child_shares[idx], mask[idx, off_path] = share, False
            paths.append(
                _Path(
                    features,
                    child_shares,
                    mask,
                    other_factors * (share + t * (mask[idx] - share)),
                )
            )
        return paths

    def credits(self, t: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Integrate the partial derivatives of ``product``, returning a (features, patterns) array."""
        deltas = 1 - self.shares
        on_path_weights = (deltas / (self.shares + t * deltas)).T * weights
        off_path_weights = weights / (t.T - 1)
        return np.where(
            self.follows,
            on_path_weights @ self.product,
            off_path_weights @ self.product,
        )


def expected_output(trees: Trees) -> float:
    """Return the SHAP base value: the expected output when no feature is known."""
    root_cover = np.repeat(
        trees.cover[trees.roots], np.diff(trees.roots, append=len(trees.cover))
    )
    weighted_values = trees.value * trees.cover / root_cover
    return trees.intercept + trees.scale * float(
        weighted_values[trees.feature == LEAF].sum()
    )


def path_attributions(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    """Return SHAP values with the same (rows, features) shape as ``inputs``."""
    columns = np.ascontiguousarray(inputs.T)
    points, weights = np.polynomial.legendre.leggauss(
        max(1, (min(trees.depth, len(columns)) + 1) // 2)
    )
    t, weights = (points[:, None] + 1) / 2, weights / 2
    attributions = np.zeros_like(columns)

    # Pass the arrays as arguments, because a recursive closure would retain them until garbage collection.
    def visit(
        columns: np.ndarray,
        attributions: np.ndarray,
        node: int,
        product: np.ndarray,
        path: dict,
    ) -> np.ndarray:
        """Accumulate attributions for the subtree at ``node`` and return its path-weighted sum of leaf values."""
        feature = trees.feature[node]
        if feature == LEAF:
            return product * trees.value[node]
        # A repeated split on a feature replaces that feature's previous factor and attribution.
        prev_mask, prev_share, prev_factor, prev_slope = path.get(
            feature, (True, 1.0, 1.0, 0.0)
        )
        other_factors = product / prev_factor
        goes_left = columns[feature] <= trees.threshold[node]
        total = 0.0
        for child, branch_mask in (
            (trees.left[node], goes_left),
            (trees.right[node], ~goes_left),
        ):
            mask = prev_mask & branch_mask
            share = prev_share * trees.cover[child] / trees.cover[node]
            delta = mask - share
            factor = share + t * delta
            slope = delta / factor
            child_path = path | {feature: (mask, share, factor, slope)}
            subtree_sum = visit(
                columns, attributions, child, other_factors * factor, child_path
            )
            attributions[feature] += weights @ (subtree_sum * (slope - prev_slope))
            total = total + subtree_sum
        return total

    def visit_with_lookup(
        columns: np.ndarray,
        attributions: np.ndarray,
        node: int,
        patterns: np.ndarray,
        path: _Path,
    ) -> None:
        """Accumulate attributions for the subtree at ``node`` using per-pattern lookup tables."""
        feature = trees.feature[node]
        children = [trees.left[node], trees.right[node]]
        tables = []
        patterns = patterns + path.product.shape[1] * (
            columns[feature] <= trees.threshold[node]
        )
        for child, child_path in zip(
            children,
            path.branches(feature, trees.cover[children] / trees.cover[node], t),
        ):
            if trees.feature[child] == LEAF:
                tables.append(child_path.credits(t, weights * trees.value[child]))
            else:
                visit_with_lookup(columns, attributions, child, patterns, child_path)
        if tables:
            for path_feature, table in zip(child_path.features, sum(tables)):
                attributions[path_feature] += table.take(patterns, mode="wrap")

    root_path = _Path((), np.ones(0), np.ones((0, 1), bool), np.ones((len(t), 1)))
    for root in trees.roots[trees.feature[trees.roots] != LEAF]:
        if len(inputs) >= max(MIN_TABLE_ROWS, 2 ** int(trees.depth)):
            visit_with_lookup(
                columns, attributions, root, np.zeros(len(inputs), np.intp), root_path
            )
        else:
            visit(columns, attributions, root, np.ones((len(t), len(inputs))), {})
    return trees.scale * attributions.T
