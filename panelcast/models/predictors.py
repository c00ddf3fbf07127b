"""Fitted parameters in a form that can travel to tasks.

MLlib models live in the JVM and cannot be called between two steps of a recursive forecast. These can.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np

LEAF = -1

# Paths through trees that are followed at once: few enough to stay in the processor's cache.
PATHS_PER_BATCH = 16_384


class Predictor(Protocol):
    """Any picklable object that maps a matrix of rows by features to one number per row."""

    def predict(self, inputs: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class Linear:
    """An intercept and one coefficient per feature."""

    intercept: float
    coefficients: tuple[float, ...]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        # A matrix product would add the terms in an order that depends on the number of rows.
        return sum(
            (weight * column for weight, column in zip(self.coefficients, inputs.T)),
            self.intercept,
        )


@dataclass(frozen=True, eq=False)
class Trees:
    """Regression trees, averaged (a forest) or added to an intercept (a boosted model).

    The nodes of all trees share one set of arrays. A row goes ``left`` if its ``feature`` is at most ``threshold``.
    A leaf has the feature ``LEAF``, a ``value``, and itself as both children. ``cover`` counts training rows.
    """

    averaged: bool
    intercept: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @property
    def scale(self) -> float:
        """The weight of each tree."""
        return 1 / len(self.roots) if self.averaged else 1.0

    def first(self, count: int) -> "Trees":
        """The model that the first ``count`` trees make."""
        end = self.roots[count] if count < len(self.roots) else None
        node_arrays = ("feature", "threshold", "left", "right", "value", "cover")
        return replace(
            self,
            roots=self.roots[:count],
            **{name: getattr(self, name)[:end] for name in node_arrays},
        )

    def pruned(self, depth: int) -> "Trees":
        """The trees down to ``depth``. A node that becomes a leaf takes the mean of its training rows' leaves."""
        levels, value = [self.roots], self.value.copy()
        while len(splits := levels[-1][self.feature[levels[-1]] != LEAF]):
            levels.append(np.concatenate([self.left[splits], self.right[splits]]))
        feature = self.feature.copy()
        threshold = self.threshold.copy()
        children = np.array([self.left, self.right])
        for level in reversed(levels[depth:]):
            splits = level[feature[level] != LEAF]
            below = children[:, splits]
            mean = (value[below] * self.cover[below]).sum(axis=0) / self.cover[splits]
            value[splits] = mean.clip(*np.sort(value[below], axis=0))
            feature[splits], threshold[splits], children[:, splits] = LEAF, 0.0, splits
        kept = np.sort(np.concatenate(levels[: depth + 1]))
        nodes = (
            feature[kept],
            threshold[kept],
            *kept.searchsorted(children[:, kept]),
            value[kept],
            self.cover[kept],
        )
        return Trees(
            self.averaged,
            self.intercept,
            min(depth, len(levels) - 1),
            kept.searchsorted(self.roots),
            *nodes,
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        # Testing every split on whole columns beats following paths, but only for many rows and few splits.
        sum_leaves = (
            self._sum_by_split
            if len(inputs) >= 2048 and self.depth <= 7
            else self._sum_by_level
        )
        return self.intercept + self.scale * sum_leaves(inputs)

    def stages(self, inputs: np.ndarray) -> np.ndarray:
        """Of a boosted model, the predictions of its first tree, of its first two, and so on: trees by rows."""
        return self.intercept + self._running_sums(inputs)

    def _sum_by_level(self, inputs: np.ndarray) -> np.ndarray:
        return self._running_sums(inputs)[-1]

    @cached_property
    def _children(self) -> np.ndarray:
        return np.column_stack([self.right, self.left]).ravel()

    def _running_sums(self, inputs: np.ndarray) -> np.ndarray:
        height, values = len(inputs), inputs.T.ravel()
        rows = np.arange(height)
        leaves = np.empty((len(self.roots), height))
        count = max(PATHS_PER_BATCH // max(height, 1), 1)
        for first in range(0, len(self.roots), count):
            nodes = self.roots[first : first + count, None]
            for _ in range(self.depth):
                goes_left = values.take(
                    self.feature.take(nodes) * height + rows
                ) <= self.threshold.take(nodes)
                nodes = self._children.take(nodes + nodes + goes_left)
            leaves[first : first + count] = self.value.take(nodes)
        # A running sum adds the trees in the same order as the other method, whatever the number of rows.
        return leaves.cumsum(axis=0)

    def _sum_by_split(self, inputs: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(inputs.T)
        total = np.zeros(len(inputs))
        for root in self.roots:
            leaves: list[int] = []
            reached = self._leaf_reached(columns, root, leaves)
            total += self.value[leaves].take(reached)
        return total

    def _leaf_reached(
        self, columns: np.ndarray, node: int, leaves: list[int]
    ) -> np.ndarray:
        # A recursive closure would be a reference cycle, and keep each call's columns until garbage is collected.
        if self.feature[node] == LEAF:
            leaves.append(node)
            return np.uint8(len(leaves) - 1)
        on_left = self._leaf_reached(columns, self.left[node], leaves)
        on_right = self._leaf_reached(columns, self.right[node], leaves)
        goes_right = columns[self.feature[node]] > self.threshold[node]
        return on_left + goes_right.view(np.uint8) * (on_right - on_left)


class BlendMember(NamedTuple):
    """One model in a blend."""

    name: str
    weight: float
    predictor: Predictor


@dataclass(frozen=True)
class Blend:
    """A weighted sum of models that take the same inputs."""

    members: tuple[BlendMember, ...]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return sum(
            member.weight * member.predictor.predict(inputs) for member in self.members
        )


def flatten_blend(
    predictor: Predictor, weight: float = 1.0
) -> Iterator[tuple[float, Predictor]]:
    """The single models whose weighted sum ``predictor`` is."""
    if isinstance(predictor, Blend):
        for member in predictor.members:
            yield from flatten_blend(member.predictor, weight * member.weight)
    else:
        yield weight, predictor
