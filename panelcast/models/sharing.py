"""Cache intermediate results shared by all fits on the same training data."""

import threading
from collections.abc import Callable, Hashable
from contextlib import AbstractContextManager, ExitStack
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from panelcast.limits import Deadline, acquire_fit_slot
from panelcast.models.histograms import Layout, kept, rounding_unit
from panelcast.models.thresholds import quantile_edges


class TrainingCache(ExitStack):
    """A cache of split thresholds and persisted blocks, computed on first use and released on exit.

    For data read without repartitioning, ``layout`` defines the partitioning used for seeded sampling.
    """

    def __init__(self, layout: Layout | None = None) -> None:
        super().__init__()
        self.layout = layout
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the memoized result for ``key``. If ``compute`` fails or is cancelled, the next caller retries."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def turn(
        self, vectors: DataFrame, num_features: int, deadline: Deadline
    ) -> AbstractContextManager[None]:
        """Return a context manager that acquires a fit slot, limiting executor memory use.

        With a ``layout``, the size estimate covers the three sets of blocks that boosting caches.
        """
        estimated_size = (
            3 * (num_features + 8) * self.once("count", vectors.count)
            if self.layout
            else None
        )
        return acquire_fit_slot(vectors, deadline, estimated_size)

    def outline(
        self, vectors: DataFrame, num_features: int, bins: int, seed: int
    ) -> tuple[int, float, list[np.ndarray]]:
        """Return the row count, the label rounding unit, and each feature's split thresholds."""
        count, max_abs_label = self.once(
            "size", lambda: vectors.selectExpr("count(*)", "max(abs(label))").first()
        )
        edges = self.once(
            ("edges", bins, seed),
            lambda: quantile_edges(
                vectors, num_features, count, bins, seed, self.layout
            ),
        )
        return count, rounding_unit(count, max_abs_label), edges

    def blocks(self, key: Hashable, build_blocks: Callable[[], RDD]) -> RDD:
        """Return the cached block RDD, materialized eagerly so each fit's first pass does not cache its own copy."""

        def materialize() -> RDD:
            blocks = self.enter_context(kept(build_blocks()))
            blocks.count()
            if self.layout:
                self.callback(blocks.cleanShuffleDependencies)
            return blocks

        return self.once(key, materialize)
