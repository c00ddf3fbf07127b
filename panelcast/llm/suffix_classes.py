"""Find the maximal periodic runs in a word sequence using Kruskal's algorithm on its suffix array.

Adjacent suffix array entries are connected by an edge weighted by their longest common prefix (LCP). Processing edges
in descending weight order merges the suffixes into sets that share progressively shorter prefixes. When a union at
weight L makes two positions adjacent in their set, and their distance q is at most L, the L + q words starting at the
first position have period q and the next word breaks it. No position lies between the two, so q is the minimal period.
"""

from bisect import bisect
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Maximum positions per page. Sorted sets are stored as lists of pages to limit how many elements an insert shifts.
PAGE_POSITIONS = 1024

_FIRST = itemgetter(0)

Pages = list[list[int]]


class Run(NamedTuple):
    """A span of ``length`` words beginning at index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def find_maximal_runs(words: np.ndarray, min_lcp: int = 1) -> Iterator[Run]:
    """Yield each distinct run of two or more periods with at least ``min_lcp`` words after its first period."""
    suffixes, lcps = build_suffix_array(words)
    edges = np.flatnonzero(lcps >= min_lcp)
    edges = edges[np.argsort(-lcps[edges], kind="stable")]
    union_find = _OrderedUnionFind()
    words = words.tolist()
    for lcp, left, right in zip(
        lcps[edges].tolist(), suffixes[edges].tolist(), suffixes[edges + 1].tolist()
    ):
        for first, second in union_find.unite(left, right):
            # Every position in a run's early periods is a candidate start; only the first is left-maximal.
            if second - first <= lcp and (
                first == 0 or words[first - 1] != words[second - 1]
            ):
                yield Run(first, second - first + lcp, second - first)


def build_suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCPs of adjacent suffixes, using prefix doubling (Manber and Myers 1993)."""
    num_words = len(words)
    # Level k ranks the 2^k words starting at each position. Rank 0 is the end-of-text sentinel.
    levels = [
        np.append(np.unique(words, return_inverse=True)[1] + 1, 0).astype(np.int32)
    ]
    while (ranks := levels[-1]).max() < num_words:
        shifted_ranks = ranks[
            np.minimum(np.arange(num_words + 1) + (1 << len(levels) - 1), num_words)
        ]
        rank_pairs = ranks.astype(np.int64) << 32 | shifted_ranks
        levels.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    suffixes = np.argsort(ranks[:-1])
    lcps = np.zeros_like(suffixes[1:])
    for level, ranks in reversed(list(enumerate(levels[:-1]))):
        lcps += (ranks[suffixes[:-1] + lcps] == ranks[suffixes[1:] + lcps]) * (
            1 << level
        )
    return suffixes, lcps


class _OrderedUnionFind:
    """Union-find over positions, where each root stores the members of its set in sorted order."""

    def __init__(self) -> None:
        self._roots: dict[int, int] = {}
        self._members: dict[int, tuple[int, Pages]] = {}

    def unite(self, one: int, other: int) -> Iterator[tuple[int, int]]:
        """Merge the smaller set into the larger and yield the pairs of positions that become adjacent."""
        src = self._roots.get(one, one)
        dst = self._roots.get(other, other)
        (n_src, src_pages), (n_dst, pages) = self._members.pop(
            src, (1, [[src]])
        ), self._members.pop(dst, (1, [[dst]]))
        if n_src > n_dst:
            dst, src_pages, pages = src, pages, src_pages
        self._members[dst] = n_src + n_dst, pages
        incoming = [position for page in src_pages for position in page]
        for prev_incoming, position, next_incoming in zip(
            [None, *incoming], incoming, [*incoming[1:], None]
        ):
            self._roots[position] = dst
            predecessor, successor = _insert_position(pages, position)
            if predecessor != prev_incoming:
                yield predecessor, position
            if successor is not None and (
                next_incoming is None or successor < next_incoming
            ):
                yield position, successor


def _insert_position(pages: Pages, position: int) -> tuple[int | None, int | None]:
    """Insert a position into a sorted set and return its predecessor and successor."""
    page_index = max(bisect(pages, position, key=_FIRST) - 1, 0)
    page = pages[page_index]
    offset = bisect(page, position)
    predecessor = page[offset - 1] if offset else None
    if offset < len(page):
        successor = page[offset]
    else:
        successor = pages[page_index + 1][0] if page_index + 1 < len(pages) else None
    page.insert(offset, position)
    if len(page) > PAGE_POSITIONS:
        pages[page_index : page_index + 1] = (
            page[: len(page) // 2],
            page[len(page) // 2 :],
        )
    return predecessor, successor
