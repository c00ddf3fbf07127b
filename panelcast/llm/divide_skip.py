"""T-occurrence search over the inverted lists of one tile: DivideSkip (Li, Lu and Lu 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# Cost of a heap step relative to a probe, used to choose the number of long lists. Small because probes are vectorised.
MERGE_COST = 0.001


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted posting lists, yielding ``(entry, count)`` for candidates in at least ``threshold`` lists.

    No entry below the ``threshold``-th smallest head can reach the threshold, so lists skip ahead by binary search.
    Entries whose byte in ``candidate_mask`` is 0 are also skipped, and the caller may clear bytes between results.
    """
    heap = [(entries[0], list_idx) for list_idx, entries in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        entry, popped = heap[0][0], []
        while heap and heap[0][0] == entry:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= threshold:
            if candidate_mask[entry]:
                yield entry, len(popped)
            target = candidate_mask.find(1, entry + 1)
        else:
            while len(popped) < threshold - 1:
                popped.append(heapq.heappop(heap)[1])
            target = candidate_mask.find(1, heap[0][0])
        if target < 0:
            return
        for list_idx in popped:
            position = bisect_left(posting_lists[list_idx], target)
            if position < len(posting_lists[list_idx]):
                heapq.heappush(heap, (posting_lists[list_idx][position], list_idx))


class InvertedIndex:
    """Maps each shingle to the sorted indices of the sets containing it. Requires one or more non-empty sets."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        self._entries = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self._starts = np.flatnonzero(np.diff(shingles, prepend=-1))
        self._lengths = np.diff(self._starts, append=len(shingles))
        self._shingles = shingles[self._starts]
        # Encode all posting lists in one sorted array so a single call can probe many of them.
        self._postings = (
            np.repeat(np.arange(len(self._starts)), self._lengths) * len(sets)
            + self._entries
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(i, overlap)`` for each candidate set sharing at least ``min_overlaps[i]`` shingles with ``query``.

        With T the smallest required overlap, up to T - 1 of the query's longest lists are excluded from the merge. A
        match must occur in enough short lists to still reach T, and only those candidates are probed in the long lists.
        """
        positions = np.searchsorted(self._shingles, query)
        list_ids = positions[self._shingles.take(positions, mode="clip") == query]
        mask_view = np.frombuffer(candidate_mask, bool)
        mask_view &= min_overlaps <= np.minimum(self.sizes, len(list_ids))
        if not mask_view.any():
            return
        threshold = int(min_overlaps[mask_view].min())
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        long_count = min(
            threshold - 1,
            int(threshold / (MERGE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_offsets = np.sort(list_ids[:long_count]) * len(self.sizes)
        short_ids = list_ids[long_count:]

        entries = memoryview(self._entries)
        starts = self._starts[short_ids]
        short_lists = [
            entries[a:b]
            for a, b in zip(
                starts.tolist(), (starts + self._lengths[short_ids]).tolist()
            )
        ]
        for candidate, overlap in merge_skip(
            short_lists, threshold - long_count, candidate_mask
        ):
            if overlap + long_count >= min_overlaps[candidate]:
                overlap += self._probe(long_offsets + candidate)
                if overlap >= min_overlaps[candidate]:
                    yield candidate, overlap

    def _probe(self, postings: np.ndarray) -> int:
        found = self._postings.take(
            np.searchsorted(self._postings, postings), mode="clip"
        )
        return int(np.count_nonzero(found == postings))
