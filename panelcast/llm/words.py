"""Executor-side text utilities: bounded-size batching, dictionary encoding of words, and shingling."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words and shingles use about 25 times the memory of the source text, and workers retain their peak allocation.
SLICE_BYTES = 1 << 20

# Shingle fingerprint layout: 7 high bits that decrease with byte length, followed by a 56-bit hash.
SHINGLE_HASH_BITS = 56
MAX_SHINGLE_SIZE = 127
SHINGLE_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``slice_bytes`` of text each to limit memory use. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_bounds`` to its ``text`` column."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"]):
            yield batch[start:stop]


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(row) for row in rows]).astype(np.int32),
        np.concatenate(rows),
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so per-word values are computed once per distinct word.

    Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), counts_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def byte_lengths(self) -> np.ndarray:
        """Return the byte length of each word, in text order."""
        return pc.binary_length(self.vocabulary).to_numpy()[self.codes]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingles of ``width`` words as 63-bit fingerprints in ascending order.

        A text with fewer than ``width`` words produces a single shingle, or none if it has no words. Longer shingles
        sort first because they tend to be rarer, which makes the prefix of each set its most selective part.
        """
        counts = self.counts
        starts = counts_to_offsets(counts + width - 1)
        positions = np.arange(len(self.codes)) + np.repeat(
            starts[:-1] - self.bounds[:-1], counts
        )
        terms = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

        # Zero padding between texts completes short texts and stops shingles from crossing text boundaries.
        hashes = np.zeros(starts[-1] + width, np.uint64)
        lengths = np.zeros(starts[-1] + width, np.int32)
        hashes[positions] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)
        )[self.codes]
        lengths[positions] = self.byte_lengths()
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        shingle_lengths = np.zeros(starts[-1], np.int32)
        for shift in range(width):
            shingle_hashes += hashes[shift : shift + starts[-1]]
            shingle_hashes *= np.uint64(SHINGLE_MULTIPLIER)
            shingle_lengths += lengths[shift : shift + starts[-1]]
        size_key = np.maximum(MAX_SHINGLE_SIZE - shingle_lengths, 0).astype(np.int64)
        shingles = (size_key << SHINGLE_HASH_BITS) | (
            shingle_hashes >> np.uint64(64 - SHINGLE_HASH_BITS)
        ).view(np.int64)

        n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        return [
            _distinct(shingles[start : start + n])
            for start, n in zip(starts.tolist(), n_shingles.tolist())
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
