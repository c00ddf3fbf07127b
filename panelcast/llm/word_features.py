"""Word-level features for language identification: affixes, character n-grams and lexicon membership."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.words import Words, counts_to_offsets

HASH_BITS = 17
HASHED_FEATURES = 1 << HASH_BITS
CHAR_NGRAM_SIZES = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Salts that make the same characters hash differently as an n-gram, a prefix and a suffix.
NGRAM, PREFIX, SUFFIX = 1, 2, 3


def extract_alphabetic_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words containing a letter, lowercased with non-letters removed, and their positions in each text."""
    words = Words.of(texts)
    vocabulary = words.vocabulary
    has_non_alpha = pc.invert(pc.utf8_is_alpha(vocabulary))
    stripped = pc.replace_substring_regex(vocabulary.filter(has_non_alpha), r"\PL+", "")
    normalized = pc.utf8_lower(
        pc.replace_with_mask(vocabulary, has_non_alpha, stripped)
    )
    encoded = pc.if_else(pc.equal(normalized, ""), None, normalized).dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()[words.codes]
    valid_indices = np.flatnonzero(codes >= 0)
    alpha_words = Words(
        encoded.dictionary,
        codes[valid_indices],
        np.searchsorted(valid_indices, words.bounds),
    )
    return alpha_words, valid_indices - np.repeat(words.bounds[:-1], alpha_words.counts)


@dataclass(frozen=True)
class WordFeatures:
    """A sparse word-by-feature matrix in coordinate (COO) format: word ``words[i]`` has feature ``features[i]``.

    Hashed n-gram and affix features come first, followed by one feature per lexicon.
    """

    words: np.ndarray
    features: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, vocabulary: pa.Array, lexicons: Sequence[Sequence[str]]
    ) -> "WordFeatures":
        """Extract features from a vocabulary of distinct, non-empty words."""
        lengths = pc.utf8_length(vocabulary).to_numpy()
        offsets = counts_to_offsets(lengths)
        joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        remaining_chars = offsets[1:][word_indices] - np.arange(len(code_points))

        words, features = [], []
        ngram_hashes = np.zeros(len(code_points), np.uint64)

        def add_features(positions: np.ndarray, salt: int) -> None:
            words.append(word_indices[positions])
            salted = (ngram_hashes[positions] + np.uint64(salt)) * np.uint64(
                HASH_MULTIPLIER
            )
            features.append((salted >> np.uint64(64 - HASH_BITS)).view(np.int64))

        for size in range(1, max(*CHAR_NGRAM_SIZES, *AFFIX_LENGTHS) + 1):
            ngram_hashes = (ngram_hashes + np.roll(code_points, 1 - size)) * np.uint64(
                HASH_MULTIPLIER
            )
            if size in CHAR_NGRAM_SIZES:
                add_features(np.flatnonzero(remaining_chars >= size), NGRAM)
            if size in AFFIX_LENGTHS:
                add_features(offsets[:-1][lengths >= size], PREFIX)
                add_features(offsets[1:][lengths >= size] - size, SUFFIX)
        for feature_index, lexicon in enumerate(lexicons, HASHED_FEATURES):
            in_lexicon = pc.is_in(vocabulary, pa.array(lexicon, vocabulary.type))
            words.append(np.flatnonzero(in_lexicon.to_numpy(zero_copy_only=False)))
            features.append(np.full(len(words[-1]), feature_index))
        return cls(
            np.concatenate(words),
            np.concatenate(features),
            (len(lengths), HASHED_FEATURES + len(lexicons)),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute scores of shape (words, labels) from ``weights`` of shape (labels, features)."""
        return np.column_stack(
            [
                np.bincount(self.words, row.take(self.features), self.shape[0])
                for row in weights
            ]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute the gradient of shape (labels, features) from ``errors`` of shape (labels, words)."""
        return np.array(
            [
                np.bincount(self.features, row.take(self.words), self.shape[1])
                for row in errors
            ]
        )
