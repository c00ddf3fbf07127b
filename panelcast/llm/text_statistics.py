"""Language-independent, document-level statistics for separating prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from panelcast.llm.words import Words, slice_bounds

PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": PUNCTUATION.encode(),
    "symbol": "".join(
        char for char in string.punctuation if char not in PUNCTUATION
    ).encode(),
    "space": b" \t",
    "line_break": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
SHORT_WORD_BYTES = 3

STATISTICS = (
    *(f"{name}_share" for name in BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "log_word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All values are finite; null or empty texts produce zeros."""
    batch_stats = [
        _compute_batch_statistics(texts[start:stop])
        for start, stop in slice_bounds(texts)
    ]
    return np.concatenate([np.empty((0, len(STATISTICS))), *batch_stats])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    text_bytes = (
        texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
    byte_freqs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)

    words = Words.of(texts)
    word_counts = words.counts
    word_lengths = words.byte_lengths()
    denominators = np.maximum(word_counts, 1)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / denominators

    log_lengths = np.log(word_lengths)
    mean_log_length = mean_per_text(log_lengths)
    term_counts = [
        np.unique(words.codes[a:b], return_counts=True)[1]
        for a, b in pairwise(words.bounds.tolist())
    ]
    distinct_trigram_counts = np.array(
        [len(shingles) for shingles in words.shingle_sets(3)]
    )
    return np.column_stack(
        [
            *(
                byte_freqs[:, list(byte_class)].sum(axis=1)
                for byte_class in BYTE_CLASSES.values()
            ),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            np.log1p(word_counts),
            mean_log_length,
            np.sqrt(np.maximum(mean_per_text(log_lengths**2) - mean_log_length**2, 0)),
            mean_per_text(word_lengths <= SHORT_WORD_BYTES),
            np.array([len(counts) for counts in term_counts]) / denominators,
            np.array([counts.max(initial=1) - 1 for counts in term_counts])
            / denominators,
            np.where(
                word_counts > 3,
                1 - distinct_trigram_counts / np.maximum(word_counts - 2, 1),
                0,
            ),
        ]
    )
