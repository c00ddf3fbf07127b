"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.words import Words

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.large_list(pa.uint32())
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 1000
TEXTS_PER_CALL = 16

# Lowercase Latin-1 letters. Words containing only these can skip normalisation and pre-tokenization.
PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Sample text used to detect when ``by_words`` is set for a tokenizer that does not support it.
PROBE_TEXT = "It's  a Probe, isn't it?!\n\tÉlan: 3.14 (or so)... THE END. "


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer's JSON ``definition``. It is serialized with the tasks, so executors do not need the file.

    Set ``by_words`` if the tokenizer ignores ASCII case, drops whitespace, and never merges a letter with trailing
    punctuation. Each distinct word is then encoded once per task, which produces the same ids many times faster.
    """

    definition: str
    by_words: bool = False

    @classmethod
    def from_file(cls, path: str, by_words: bool = False) -> "Tokenization":
        """Load a tokenizer definition from a local file on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_words:
            tokenizer = _load_tokenizer(definition)
            probe = pa.array([PROBE_TEXT])
            if not np.array_equal(
                _CachingWordEncoder(tokenizer)(probe)[0],
                _encode_full_texts(tokenizer, probe)[0],
            ):
                raise ValueError(f"{path} does not encode word by word")
        return cls(definition, by_words)

    def encoder(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a function that encodes texts without adding special tokens. Null texts produce empty id arrays."""
        # Each task has one core, so the library's thread pool would only add memory overhead and busy-waiting.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = _load_tokenizer(self.definition)
        return (
            _CachingWordEncoder(tokenizer)
            if self.by_words
            else lambda texts: _encode_full_texts(tokenizer, texts)
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the internal word cache: it outlives the model and would leak memory in workers reused across tasks.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _encode_in_batches(
    tokenizer: Tokenizer, texts: pa.Array, batch_size: int
) -> pa.Array:
    batches = [pa.array([], ID_LIST_TYPE)]
    for start in range(0, len(texts), batch_size):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + batch_size].to_pylist(), add_special_tokens=False
        )
        batches.append(pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE))
    return pa.concat_arrays(batches)


def _concat_id_lists(id_lists: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
    """Concatenate the id lists between each pair of consecutive ``offsets``."""
    ids = id_lists.values.to_numpy().astype(ID_TYPE, copy=False)
    return [
        ids[start:stop]
        for start, stop in pairwise(id_lists.offsets.to_numpy()[offsets].tolist())
    ]


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[np.ndarray]:
    return _concat_id_lists(
        _encode_in_batches(tokenizer, texts.fill_null(""), TEXTS_PER_CALL),
        np.arange(len(texts) + 1),
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each of ``PLAIN_LETTERS`` to its preprocessed form, or return ``{}`` if preprocessing is not per-letter."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def preprocess(word: str) -> list[str]:
        word = word if normalizer is None else normalizer.normalize_str(word)
        return (
            [word]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
        )

    mapping = {ord(letter): "".join(preprocess(letter)) for letter in PLAIN_LETTERS}
    return (
        mapping
        if preprocess(PLAIN_LETTERS) == [PLAIN_LETTERS.translate(mapping)]
        else {}
    )


class _CachingWordEncoder:
    """Encodes each distinct word once and assembles each text's token ids from the cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._spelling = _build_letter_mapping(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)
        # The tokenizer matches added tokens and composes accents before it handles case and punctuation.
        patterns = (
            f"(?i:{re.escape(token.content)})"
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._needs_whole_text = "|".join([r"[A-Z]\pM", *patterns])

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(texts),
            f"([{PLAIN_LETTERS}])([{re.escape(string.punctuation)}])",
            r"\1 \2",
        )
        words = Words.of(normalized)
        encoded = _concat_id_lists(
            self._ids_of(words.vocabulary.cast(pa.large_string())).take(words.codes),
            words.bounds,
        )
        fallback_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, self._needs_whole_text)
        )
        for row, ids in zip(
            fallback_rows.to_pylist(),
            _encode_full_texts(self._tokenizer, texts.take(fallback_rows)),
        ):
            encoded[row] = ids
        return encoded

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        # Frequent words tend to be cached first, so evict the newest entries.
        cached_words = self._words[:WORD_CACHE_SIZE]
        cached_ids = self._ids[:WORD_CACHE_SIZE]
        vocab_indices = pc.index_in(cached_words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([cached_words, uncached_words])
        self._ids = pa.concat_arrays([cached_ids, self._encode_words(uncached_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing ``PLAIN_LETTERS`` words directly to the model (4x as fast as the full pipeline)."""
        is_plain = np.asarray(
            pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$")
        ) & bool(self._spelling)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in np.asarray(words.filter(is_plain)):
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            offsets.append(len(ids))
        fast_path_ids = pa.LargeListArray.from_arrays(
            offsets, pa.array(ids, ID_LIST_TYPE.value_type)
        )
        fallback_ids = _encode_in_batches(
            self._tokenizer, words.filter(~is_plain), WORDS_PER_CALL
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(fast_path_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([fast_path_ids, fallback_ids]).take(indices)
