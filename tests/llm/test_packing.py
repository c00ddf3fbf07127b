"""Tests for sum-of-squares sequence packing against its definition, and for lossless round trips of token ids."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import packing
from panelcast.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from panelcast.llm.queries import TOKENIZER_FILE
from panelcast.llm.token_ids import PLAIN_LETTERS, Tokenization
from tests.llm.support import create_df, sorted_rows, random_text, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *"aZsté İΣß😀7'.,<|>=-\n\t\x0b\x1c\x85\xa0̸́̊̌\0JW",
    "'re",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def by_words():
    return Tokenization.from_file(tokenizer_path(), by_words=True)


@pytest.fixture(scope="module")
def encoders(by_words):
    return by_words.encoder(), Tokenizer.from_file(tokenizer_path())


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encode(pa.array(texts, pa.string()))] == expected


def test_encoding_matches_tokenizer_for_uppercase_with_combining_marks(encoders):
    """Some of these have a precomposed form only in lower case, so the order of the two normalisations matters."""
    encode, tokenizer = encoders
    texts = [
        f"{letter}{chr(mark)}x." for letter in "HIJTWY" for mark in range(0x300, 0x346)
    ]
    assert [ids.tolist() for ids in encode(pa.array(texts))] == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_encoding_matches_tokenizer_for_plain_letters(encoders):
    encode, tokenizer = encoders
    pairs = [first + second for first in PLAIN_LETTERS for second in PLAIN_LETTERS]
    texts = [
        f"{pair} Ó{pair}, {pair}'s 7{pair} {pair}\u0301 {pair}=\u0338 {pair * 3}"
        for pair in pairs
    ]
    assert [ids.tolist() for ids in encode(pa.array(texts))] == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Tokenization.from_file(tokenizer_path("byte_bpe_50k.json"), by_words=True)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_level_minimises_sum_of_squares(counts, size):
    def compute_placement_cost(level):
        updated_counts = [0, *counts, 0]
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return sum(count**2 for count in updated_counts[1:-1]), -level

    packer = SumOfSquaresPacker(10, 10)
    packer.counts[1:-1] = counts
    feasible_levels = [
        level for level in range(11 - size) if level == 0 or counts[level - 1]
    ]
    assert packer.best_level(size) == min(feasible_levels, key=compute_placement_cost)


@pytest.mark.parametrize("open_tokens", [packing.MAX_OPEN_TOKENS, 4000])
def test_gaps_are_filled_even_if_no_two_documents_fit_together(open_tokens):
    sequences = SumOfSquaresPacker(100, 2, open_tokens).pack(make_pieces([51] * 400))
    lengths = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    assert sum(lengths) == 51 * 400 and max(lengths) <= 100 and np.mean(lengths) > 95


def test_short_documents_stay_unsplit_with_low_padding_without_gap_filling():
    sizes = np.random.default_rng(0).integers(1, 60, 5000).tolist()
    sequences = list(SumOfSquaresPacker(100, 100).pack(make_pieces(sizes)))
    assert sum(map(len, sequences)) == len(sizes) and sum(sizes) / len(sequences) > 99


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_including_edge_case_rows(spark, name):
    rows = [(i, random_text(i, i % 37)) for i in range(150)]
    rows += [
        (150, None),
        (151, random_text(0, 20_000)),
        (None, "no id"),
        (152, "a<|endoftext|>b"),
        (153, "x"),
        (153, "x"),
    ]
    tokenization = Tokenization.from_file(
        tokenizer_path(name), by_words=name == TOKENIZER_FILE
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    documents_df = with_clashing_columns(create_df(spark, rows), "start", "draw")
    pieces = pack_documents(
        documents_df, tokenization, 2, capacity=128, max_padding=4, stream_bytes=60_000
    ).collect()

    reconstructed = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 0 < piece.length == len(piece.token_ids) // 4
        )
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        reconstructed[piece.doc_id, piece.doc_tokens] += enumerate(ids, piece.start)
    expected = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id, len(ids)] += enumerate(ids)
    assert {key: sorted(ids) for key, ids in reconstructed.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    streams = {
        sequence_id // packing.SEQUENCES_PER_STREAM for sequence_id in sequence_lengths
    }
    assert (
        max(sequence_lengths.values()) == 128
        and sum(length < 124 for length in sequence_lengths.values())
        <= len(streams)
        == 3
    )


def test_packing_is_independent_of_input_partitioning(spark, by_words):
    documents_df = create_df(
        spark, [(doc_id, random_text(doc_id, 30)) for doc_id in range(80)]
    )
    baseline, repartitioned = (
        pack_documents(df, by_words, 2, 256).collect()
        for df in (documents_df, documents_df.repartition(4))
    )
    assert sorted_rows(baseline) == sorted_rows(repartitioned)
    assert pack_documents(create_df(spark, []), by_words, 2).collect() == []
