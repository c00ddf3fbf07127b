"""Tests for detecting and collapsing periodic runs, against a brute-force reference that checks every period."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import suffix_classes
from panelcast.llm.digests import compute_run_digests
from panelcast.llm.periodic_runs import RunRule, collapse_runs
from panelcast.llm.queries import read_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    sorted_rows,
    random_text,
    with_clashing_columns,
)


def reference_runs(words, rule=RunRule()):
    codes = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], codes[period:] != codes[:-period], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(
            lengths >= max(rule.min_words, rule.min_repeats * period)
        ):
            min_periods.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def reference_digests(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
        len(dropped_positions),
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abé", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 8), st.integers(2, 4))
def test_short_sequences_match_reference(words, min_words, min_repeats):
    rule = RunRule(min_words, min_repeats)
    assert rule.runs(np.array(words, int)) == reference_runs(words, rule)


def test_fibonacci_words_match_reference_with_small_page_size(monkeypatch):
    monkeypatch.setattr(suffix_classes, "PAGE_POSITIONS", 3)
    previous, words = [0], [0, 1]
    while len(words) < 1500:
        previous, words = words, words + previous
    for rule in (RunRule(), RunRule(2, 2)):
        assert rule.runs(np.array(words)) == reference_runs(words, rule) != []


def test_nested_and_overlapping_runs_and_edge_cases_match_reference(spark):
    rng = random.Random(0)
    texts = [
        rng.choice([" ", "\t", " \r\n", "\x0b"]).join(random_nested_repeats(rng, 3))
        for _ in range(150)
    ]
    tied_runs_text = "a b " * 12 + "c " + "d e f " * 12
    edge_cases = [
        None,
        "",
        " \n",
        "a " * 23,
        "a " * 24,
        "a\u00a0" * 40,
        "a A " * 11,
        tied_runs_text,
        f"{random_text(0, 9)} " * 3,
    ]
    rows = [
        *enumerate(texts + edge_cases),
        (None, tied_runs_text),
        (0, tied_runs_text),
        (0, tied_runs_text),
    ]
    expected = [reference_digests(doc_id, split_words(text)) for doc_id, text in rows]
    assert sorted_rows(
        compute_run_digests(create_df(spark, rows)).collect()
    ) == sorted_rows(expected)
    assert max(row[1] for row in expected) > 5


def test_collapse_preserves_whitespace_and_extra_columns(spark):
    df = create_df(
        spark, [(1, "  Title\n\n" + "buy  now\n" * 20 + "\tThe end. \n"), (2, None)]
    )
    collapsed_row, null_row = (
        collapse_runs(with_clashing_columns(df, "runs", "dropped_words"))
        .sort("doc_id")
        .collect()
    )
    assert (collapsed_row.text, collapsed_row.dropped_words) == (
        "  Title\n\nbuy  now\n\tThe end. \n",
        38,
    )
    assert collapsed_row.runs == [(1, 40, 2)] and (null_row.text, null_row.runs) == (
        None,
        [],
    )
    assert_extra_columns_preserved(collapsed_row)


def test_detects_runs_in_very_long_texts(spark):
    passage = random_text(1, 30_000)
    many_runs_text = " ".join(f"{'a ' * 30}{i}" for i in range(4000))
    rows = enumerate(
        [
            "a " * 100_000 + "b " + "a " * 100_000,
            f"{passage} " * 3,
            many_runs_text,
            f"{passage} " * 2,
        ]
    )
    actual = [
        row.runs
        for row in collapse_runs(create_df(spark, rows)).sort("doc_id").collect()
    ]
    assert actual[:2] == [
        [(0, 100_000, 1), (100_001, 100_000, 1)],
        [(0, 90_000, 30_000)],
    ]
    assert actual[2:] == [[(31 * i, 30, 1) for i in range(4000)], []]


def test_sample_documents_match_reference(spark, corpus_dir, duck):
    documents = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [
        reference_digests(doc_id, split_words(text)) for doc_id, text in documents
    ]
    assert sorted_rows(
        compute_run_digests(read_table(spark, corpus_dir, "documents")).collect()
    ) == sorted_rows(expected)


def test_empty_input_and_invalid_rule(spark):
    assert compute_run_digests(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_repeats"):
        RunRule(min_repeats=1)
