"""Tests that duplicate chunks are removed at any offset, preserving the first occurrence and all other text."""

import random
import time
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import line_dedup
from panelcast.llm.frames import BROADCAST_BYTES
from panelcast.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_native_plan,
    create_df,
    sorted_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import settings


def random_lines(seed, num_lines):
    return [random_text(f"{seed}/{i}", 6) for i in range(num_lines)]


PASSAGE = random_lines("passage", 23)
FOOTER = random_lines("footer", 2)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_deduplicates_passages_at_any_offset_and_handles_edge_cases(
    spark, capsys, broadcast_bytes
):
    """Each case is (doc_id, input lines, expected lines or None if unchanged)."""
    cases = [(1, random_lines(1, 2) + PASSAGE + random_lines("end", 1) + FOOTER, None)]
    for doc_id in range(2, 12):
        head = random_lines(doc_id, doc_id - 2)
        tail = random_lines(-doc_id, 1 + doc_id % 3)
        cases.append((doc_id, head + PASSAGE + tail + FOOTER, head + tail))
    repeated_lines = random_lines("inner", 3)
    long_doc = random_lines("long", 20_000)
    null_id_doc = random_lines("first", 4)
    cases += [
        (20, PASSAGE, []),
        (20, PASSAGE, []),
        (
            21,
            [*repeated_lines, "between", *repeated_lines],
            [*repeated_lines, "between"],
        ),
    ]
    cases += [
        (22, long_doc, None),
        (23, ["new", *long_doc], ["new"]),
        (None, null_id_doc, None),
        (24, [*null_id_doc, "é"], ["é"]),
    ]
    cases += [
        (25, random_lines(25, 5), None),
        (25, random_lines(25, 5), None),
        (25, random_lines(26, 5), None),
        (26, [""], None),
    ]
    for doc_id in (30, 31):
        trivial_chunks = [[PASSAGE[5]], ["}", "}"], ["", PASSAGE[9], " ", ""]]
        cases += [
            (doc_id, [f"{doc_id} {i}", *shared, f"{i} {doc_id}"], None)
            for i, shared in enumerate(trivial_chunks)
        ]
    rows = [(doc_id, "\n".join(before)) for doc_id, before, _ in cases] + [(40, None)]
    retained = [
        (doc_id, before if after is None else after, len(before))
        for doc_id, before, after in cases
    ]
    expected = [
        (doc_id, "\n".join(after), num_lines - len(after))
        for doc_id, after, num_lines in retained
    ] + [(40, None, 0)]

    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        deduplicated_df = remove_repeated_chunks(
            with_clashing_columns(create_df(spark, rows), "removed_lines", "kept_in")
        )
    actual = deduplicated_df.collect()
    assert sorted_rows(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == sorted_rows(expected)
    assert 3000 < next(row.removed_chunks for row in actual if row.doc_id == 23) < 5000
    assert {
        row.doc_id: row.kept_in for row in actual if row.doc_id in (1, 5, 21, 23)
    } == {1: None, 5: 1, 21: 21, 23: 22}
    assert_extra_columns_preserved(actual[0])
    assert_native_plan(deduplicated_df, capsys)


def test_single_line_of_at_least_51_words_counts_as_chunk(spark):
    """Each case is (input lines, expected lines or None if unchanged, number of removed chunks)."""
    paragraph, short_line, only_line, copied_line, repeated_line = (
        random_text(seed, num_words)
        for seed, num_words in enumerate([51, 50, 60, 60, 9000])
    )
    cases = [
        ([*FOOTER, paragraph, "a", short_line], None, 0),
        (["b", paragraph, "c", short_line], ["b", "c", short_line], 1),
        (["d", *FOOTER, paragraph], ["d"], 1),
        ([only_line], None, 0),
        ([only_line], [], 1),
        ([copied_line, ""], None, 0),
        ([copied_line, ""], [], 1),
        ([repeated_line, "e", repeated_line, paragraph], [repeated_line, "e"], 2),
    ]
    actual = remove_repeated_chunks(
        create_df(spark, enumerate("\n".join(before) for before, _, _ in cases))
    ).collect()
    for row, (before, after, num_chunks) in zip(sorted(actual), cases, strict=True):
        retained = before if after is None else after
        assert (row.text, row.removed_chunks, row.removed_lines) == (
            "\n".join(retained),
            num_chunks,
            len(before) - len(retained),
        )


def test_detects_short_shared_passage_in_duplicated_document(spark):
    """Each case is (input lines, expected lines)."""
    cases = []
    for seed in range(12):
        shared, head, tail, unique = (
            random_lines(f"{name}/{seed}", 2 + seed % 3)
            for name in ("shared", "head", "tail", "own")
        )
        duplicated_doc = head + shared + tail
        quoting_doc = unique + shared
        if seed % 2:
            cases += [
                (duplicated_doc, duplicated_doc),
                (duplicated_doc, []),
                (quoting_doc, unique),
            ]
        else:
            cases += [
                (quoting_doc, quoting_doc),
                (duplicated_doc, head + tail),
                ([*duplicated_doc, str(seed)], [str(seed)]),
            ]
    actual = remove_repeated_chunks(
        create_df(spark, enumerate("\n".join(before) for before, _ in cases))
    ).collect()
    for row, (before, after) in zip(sorted(actual), cases, strict=True):
        assert (row.text, row.removed_lines) == (
            "\n".join(after),
            len(before) - len(after),
        )
        assert (row.removed_chunks > 0) == (before != after)


def test_preserves_every_distinct_line_when_passages_overlap(spark):
    rng = random.Random(0)
    line_pool = random_lines("stock", 40)
    spans = [
        [
            line_pool[start : start + rng.randint(1, 9)]
            for start in rng.sample(range(40), 3)
        ]
        for _ in range(60)
    ]
    documents = [[line for span in doc_spans for line in span] for doc_spans in spans]
    actual = sorted(
        remove_repeated_chunks(
            create_df(spark, enumerate(map("\n".join, documents)))
        ).collect()
    )
    seen = set()
    for before, row in zip(documents, actual, strict=True):
        remaining = iter(before)
        assert all(line in remaining for line in row.text.splitlines())
        seen.update(row.text.splitlines())
        assert seen >= set(before)
    assert sum(row.removed_lines for row in actual) > sum(map(len, documents)) / 3


def reference_chunks(documents, chunking):
    pair_counts = Counter(pair for lines in documents for pair in zip(lines, lines[1:]))
    stride = chunking.max_lines - 1
    for lines in documents:
        hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
        repeated_pairs = {
            i for i in range(len(lines) - 1) if pair_counts[lines[i], lines[i + 1]] > 1
        }
        split_candidates = {
            i
            for i in repeated_pairs
            if ((hashes[i] << 1 | hashes[i] >> 63) ^ hashes[i + 1]) % 4 == 0
        }
        merged_pairs = repeated_pairs - {
            i
            for i in split_candidates
            if {i - 1, i + 1} <= repeated_pairs and i - 1 not in split_candidates
        }
        start = 0
        for i, line in enumerate(lines):
            yield (line,)
            if i not in merged_pairs or (
                i - start == stride - 1 and i + 1 in merged_pairs
            ):
                yield tuple(lines[start : i + 1])
                start = i + 1


def reference_line_dedup(documents, chunking):
    def is_eligible(chunk):
        content_weight = sum(
            bool(line.split()) + (len(line.split()) > chunking.passage_words)
            for line in chunk
        )
        return content_weight >= 2 and len("\n".join(chunk)) >= chunking.min_chars

    removed = defaultdict(set)
    for chunk in filter(is_eligible, set(reference_chunks(documents, chunking))):
        positions = (
            (doc_id, i)
            for doc_id, lines in enumerate(documents)
            for i in range(len(lines))
        )
        occurrences = [
            (doc_id, i)
            for doc_id, i in positions
            if tuple(documents[doc_id][i : i + len(chunk)]) == chunk
        ]
        for doc_id, i in occurrences[1:]:
            removed[doc_id].update(range(i, i + len(chunk)))
    return [
        [line for i, line in enumerate(lines) if i not in removed[doc_id]]
        for doc_id, lines in enumerate(documents)
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(min_chars=100, passage_words=8, max_lines=5)],
)
def test_random_corpora_match_reference(spark, chunking):
    rng = random.Random(chunking.max_lines)
    line_pool = (
        random_lines("stock", 150)
        + ["", " ", "}"] * 8
        + [random_text(seed, 60) for seed in range(10)]
    )
    rng.shuffle(line_pool)

    def random_passage():
        start = rng.randrange(len(line_pool))
        copied_lines = line_pool[start : start + rng.randint(1, 30)]
        repeat_unit = line_pool[start : start + rng.randint(1, 3)]
        return rng.choice(
            [
                copied_lines,
                repeat_unit * rng.randint(2, 20),
                random_lines(rng.random(), 2),
            ]
        )

    documents = [
        [line for _ in range(rng.randint(1, 4)) for line in random_passage()]
        for _ in range(50)
    ]
    documents += rng.choices(documents, k=6)
    actual = remove_repeated_chunks(
        create_df(spark, enumerate(map("\n".join, documents))), chunking
    ).collect()
    assert [row.text for row in sorted(actual)] == list(
        map("\n".join, reference_line_dedup(documents, chunking))
    )


def test_long_runs_of_identical_blank_and_alternating_lines_take_linear_time(spark):
    repeated_line, line_a, line_b = random_lines("log", 3)
    texts = [
        "\n".join(unit * (100_000 // len(unit)))
        for unit in ([repeated_line], [""], [line_a, line_b])
    ]
    start_time = time.monotonic()
    actual = sorted(
        remove_repeated_chunks(create_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in actual] == [
        repeated_line,
        texts[1],
        f"{line_a}\n{line_b}",
    ]
    assert time.monotonic() - start_time < 180


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    def fake_repeated_hashes(texts, chunking):
        line_pairs_df = texts.select("key", F.explode(F.lit([0, 1])).alias("line"))
        size_columns = dict.fromkeys(
            ["chars", "substance", "next_chars", "next_substance"], F.lit(40)
        )
        return line_pairs_df.withColumns(
            {"width": F.lit(line_dedup.SEAM), "rolling": F.lit(1), **size_columns}
        )

    monkeypatch.setattr(line_dedup, "_repeated_hashes", fake_repeated_hashes)
    rows = [
        (doc_id, "\n".join(random_lines(seed, 3))) for doc_id, seed in enumerate("aba")
    ]
    assert [
        row.removed_lines
        for row in sorted(remove_repeated_chunks(create_df(spark, rows)).collect())
    ] == [0, 0, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_df(spark, [])).collect() == []
