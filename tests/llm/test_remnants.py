"""Test that line deduplication also drops near-duplicate documents, including with broadcast joins disabled."""

import random
from itertools import combinations

from panelcast.llm import frames, line_dedup, remnants
from panelcast.llm.remnants import deduplicate_chunks_and_documents
from panelcast.runtime import materialize
from tests.llm.support import (
    assert_native_plan,
    create_df,
    sorted_rows,
    random_words,
    random_text,
    shingles,
)
from tests.support import settings

NO_BROADCAST_CONF = {
    frames.BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_removes_near_duplicates_and_quotes_with_native_plans_and_bounded_scans(
    spark, monkeypatch, capsys
):
    original = f"{random_text(1, 200)}\n{random_text(2, 60)}"
    repeated = random_text(3, 60)
    unchanged = [
        (None, original),
        (None, original),
        (1, random_text(4, 80)),
        (2, None),
        (3, ""),
    ]
    duplicates = [(4, original), (5, f"{original} more"), (5, f"{original} more")]
    with_quotes = [(6, f"{random_text(5, 200)}\n{random_text(2, 60)}")] * 2 + [
        (7, f"{repeated}\nand\n{repeated}")
    ]
    corpus_df = materialize(
        create_df(spark, unchanged + duplicates + with_quotes), "corpus"
    )
    corpus_scans = []

    def materialize_spy(df, label):
        if set(df.inputFiles()) & set(corpus_df.inputFiles()):
            corpus_scans.append(label)
        assert_native_plan(df, capsys)
        return materialize(df, label)

    for module in (frames, line_dedup, remnants):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    with settings(spark, NO_BROADCAST_CONF):
        actual = deduplicate_chunks_and_documents(corpus_df).collect()
    assert sorted_rows(actual) == sorted_rows(
        unchanged + [(6, random_text(5, 200))] * 2 + [(7, f"{repeated}\nand")]
    )
    assert corpus_scans == ["line-hashes", "suspects", "suspect-sets", "chunks"]


def jaccard(left, right):
    return len(shingles(left, 5) & shingles(right, 5)) / len(
        shingles(left, 5) | shingles(right, 5)
    )


def test_removes_large_duplicate_group_when_dissimilar_variants_retain_longest_chunks(
    spark,
):
    body = [random_text(f"body/{i}", 55) for i in range(16)]
    original, variants = "\n".join(body), []
    for pair_id in range(150):
        shared_suffix = random_text(f"added/{pair_id}", 60)
        first_body = " ".join([random_text(f"keeper/{pair_id}", 30), *body[1:]])
        second_body = " ".join([*body[:-1], random_text(f"later/{pair_id}", 70)])
        variants += [
            f"{first_body}\n{shared_suffix}",
            f"{second_body}\n{shared_suffix}",
        ]
        assert (
            jaccard(*variants[-2:])
            < 0.8
            <= min(jaccard(original, variant) for variant in variants[-2:])
        )
    assert deduplicate_chunks_and_documents(
        create_df(spark, enumerate([original, *variants]))
    ).collect() == [(0, original)]


def test_matches_near_duplicates_before_removing_chunks(spark):
    quote = random_text(1, 60)
    body = random_text(2, 100)
    null_id_text = f"{random_text(3, 200)}\n{random_text(4, 60)}"
    rows = [
        (0, quote),
        (1, f"{body}\n{quote}"),
        (2, f"{body} {quote}"),
        (None, null_id_text),
        (3, f"{null_id_text} more"),
    ]
    actual = deduplicate_chunks_and_documents(create_df(spark, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(
        [(0, quote), (1, body), (None, null_id_text)]
    )


def test_keeps_one_copy_of_passage_first_seen_in_dropped_document(spark):
    first = f"{random_text(1, 200)}\n{random_text(2, 200)}"
    second = random_text(3, 400)
    passage = random_text(4, 60)
    rows = enumerate([first, f"{first}\n{passage}", f"{second}\n{passage}", passage])
    actual = deduplicate_chunks_and_documents(create_df(spark, rows)).collect()
    assert sorted(actual) == [(0, first), (2, f"{second}\n{passage}")]
    actual = deduplicate_chunks_and_documents(
        create_df(spark, enumerate([first, f"{first}\n{passage}", passage]))
    ).collect()
    assert sorted(actual) == [(0, first), (2, passage)]


def test_drops_all_near_duplicates_and_keeps_novel_documents(spark):
    """All texts share a footer, and their sizes span a power-of-two boundary."""
    rng = random.Random(0)
    footer = f"{random_text('upper', 3)}\n{random_text('lower', 3)}"
    texts = []
    for _ in range(200):
        words = random_words(rng.randrange(30), 150)[
            rng.randrange(20) : rng.randrange(115, 150)
        ]
        for i in rng.sample(range(len(words)), rng.randrange(6)):
            words[i] = str(rng.random())
        texts.append(f"{' '.join(words)}\n{footer}")
    sets = [shingles(text, 5) for text in texts]
    duplicate_ids = {
        b
        for a, b in combinations(range(200), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    redundant_ids = {
        i
        for i, current in enumerate(sets)
        if 5 * len(current & set().union(*sets[:i])) >= 4 * len(current)
    }
    retained_ids = {
        row.doc_id
        for row in deduplicate_chunks_and_documents(
            create_df(spark, enumerate(texts))
        ).collect()
    }
    assert (
        len(duplicate_ids) > 10
        and duplicate_ids <= set(range(200)) - retained_ids <= redundant_ids
    )
