"""Tests for forward-backward against brute force, and for the CRF on synthetic languages with different alphabets."""

from itertools import pairwise, product

import numpy as np
import pytest

from panelcast.llm import language_id
from panelcast.llm.chain_crf import forward_backward
from panelcast.llm.language_id import LanguageTrainingConfig, fit_language_model
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    random_words,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeouprst", "cc": "абвгдежз"}


def random_text_in_language(lang, seed, num_words):
    return " ".join(random_words(seed, num_words, ALPHABETS[lang]))


def labelled(seeds):
    return [
        (seed * 3 + i, random_text_in_language(lang, seed, 30), lang)
        for seed in seeds
        for i, lang in enumerate(ALPHABETS)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, "aa"),
        (901, "12 34", "digits"),
        (902, "unlabelled", None),
        (None, random_text_in_language("aa", 0, 5), "aa"),
    ]
    return fit_language_model(
        with_clashing_columns(
            create_df(spark, labelled(range(40)) + edge_case_rows, SCHEMA)
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    codes = rng.integers(0, 6, lengths.sum())
    marginals = np.zeros((len(codes), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(codes)), lengths.cumsum()[:-1]):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[codes[positions], path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    actual = forward_backward(scores, codes, lengths, transitions)
    assert actual.marginals == pytest.approx(
        marginals
    ) and actual.transition_counts == pytest.approx(transition_counts)


def test_predicts_language_of_held_out_documents(spark, model):
    assert model.languages == tuple(ALPHABETS)
    predictions = model.predict(
        create_df(spark, labelled(range(100, 130)), SCHEMA)
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_detects_code_switching_and_labels_ambiguous_words_from_context(spark, model):
    text = f"{random_text_in_language('aa', 70, 5)} ae {random_text_in_language('aa', 71, 5)} 42 {random_text_in_language('cc', 72, 20)}\n{random_text_in_language('bb', 73, 4)} ae pours"
    (row,) = model.predict(create_df(spark, [(0, text)])).collect()
    assert row.spans == [(0, 10, "aa"), (12, 31, "cc"), (32, 37, "bb")]
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(20 / 37, abs=0.01))


def test_predict_handles_edge_case_rows(spark, model):
    long_text = f"{random_text_in_language('aa', 1, 2000)} {random_text_in_language('bb', 2, 30_000)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + ½ ́"),
        (None, "KLINT!"),
        (4, long_text),
        (5, "p" * 50_000),
        (5, "p" * 50_000),
    ]
    predictions = model.predict(
        with_clashing_columns(create_df(spark, rows), "score")
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "aa",
        "bb",
        "bb",
        "bb",
    ]
    assert [(row.score, row.spans) for row in predictions[:3]] == [
        (0, [])
    ] * 3 and predictions[5] == predictions[6]
    assert_extra_columns_preserved(predictions[0], "spans")
    assert model.predict(create_df(spark, [(0, "漢字")])).first().lang_pred in ALPHABETS
    assert model.predict(create_df(spark, rows[:1])).first().lang_pred == "und"
    assert model.predict(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], ("und", 0)), ([(0, "word", "only")], ("only", 1))]
)
def test_empty_or_single_language_training_set(spark, rows, wanted):
    prediction = (
        fit_language_model(create_df(spark, rows, SCHEMA))
        .predict(create_df(spark, [(0, "some words")]))
        .first()
    )
    assert (prediction.lang_pred, prediction.score) == wanted


def test_training_sample_is_bounded_and_keeps_rare_language(spark):
    rows = [
        (doc_id, "aa", random_text_in_language("aa", doc_id, 50))
        for doc_id in range(300)
    ] + [(300, "bb", random_text_in_language("bb", 0, 50))]
    df = create_df(spark, rows, "id long, lang string, text string")
    sample = (
        language_id._sample_per_language(
            df, LanguageTrainingConfig(documents_per_language=10)
        )
        .drop("draw")
        .collect()
    )
    assert sorted(row.lang for row in sample) == ["aa"] * 10 + ["bb"] and set(
        sample
    ) <= set(rows)


def test_learns_trailing_words_of_long_texts_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 100_000)
    endings = {"aa": "αβγ δεζ", "bb": "אבג דהו"}
    texts = (
        (
            lang,
            f"{random_text_in_language(lang, seed, 5000)} {f'{endings[lang]} ' * 10}",
        )
        for lang in endings
        for seed in range(4)
    )
    model = fit_language_model(
        create_df(
            spark,
            [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(texts)],
            SCHEMA,
        )
    )
    predictions = model.predict(
        create_df(spark, endings.items(), "lang string, text string")
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in predictions)
