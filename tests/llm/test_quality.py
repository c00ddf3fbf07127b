"""Test quality classifier components against their formulas and the full model on held-out synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_normal_equations,
)
from panelcast.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_df,
    random_words,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def example(doc_id):
    """Return prose for odd IDs and uppercase, symbol-heavy or repetitive text for even IDs."""
    words = random_words(doc_id, 20 + doc_id % 90)
    low_quality_texts = [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:3] * 20),
    ]
    return " ".join(words) if doc_id % 2 else low_quality_texts[doc_id % 3]


def test_text_statistics_match_hand_computed_values():
    stats, *empty_stats = compute_text_statistics(
        pa.array(["ab ab ab ab É1#\nLonger", None, ""])
    )
    stats_by_name = dict(zip(STATISTICS, stats, strict=True))
    expected = {
        "lower_case_share": 13 / 23,
        "non_ascii_share": 2 / 23,
        "symbol_share": 1 / 23,
        "log_words": np.log(7),
    }
    expected |= {
        "distinct_word_share": 0.5,
        "top_word_share": 0.5,
        "repeated_trigram_share": 0.25,
    }
    assert {name: stats_by_name[name] for name in expected} == pytest.approx(expected)
    assert not np.any(empty_stats)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    feature_matrix = FourierFeatures.draw(scales, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert feature_matrix @ feature_matrix.T == pytest.approx(kernel, abs=0.03)


def test_distributed_normal_equations_match_numpy(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(170, len(STATISTICS)))
    labels = rng.integers(0, 2, 170).astype(float)
    features = FourierFeatures.draw(np.ones(len(STATISTICS)), 12, seed=0)
    train_df = create_df(
        spark, zip(points.tolist(), labels), "statistics array<double>, label double"
    ).repartition(3)
    gram, moments = compute_normal_equations(train_df, features)
    design = features(points)
    assert gram == pytest.approx(design.T @ design) and moments == pytest.approx(
        design.T @ labels
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=14))
def test_isotonic_calibration_matches_min_max_formula(labels):
    knots, levels = fit_isotonic_curve(
        [(float(i), label, 1) for i, label in enumerate(labels)]
    )
    size = len(labels)
    expected = [
        max(
            min(np.mean(labels[a : b + 1]) for b in range(k, size))
            for a in range(k + 1)
        )
        for k in range(size)
    ]
    assert levels == pytest.approx([expected[int(knot)] for knot in knots]) and len(
        set(levels)
    ) == len(set(expected))


def test_scores_held_out_texts_and_edge_cases(spark):
    rows = [(doc_id, example(doc_id)) for doc_id in range(400)]
    noisy_tail_text = f"{random_text(0, 100)} {'$$$ '.join(random_words(1, 3000))}"
    edge_cases = [(400, None), (401, ""), (402, " \n"), (None, example(1)), rows[1]]
    edge_cases += [(403, noisy_tail_text), (404, random_text(9, 10**5))]
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)]
    labels += [(403, 0), (400, 1), (None, 0), (5, None), (7, 9), (1, 1)]
    documents_df = with_clashing_columns(
        create_df(spark, rows + edge_cases), "score", "quality", "label"
    )
    actual = (
        fit_quality_model(documents_df, create_df(spark, labels, LABEL_SCHEMA))
        .score(documents_df)
        .collect()
    )
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] >= 0.5 for doc_id in range(300, 400)] == [False, True] * 50
    assert scores[400] == scores[401] == scores[402] == 0
    assert scores[None] == pytest.approx(scores[1]) and scores[403] < 0.5
    assert_extra_columns_preserved(actual[0])


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1)], 1), ([(0, 0), (1, 0)], 0), ([(1, 0), (1, 1)], 0.5)],
)
def test_insufficient_training_data_gives_constant_score(spark, labels, score):
    documents_df = create_df(spark, [(doc_id, example(doc_id)) for doc_id in range(3)])
    model = fit_quality_model(
        documents_df, create_df(spark, labels, LABEL_SCHEMA), feature_count=8
    )
    assert [row.score for row in model.score(documents_df).collect()] == [score] * 3
    assert model.score(create_df(spark, [])).collect() == []
