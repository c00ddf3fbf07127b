"""Tests for the filter audit against a reference that applies the filters sequentially."""

import random
from collections import Counter
from itertools import permutations
from math import factorial

import duckdb
import pytest
from pyspark.sql import functions as F

from panelcast.llm.filter_audit import audit_filters, shapley_weights
from panelcast.llm.filter_signals import compute_filter_signals
from panelcast.llm.queries import cleaning_filter_audit
from panelcast.llm.queries_sql import CLEANING_FILTER_AUDIT
from tests.llm.support import create_df, sorted_rows, random_text, with_clashing_columns
from tests.support import assert_same_rows

FILTER_NAMES = ("w", "x", "y", "z")
SCHEMA = "site string, good boolean, " + ", ".join(
    f"{name} boolean" for name in FILTER_NAMES
)


def reference_sequential_audit(group, rows):
    steps, total_removed = [], Counter()
    outcomes = [
        ({name for name, failed in zip(FILTER_NAMES, row[2:]) if failed}, bool(row[1]))
        for row in rows
    ]
    for order in permutations(FILTER_NAMES):
        remaining = outcomes
        for step, name in enumerate(order, 1):
            removed, remaining = [row for row in remaining if name in row[0]], [
                row for row in remaining if name not in row[0]
            ]
            num_failed = sum(name in failures for failures, _ in outcomes)
            num_exclusive = sum(failures == {name} for failures, _ in outcomes)
            counts = (
                len(remaining),
                len(removed),
                num_failed - len(removed),
                num_exclusive,
                sum(good for _, good in removed),
            )
            steps.append((name, (group, " > ".join(order), step, *counts)))
            total_removed[name] += len(removed)
    return [(*row, total_removed[name], name) for name, row in steps]


def run_audit(spark, rows, **options):
    df = with_clashing_columns(
        create_df(spark, rows, SCHEMA), "part", "pattern", "counts", "removed", "step"
    )
    failures = {name: F.col(name) for name in FILTER_NAMES}
    return audit_filters(
        df, failures, F.col("site"), {"good_lost": F.col("good")}, **options
    ).collect()


@pytest.mark.parametrize("filters", range(1, 8))
def test_least_squares_weights_match_shapley_formula(filters):
    for filter_index, weights in enumerate(shapley_weights(filters)):
        for coalition in range(1, 2**filters):
            num_others = (coalition & ~(1 << filter_index)).bit_count()
            num_orders = factorial(num_others) * factorial(filters - 1 - num_others)
            assert weights[coalition] == (
                num_orders if coalition >> filter_index & 1 else -num_orders
            )


def test_all_filter_orders_match_reference_with_nulls_and_duplicates(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "", None]), *rng.choices([True, False, None], [3, 6, 1], k=5))
        for _ in range(400)
    ]
    rows.append(("spotless", True, False, False, False, False))
    groups = {row[0] for row in rows}
    expected = [
        step
        for group in groups
        for step in reference_sequential_audit(
            group, [row for row in rows if row[0] == group]
        )
    ]
    assert sorted_rows(run_audit(spark, rows)) == sorted_rows(expected)
    single_order_rows = run_audit(spark, rows, orders=["zyxw"])
    assert sorted_rows(single_order_rows) == sorted_rows(
        row for row in expected if row[1] == "z > y > x > w"
    )


def test_empty_input_and_invalid_arguments(spark):
    assert (
        run_audit(spark, []) == []
        and compute_filter_signals(create_df(spark, [])).collect() == []
    )
    with pytest.raises(ValueError, match="each filter once"):
        run_audit(spark, [], orders=["wxy"])
    with pytest.raises(ValueError, match="name the ones needed"):
        audit_filters(spark.range(1), {name: F.lit(True) for name in "abcdefgh"})
    with pytest.raises(ValueError, match="cannot be called kept"):
        audit_filters(spark.range(1), {"a": F.lit(True)}, tallies={"kept": F.lit(True)})


def test_flags_duplicate_only_if_smaller_id_has_same_text(spark):
    cases = [
        (None, "a", False),
        (2, "a", False),
        (2, "a", False),
        (3, "a", True),
        (3, "A", False),
    ]
    cases += [(4, None, False), (5, "", True)]
    df = with_clashing_columns(
        create_df(spark, [case[:2] for case in cases]), "signals", "digest", "kept"
    )
    actual_df = compute_filter_signals(df, ["text"]).select(
        "doc_id", "text", "signals.is_copy"
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(cases)


def test_audit_matches_sql_at_filter_thresholds(spark, tmp_path):
    texts = [
        random_text(0, 199),
        random_text(0, 200),
        "a a b b",
        "a a a b b",
        "a\u00a0a\x0ba",
        None,
        "",
        "x|y",
        random_text(1, 50_000),
    ]
    texts += [
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        "É" * 50,
        *[random_text(0, 200)] * 30,
    ]
    documents = [
        (doc_id, text, [None, "", "en"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, [1, 0, None][doc_id % 3], doc_id % 2) for doc_id in range(3, 60)]
    tables = {
        "documents": create_df(
            spark, documents, "doc_id long, text string, lang string"
        ),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
    }
    duck = duckdb.connect()
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
        duck.register(name, df.toArrow())
    expected = duck.sql(CLEANING_FILTER_AUDIT).to_arrow_table()
    assert_same_rows(cleaning_filter_audit(spark, str(tmp_path)).toArrow(), expected)
    assert len(expected) == 2 * 120 * 5
