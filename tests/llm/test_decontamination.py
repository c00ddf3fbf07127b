"""Test that benchmark items and their variants are detected without false positives. All questions are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from panelcast.llm import decontamination
from panelcast.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from panelcast.llm.frames import BROADCAST_BYTES
from panelcast.llm.slot_templates import with_template
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_native_plan,
    create_df,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import settings

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{} runs {} {} every morning while {} walks {} {}. How much farther does {} get than {} after {} days like that?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Ann", 2, "miles", "Tom", "Ann", 30
)
VARIANTS = [
    QUESTION_TEMPLATE.format(a, 8, "km", b, 1, "km", a, b, 9)
    for a, b in (["Al", "Bo"], ["Cy", "Di"])
]
ESSAY = random_words(0, 60)
TABLE = "row " + " ".join(map(str, range(20)))
BENCHMARK = [
    (1, QUESTION),
    (9, QUESTION),
    (2, " ".join(ESSAY)),
    (3, "Which gas makes bread dough rise?"),
    (4, TABLE),
]
BENCHMARK += [
    (5, "the end"),
    (6, None),
    (7, ""),
    (None, "Straße und Fluß, Größe und Maß gehen hier ganz auf"),
]

# Maps each document ID to (text, expected item_id, expected reparameterised), or to (text,) if it is uncontaminated.
CASES = {
    "literal": (f"{random_text(1, 40)} {QUESTION} {random_text(2, 40)}", 1, False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "7.5", "km", "Raj", "three", "km", "Zoë", "Raj", "1,200"
        ),
        1,
        True,
    ),
    "two variants": (" ".join(VARIANTS), 1, True),
    "upper case": (QUESTION.upper(), 1, False),
    "lower case": (QUESTION.lower().replace(" ", " |\n"), 1, False),
    "title case": (QUESTION.title(), 1, False),
    "sharp s in capitals": (BENCHMARK[-1][1].upper(), None, False),
    "at the end of a long text": (f"{random_text(3, 50_000)} {QUESTION}", 1, False),
    "thirteen words of an item": (" ".join(ESSAY[20:33]), 2, False),
    "short item": ("Quiz: which gas makes bread dough rise, and why?", 3, False),
    "item of two words": ("and that was The End.", 5, False),
    "compound number": (
        QUESTION_TEMPLATE.format(
            "Tom", "twenty-five", "km", "Ann", "1/2", "km", "Tom", "Ann", "3 ½"
        ),
        1,
        True,
    ),
    "long number": (
        QUESTION_TEMPLATE.format(
            "Tom", "two hundred and six", "km", "Ann", "1 1/2", "km", "Tom", "Ann", 3
        ),
        1,
        True,
    ),
    "longer names": (
        QUESTION_TEMPLATE.format(
            "Mary Jo Lee", 5, "km", "Dr Bo", 2, "km", "Mary Jo Lee", "Dr Bo", 30
        ),
        1,
        True,
    ),
    "other values in title case": (VARIANTS[0].title(), 1, True),
    "literal table": (TABLE, 4, False),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Zoë", 7, "km", "Raj", 3, "feet", "Ida", "Max", 12),
    ),
    "merged values": (
        QUESTION_TEMPLATE.format("Zoë", 7, "km", "Zoë", 7, "km", "Zoë", "Zoë", 7),
    ),
    "twelve words of an item": (" ".join(ESSAY[20:32]),),
    "another table": ("row " + " ".join(map(str, range(50, 70))),),
    "clean": (random_text(4, 300),),
    "empty": ("",),
    "null": (None,),
}


def test_template_replaces_numbers_names_and_units_with_typed_slots(spark):
    (row,) = with_template(
        create_df(spark, [(0, "If Émile pays $1,250.50 for twelve KG, what's left?")])
    ).collect()
    assert (
        " ".join(row.template)
        == "if <name> pays <unit> <number> for <number> <unit> what s left"
    )
    assert " ".join(row.words) == "if émile pays $ 1,250.50 for twelve kg what s left"


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_detects_item_variants_without_false_positives(spark, capsys, broadcast_bytes):
    rows = [(name, case[0]) for name, case in CASES.items()]
    documents = create_df(
        spark, [*rows, rows[0], (None, QUESTION)], "doc_id string, text string"
    )
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        result_df = find_contamination(
            with_clashing_columns(documents, "item_id", "coverage"),
            create_df(spark, BENCHMARK, ITEM_SCHEMA),
        )
    results = result_df.collect()
    match_by_doc = {
        row.doc_id: (row.item_id, row.reparameterised) if row.contaminated else ()
        for row in results
    }
    assert match_by_doc == {name: case[1:] for name, case in CASES.items()} | {
        None: (1, False)
    }
    assert len(results) == len(rows) + 2 and all(
        row.n_items == row.contaminated for row in results
    )
    assert {row.coverage for row in results} == {0, 13 / 60, 1}
    assert_extra_columns_preserved(results[0])
    assert_native_plan(result_df, capsys)


def test_detects_reparameterised_questions_with_many_slots(spark):
    def number_list(start, count=20):
        return ", ".join(map(str, range(start, start + count)))

    race_template = (
        "{} ran {} {} in {} minutes and {} ran {} {} in {} minutes. Who was faster?"
    )
    relay_question = "Al ran 1 km in 7 minutes and Bo ran 2 km in 8 minutes and Cy ran 3 km in 9 minutes. Who won?"
    mean_question = f"What is the mean of {number_list(0)}?"
    items = [
        race_template.format("Tom", 5, "miles", 30, "Ann", 3, "miles", 20),
        mean_question,
        "Which gas makes bread dough rise?",
    ]
    cases = {
        race_template.format("Raj", 8, "km", 45, "Ida", 6, "km", 35): (0, 1, True),
        race_template.format("Raj", 8, "km", 8, "Raj", 8, "feet", 8): (None, 0, False),
        f"What is the mean of {number_list(50)}?": (1, 1, True),
        mean_question: (1, 1, False),
        f"{number_list(2, 13)}, {number_list(70)}": (1, 13 / 25, False),
        f"a table of {number_list(50)}": (None, 0, False),
        "Which Town Has More Old Bridges?": (None, 0, False),
    }
    results = find_contamination(
        create_df(spark, enumerate(cases)),
        create_df(spark, enumerate(items), ITEM_SCHEMA),
    ).collect()
    assert {
        row.text: (row.item_id, row.coverage, row.reparameterised) for row in results
    } == cases
    (exact_match,) = find_contamination(
        create_df(spark, [(0, relay_question)]),
        create_df(spark, [(0, relay_question)], ITEM_SCHEMA),
    ).collect()
    assert exact_match.contaminated and not exact_match.reparameterised


def test_short_items_require_exact_match_and_unspaced_scripts_match_by_character(spark):
    chinese_template = (
        "小明有{}个苹果，他给了小红{}个苹果，请问小明现在还剩下多少个苹果？"
    )
    items = ["Compute 17 + 25.", chinese_template.format(5, 2), "แมวกินปลา"]
    cases = {
        "now compute 17+25 please": (0, False),
        "Compute 18 + 25.": (None, False),
        f"题目如下{chinese_template.format(5, 2)}答案是三": (1, False),
        chinese_template.format(12, 7): (1, True),
        "小明今天没有去学校，他在家里看书。": (None, False),
        "วันนี้แมวกินปลาทู": (2, False),
    }
    results = find_contamination(
        create_df(spark, enumerate(cases)),
        create_df(spark, enumerate(items), ITEM_SCHEMA),
    ).collect()
    assert {row.text: (row.item_id, row.reparameterised) for row in results} == cases


def test_numeric_table_has_no_join_matches_with_number_list_questions(spark):
    rng = random.Random(0)

    def random_numbers(count):
        return " ".join(str(rng.randrange(1000)) for _ in range(count))

    items = create_df(
        spark,
        [(i, f"What is the median of {random_numbers(20)}?") for i in range(200)],
        ITEM_SCHEMA,
    )
    documents = create_df(
        spark, [(0, f"readings {random_numbers(8000)} end")], "key long, text string"
    )
    assert decontamination._matches(documents, items, ContaminationRule()).count() == 0


def test_long_list_has_full_coverage_when_all_names_change(spark):
    def make_question(seed, start):
        entries = (
            f"{name.title()} {start + i}"
            for i, name in enumerate(random_words(seed, 15))
        )
        return f"The scores are {', '.join(entries)}. Who has the most?"

    (result,) = find_contamination(
        create_df(spark, [(0, make_question(1, 50))]),
        create_df(spark, [(0, make_question(2, 0))], ITEM_SCHEMA),
    ).collect()
    assert (result.coverage, result.reparameterised) == (1, True)


def test_prefilter_skips_clean_texts_without_losing_matches(spark, monkeypatch):
    texts = create_df(
        spark,
        [(name, case[0]) for name, case in CASES.items()],
        "key string, text string",
    )
    original_prefilter = decontamination._suspects
    candidate_keys = set()

    def prefilter_spy(*args):
        candidates = original_prefilter(*args)
        candidate_keys.update(row.key for row in candidates.select("key").collect())
        return candidates

    def collect_matches(prefilter):
        monkeypatch.setattr(decontamination, "_suspects", prefilter)
        matches = decontamination._matches(
            texts, create_df(spark, BENCHMARK, ITEM_SCHEMA), ContaminationRule()
        )
        return sorted(matches.select("key", "place", "window", "item_place").collect())

    assert collect_matches(prefilter_spy) == collect_matches(lambda df, *_: df)
    assert "longer names" in candidate_keys and not candidate_keys & {
        "clean",
        "empty",
        "null",
    }


def kind_of(word):
    return (
        "number"
        if word.isdigit()
        else "unit" if word in ("km", "miles") else "name" if word.istitle() else None
    )


def window_matches(item, text, item_pos, text_pos, width, mask_names):
    def to_template(words, use_name_slots):
        return [
            (
                kind
                if (kind := kind_of(word)) and (use_name_slots or kind != "name")
                else word.lower()
            )
            for word in words
        ]

    def find_anchors(words, start):
        literal_positions = [
            k
            for k, word in enumerate(words)
            if to_template([word], mask_names) == [word.lower()]
        ]
        nearest = [k for k in literal_positions if k < start][-1:] + [
            k for k in literal_positions if k > start
        ][:1]
        return {(k - start, words[k].lower()) for k in nearest}

    item_ngram = item[item_pos : item_pos + width]
    text_ngram = text[text_pos : text_pos + width]
    if " ".join(item_ngram).lower() == " ".join(text_ngram).lower() and (
        not mask_names or to_template(item_ngram, True) == to_template(text_ngram, True)
    ):
        return True
    if width < 5:
        return False
    if to_template(item_ngram, mask_names) == to_template(text_ngram, mask_names):
        return bool(
            set(to_template(item_ngram, mask_names)) - {"number", "unit", "name"}
            or find_anchors(item, item_pos) & find_anchors(text, text_pos)
        )
    token_matches = (
        kind_of(a) == kind_of(b) if kind_of(a) else a == b.lower()
        for a, b in zip(item_ngram, text_ngram)
    )
    return not mask_names and not all(map(kind_of, item_ngram)) and all(token_matches)


def reference_coverage(item, text, mask_names):
    def collapse_names(words):
        return [
            word
            for word, next_word in zip(words, [*words[1:], ""])
            if not (word.istitle() and next_word.istitle())
        ]

    item, text = (
        (collapse_names(item), collapse_names(text)) if mask_names else (item, text)
    )
    width = min(len(item), 8)
    alignments = defaultdict(set)
    verbatim = set()
    for item_pos, text_pos in product(
        range(len(item) - width + 1), range(len(text) - width + 1)
    ):
        if window_matches(item, text, item_pos, text_pos, width, mask_names):
            alignments[text_pos - item_pos].update(range(item_pos, item_pos + width))
            if all(
                item[item_pos + k].lower() == text[text_pos + k].lower()
                for k in range(width)
            ):
                verbatim.update(range(item_pos, item_pos + width))
    covered = set(verbatim)
    for offset, positions in alignments.items():
        slot_pairs = {
            (item[i].lower(), text[i + offset].lower())
            for i in positions
            if kind_of(item[i])
        }
        if min(
            len({pair[side] for pair in slot_pairs}) for side in (0, 1)
        ) >= 0.8 * len(slot_pairs):
            covered |= positions
    n_covered = len(
        covered if sum(not kind_of(item[i]) for i in covered) >= 2 else verbatim
    )
    return (
        n_covered / len(item) if n_covered >= 13 or n_covered / len(item) >= 0.8 else 0
    )


def test_coverage_matches_brute_force_on_random_variants(spark):
    rng = random.Random(0)
    vocab = {
        "number": list(map(str, range(40))),
        "unit": ["km", "miles"],
        None: random_words(0, 12),
    }
    vocab["name"] = [word.title() for word in random_words(1, 30)]

    def sample_words(count, literal_weight):
        return [
            rng.choice(vocab[kind])
            for kind in rng.choices(list(vocab), [4, 1, 2, literal_weight], k=count)
        ]

    def make_variant(item):
        substitutions = {
            word: rng.choice(vocab[kind_of(word)])
            for word in item
            if kind_of(word) and rng.random() < 0.5
        }
        variant = [
            substitutions.get(word, word) for word in item[rng.choice([0, 0, 3]) :]
        ]
        for _ in range(rng.choice([0, 0, 1, 2])):
            variant.insert(rng.randrange(len(variant) + 1), rng.choice(vocab["name"]))
        text = (
            sample_words(rng.randrange(4), 5)
            + variant
            + sample_words(rng.randrange(4), 5)
        )
        return (
            [word if kind_of(word) else word.title() for word in text]
            if rng.random() < 0.2
            else text
        )

    items = [
        sample_words(rng.randint(3, 26), rng.choice([1, 5, 15])) for _ in range(12)
    ]
    texts = [make_variant(rng.choice(items)) for _ in range(150)]
    expected = [
        max(
            reference_coverage(item, text, mask_names)
            for item in items
            for mask_names in (0, 1)
        )
        for text in texts
    ]
    documents = enumerate(map(" ".join, texts))
    benchmark = enumerate(map(" ".join, items))
    results = sorted(
        find_contamination(
            create_df(spark, documents), create_df(spark, benchmark, ITEM_SCHEMA)
        ).collect()
    )
    assert [row.coverage for row in results] == expected and 30 < sum(
        row.contaminated for row in results
    ) < 120


def test_empty_tables(spark):
    assert drop_contaminated(
        create_df(spark, [(0, QUESTION)]), create_df(spark, [], ITEM_SCHEMA)
    ).collect() == [(0, QUESTION)]
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
