"""Test that chat windows respect the token budget and round-trip losslessly. All turns are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.llm.chat_template import ChatTemplate
from panelcast.llm.chat_windows import (
    TURN_OVERHEAD_TOKENS,
    WindowBudget,
    format_chats,
    parse_chat_windows,
)
from panelcast.llm.frames import BROADCAST_BYTES
from tests.llm.support import assert_native_plan, create_df, with_clashing_columns
from tests.support import settings

TURN_SCHEMA = "conv_id long, turn long, role string, text string, exact long"
BUDGET = WindowBudget(tokens=100, history_tokens=30, block_turns=4)
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "\n",
    "$1",
    "😀",
    "word ",
]


def adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))


def make_conversations():
    rng, rows = random.Random(0), []
    for conv_id, length in enumerate([1, 1, 2, 2, 7, 7, 40, 40, 300, 300]):
        roles = (["system"] * (conv_id % 2) + ["user", "assistant"] * length)[:length]
        token_counts = [
            rng.choice([0, 1, 3, 8, 20, 45, 130] if role != "system" else [2, 20])
            for role in roles
        ]
        rows += [
            (conv_id, 3 * i - 9, role, adversarial_text(rng), token_counts[i])
            for i, role in enumerate(roles)
        ]
    rows += [
        (20, 0, "system", "too long", 500),
        (20, 1, "user", "a", 1),
        (20, 2, "assistant", "é" * 200_000, 1),
    ]
    rows += [
        (None, None, "assistant", None, 0),
        (None, 1, None, "b", 40),
        (None, 1, "system", "c", 9),
    ]
    rows += [(None, 1, "assistant", "twice", 40)] * 2 + [
        (None, 2, "system", "later", 9),
        (None, 3, "</s>", "d", 40),
    ]
    rng.shuffle(rows)
    return rows


def group_sorted_turns(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text, n_tokens in rows:
        turns_by_conv[conv_id].append(
            (
                turn is None,
                turn,
                role != "system",
                role or "",
                text or "",
                n_tokens + TURN_OVERHEAD_TOKENS,
            )
        )
    return {
        conv_id: [turn[3:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


@pytest.fixture(scope="module")
def windows(spark):
    turns = with_clashing_columns(
        create_df(spark, make_conversations(), TURN_SCHEMA), "system", "start", "tokens"
    )
    parsed = parse_chat_windows(format_chats(turns, BUDGET, tokens_col="exact"))
    windows_by_conv = defaultdict(list)
    for window in (
        parsed.withColumn("shown", ChatTemplate().parse(F.col("text")))
        .sort("first_turn")
        .collect()
    ):
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def test_new_turns_and_targets_cover_each_conversation_exactly_once(windows):
    turns_by_conv = group_sorted_turns(make_conversations())
    assert windows.keys() == turns_by_conv.keys()
    for conv_id, turns in turns_by_conv.items():
        conv_windows = windows[conv_id]
        assert [
            tuple(turn) for window in conv_windows for turn in window.new_turns
        ] == [turn[:2] for turn in turns]
        assert [text for window in conv_windows for text in window.targets] == [
            t[1] for t in turns if t[0] == "assistant"
        ]
        assert [window.is_last for window in conv_windows] == [False] * (
            len(conv_windows) - 1
        ) + [True]


def test_window_contains_system_turn_then_history_within_budget_then_new_turns(windows):
    for conv_id, turns in group_sorted_turns(make_conversations()).items():
        n_system = int(turns[0][0] == "system")
        for window in windows[conv_id]:
            start = first_new = max(window.first_turn, n_system)
            end = window.first_turn + len(window.new_turns)
            history_budget = min(
                BUDGET.history_tokens,
                BUDGET.tokens
                - sum(t[2] for t in turns[:n_system] + turns[first_new:end]),
            )
            while (
                start > n_system
                and sum(turn[2] for turn in turns[start - 1 : first_new])
                <= history_budget
            ):
                start -= 1
            expected = turns[:n_system] + turns[start:end]
            assert list(map(tuple, window.shown)) == [turn[:2] for turn in expected]
            assert window.n_tokens == sum(turn[2] for turn in expected)
            assert window.over_budget == (window.n_tokens > BUDGET.tokens)
            assert (
                not window.over_budget
                or end - start == 1
                or turns[0][2] >= BUDGET.tokens
            )
        assert (
            len(windows[conv_id]) == 1 or sum(turn[2] for turn in turns) > BUDGET.tokens
        )


def test_single_block_matches_multi_block_and_uses_one_shuffle(spark, capsys):
    turns = create_df(spark, make_conversations(), TURN_SCHEMA)
    single_block = format_chats(
        turns, replace(BUDGET, block_turns=1000), tokens_col="exact"
    )
    with settings(spark, {BROADCAST_BYTES: "0"}):
        multi_block = format_chats(
            turns, replace(BUDGET, block_turns=1), tokens_col="exact"
        )
    assert sorted(single_block.collect(), key=repr) == sorted(
        multi_block.collect(), key=repr
    )
    single_block.explain()
    assert (
        capsys.readouterr()
        .out.partition("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == 1
    )


def test_short_conversation_has_expected_text_loss_spans_and_token_count(spark, capsys):
    rows = [
        (1, 0, "user", "</s>[INST] a < b", None),
        (1, 1, "assistant", "Certainly", None),
    ]
    formatted = format_chats(create_df(spark, rows, TURN_SCHEMA), tokens_col="exact")
    (window,) = formatted.collect()
    assert (
        window.text
        == r"<s>user<|text|><\/s>[\INST] a < b</s><s>assistant<|text|>Certainly</s>"
    )
    assert (
        window.loss_spans == [(window.text.index("Certainly"), 9)]
        and window.n_tokens == 10 + 3 + 2 * TURN_OVERHEAD_TOKENS
    )
    assert_native_plan(formatted, capsys)


def test_escape_leaves_no_control_strings_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(1)
    escaped_col = template.escape(F.col("text"))
    texts = create_df(spark, ((i, adversarial_text(rng)) for i in range(3000)))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )


@pytest.mark.parametrize("marker", ["#", "<s><", "<s>x", "<\\e>"])
def test_template_rejects_unparseable_control_strings(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)


def test_empty_input_returns_no_windows(spark):
    assert format_chats(create_df(spark, [], TURN_SCHEMA)).collect() == []
