"""Formats conversations as training windows that keep to a token budget.

Prefix sums of the turns' tokens lay each conversation out on a line, which is cut into strides. The turns that start
in a stride are the new turns of its window. No window depends on the one before it, so a conversation of any length
is formatted in parallel. Only the long ones pay for that with a second shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.llm.chat_template import ChatTemplate
from panelcast.llm.frames import materialize_lookup_table

SYSTEM, ASSISTANT = "system", "assistant"
# Three markers and the role.
TURN_OVERHEAD_TOKENS = 4
# Stands in for a subword tokenizer: up to four letters, up to three digits, or any other visible character.
TOKEN_ESTIMATE_PATTERN = r"\p{L}{1,4}|\p{N}{1,3}|\S"
LAST_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class WindowBudget:
    """A window has at most ``tokens``, of which at most ``history_tokens`` repeat the turns before it.

    A conversation of over ``block_turns`` turns is summed in blocks of that many turn numbers, with the same result.
    """

    tokens: int = 2048
    history_tokens: int = 512
    block_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.history_tokens < 0 or self.block_turns < 1:
            raise ValueError(
                "Need tokens >= 1, history_tokens >= 0 and block_turns >= 1"
            )


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    tokens_col: str | None = None,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window holds the conversation's opening system turn, if it has one; then as many of the preceding turns as the
    history allowance admits; then its new turns. Every turn is new in exactly one window, and only there is an
    assistant's text under the loss mask. A conversation within the budget is a single window. ``tokens_col`` may give
    each text's exact token count; where it is absent or null, the count is estimated.

    Returns ``conv_id``, ``first_turn`` (how many turns come before the new ones), ``repeated_turns``, ``n_tokens``,
    ``is_last`` (of its conversation), ``over_budget``, ``text``, and ``loss_spans`` of ``start`` (from 0) and
    ``length`` in code points.

    Nothing is truncated: a turn too long to fit beside the system turn gets a window of its own, marked
    ``over_budget``. A null text or role is empty, a null ``conv_id`` is a conversation, and null turn numbers come
    last. Rows with equal turn numbers, repeated rows too, are all kept: system first, then by role and text. Other
    columns are ignored, and no rows give no rows.
    """
    counted = _counted(turns, tokens_col)
    sizes = counted.groupBy("conversation").count()
    long = materialize_lookup_table(
        sizes.where(F.col("count") > budget.block_turns).select("conversation"),
        "long-conversations",
    )
    whole = _add_token_offsets(counted.join(long, "conversation", "left_anti"))
    in_blocks = _add_token_offsets_by_block(
        counted.join(long, "conversation", "left_semi"), budget.block_turns
    )
    # Strides are cut before the union, which would hide that a whole conversation already lies in one task.
    strides = _group_into_strides(whole, budget).unionByName(
        _group_into_strides(in_blocks, budget)
    )
    windows = strides.select("*", F.inline(_new_turn_spans())).select(
        F.col("conversation.conv_id"),
        "new_start",
        _select_window_turns().alias("shown"),
        F.expr("new_end + coalesce(system.tokens, 0) = total").alias("is_last"),
    )

    def written(turn: Column) -> Column:
        is_new = turn["start"] >= F.col("new_start")
        return F.struct(
            template.header(turn["role"]).alias("header"),
            template.escape(turn["text"]).alias("body"),
            (is_new & (turn["role"] == ASSISTANT)).alias("is_target"),
        )

    windows = windows.select(
        "conv_id",
        F.expr("filter(shown, t -> t.start >= new_start)[0].position").alias(
            "first_turn"
        ),
        F.expr("size(filter(shown, t -> t.start < new_start))").alias("repeated_turns"),
        F.expr("aggregate(shown, 0L, (total, t) -> total + t.tokens)").alias(
            "n_tokens"
        ),
        "is_last",
        F.transform("shown", written).alias("written"),
    )
    texts = F.transform(
        "written",
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.turn_end)),
    )
    return windows.withColumns(
        {
            "over_budget": F.col("n_tokens") > budget.tokens,
            "text": F.array_join(texts, ""),
            "loss_spans": _loss_spans(F.col("written"), len(template.turn_end)),
        }
    ).drop("written")


def parse_chat_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add what a window's text and mask say, unescaped: its ``new_turns``, and the ``targets`` under the mask."""
    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, place: place >= F.col("repeated_turns")
    )
    targets = F.transform(
        "loss_spans",
        lambda s: template.unescape(F.substring("text", s["start"] + 1, s["length"])),
    )
    return windows.withColumns({"new_turns": new_turns, "targets": targets})


def _counted(turns: DataFrame, tokens_col: str | None) -> DataFrame:
    text = F.coalesce(turns["text"], F.lit(""))
    estimate = F.regexp_count(text, F.lit(TOKEN_ESTIMATE_PATTERN))
    tokens = (
        F.greatest(F.coalesce(turns[tokens_col], estimate), F.lit(0))
        if tokens_col
        else estimate
    )
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(turns["turn"].cast("long"), F.lit(LAST_TURN)).alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"),
        text.alias("text"),
        (tokens.cast("long") + TURN_OVERHEAD_TOKENS).alias("tokens"),
    )


def _cumulative_turn_window(*keys: str) -> WindowSpec:
    order = "turn", F.col("role") != SYSTEM, "role", "text", "tokens"
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _system_turn_or_null() -> Column:
    return F.when(F.col("role") == SYSTEM, F.struct("turn", "text", "tokens"))


def _add_token_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``end`` in tokens, and its conversation's ``total`` and opening ``system``."""
    so_far = _cumulative_turn_window("conversation")
    return turns.withColumns(
        {
            "position": F.count("*").over(so_far) - 1,
            "end": F.sum("tokens").over(so_far),
            "total": F.sum("tokens").over(
                so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "system": F.first(_system_turn_or_null()).over(so_far),
        }
    )


def _add_token_offsets_by_block(turns: DataFrame, block_turns: int) -> DataFrame:
    """The same columns from sums inside blocks and offsets between them, so that no task holds a conversation."""
    turns = turns.withColumn("block", F.expr(f"turn DIV {block_turns}"))
    blocks = turns.groupBy("conversation", "block").agg(
        F.count("*").alias("turns"),
        F.sum("tokens").alias("tokens"),
        F.min("turn").alias("opening"),
        F.min(_system_turn_or_null()).alias("system"),
    )
    whole = Window.partitionBy("conversation")
    so_far = whole.orderBy("block")
    offsets = blocks.select(
        "conversation",
        "block",
        (F.sum("turns").over(so_far) - F.col("turns")).alias("turns_before"),
        (F.sum("tokens").over(so_far) - F.col("tokens")).alias("tokens_before"),
        F.sum("tokens").over(whole).alias("total"),
        F.first(F.expr("IF(system.turn = opening, system, NULL)"))
        .over(so_far)
        .alias("system"),
    )
    inside = _cumulative_turn_window("conversation", "block")
    summed = turns.withColumns(
        {"count": F.count("*").over(inside), "end": F.sum("tokens").over(inside)}
    )
    return summed.join(offsets, ["conversation", "block"]).withColumns(
        {
            "position": F.expr("turns_before + count - 1"),
            "end": F.expr("tokens_before + end"),
        }
    )


def _group_into_strides(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """A row per stride, with its own ``turns`` and those close enough before it to be history.

    ``room`` is what the system turn leaves of the budget. History takes at most half of it, and a stride the rest.
    A turn's ``start`` counts from the end of the opening system turn, which is the only one to start below 0.
    """
    turns = turns.withColumn(
        "start", F.expr("end - tokens - coalesce(system.tokens, 0)")
    )
    left = budget.tokens - F.coalesce("system.tokens", F.lit(0))
    turns = turns.withColumn("room", F.when(left > 0, left).otherwise(budget.tokens))
    turns = turns.withColumn(
        "history", F.expr(f"least({budget.history_tokens}, room DIV 2)")
    )

    def stride_at(place: str) -> str:
        return f"IF(total <= {budget.tokens}, 0, greatest({place}, 0) DIV (room - history))"

    reached = F.expr(f"sequence({stride_at('start')}, {stride_at('start + history')})")
    dealt = turns.withColumn("stride", F.explode(reached)).withColumn(
        "own", F.expr(f"stride = {stride_at('start')}")
    )
    strides = dealt.groupBy("conversation", "stride", "total", "room", "history").agg(
        F.first("system").alias("system"),
        F.sort_array(
            F.collect_list(F.struct("start", "position", "tokens", "role", "text"))
        ).alias("turns"),
        F.expr("min(start) FILTER (WHERE own)").alias("first_start"),
        F.max("start").alias("last_start"),
        F.max(F.col("start") + F.col("tokens")).alias("last_end"),
    )
    return strides.where("first_start IS NOT NULL")


def _new_turn_spans() -> Column:
    """A stride's new turns as one span, or as two if its last turn reaches so far that it would break the budget."""

    def span(start: str, end: str) -> str:
        return f"named_struct('new_start', {start}, 'new_end', {end})"

    history_start = "filter(turns.start, start -> start >= first_start - history)[0]"
    return F.expr(
        f"""IF(last_end - greatest({history_start}, 0) > room AND last_start > greatest(first_start, 0),
            array({span("first_start", "last_start")}, {span("last_start", "last_end")}),
            array({span("first_start", "last_end")}))"""
    )


def _select_window_turns() -> Column:
    """The system turn, the history that fits, and the new turns."""
    system = f"""named_struct(
        'start', -system.tokens, 'position', 0L, 'tokens', system.tokens, 'role', '{SYSTEM}', 'text', system.text)"""
    earliest = (
        "greatest(0, least(new_start, greatest(new_start - history, new_end - room)))"
    )
    others = f"filter(turns, t -> t.start >= {earliest} AND t.start < new_end)"
    return F.expr(f"IF(system IS NULL, {others}, concat(array({system}), {others}))")


def _loss_spans(written: Column, end_length: int) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state["written"] + F.length(turn["header"])
        length = F.length(turn["body"])
        with_turn = F.array_append(
            state["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["is_target"], with_turn).otherwise(state["spans"])
        return F.struct(
            (start + length + end_length).alias("written"), spans.alias("spans")
        )

    nothing = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        written, F.struct(F.lit(0).alias("written"), nothing.alias("spans")), advance
    )["spans"]
