"""Digests of corpus operator output, for comparing two runs without storing their texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.chat_windows import WindowBudget, format_chats, parse_chat_windows
from panelcast.llm.periodic_runs import RunRule, collapse_runs

CHAT_BUDGET = WindowBudget(tokens=1024, history_tokens=256)


def compute_run_digests(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return the run count, the most repetitive run, and digests of all runs and the collapsed text per ``doc_id``.

    The most repetitive run has the highest length-to-period ratio, compared exactly; ties go to the first. It is null
    if the document has no runs.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    collapsed = collapse_runs(documents.select("doc_id", "text"), rule)
    runs_csv = F.expr(
        r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    )
    return collapsed.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period AS exponent_milli"),
        F.sha2(runs_csv, 256).alias("runs_sha256"),
        F.sha2(
            F.concat_ws(" ", F.regexp_extract_all("text", F.lit(r"\S++"), 0)), 256
        ).alias("collapsed_sha256"),
        "dropped_words",
    )


def compute_chat_digests(
    turns: DataFrame, budget: WindowBudget = CHAT_BUDGET
) -> DataFrame:
    """Return digests of each conversation's turns and loss text, both parsed from the formatted windows.

    Partial SHA-256 digests cannot be merged, so this final step collects each conversation into one row, which
    ``format_chats`` itself never does. Single-window conversations are hashed first to avoid shuffling their text.
    """
    windows = parse_chat_windows(format_chats(turns, budget))
    transcript = F.array_join(
        F.expr(r"transform(new_turns, t -> concat(t.role, '\n', t.text, '\n'))"), ""
    )
    windows = windows.withColumns(
        {"said": transcript, "learned": F.array_join("targets", "")}
    )

    def hash_if_only_window(field: str) -> Column:
        return (
            F.when(F.expr("first_turn = 0 AND is_last"), F.sha2(field, 256))
            .otherwise(F.col(field))
            .alias(field)
        )

    conversations = windows.groupBy("conv_id").agg(
        F.sum(F.size("new_turns")).alias("n_turns"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    "first_turn",
                    hash_if_only_window("said"),
                    hash_if_only_window("learned"),
                )
            )
        ).alias("parts"),
        F.sum(F.length("learned")).alias("loss_chars"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )

    def compute_digest(field: str) -> Column:
        parts = F.col("parts")[field]
        return F.when(F.size(parts) == 1, parts[0]).otherwise(
            F.sha2(F.array_join(parts, ""), 256)
        )

    return conversations.select(
        "conv_id",
        "n_turns",
        compute_digest("said").alias("turns_sha256"),
        "loss_chars",
        compute_digest("learned").alias("loss_sha256"),
        "formatted_chars",
        F.size("parts").cast("long").alias("n_windows"),
    )
