"""Quality signals for rule-based corpus filters, computed as narrow rows without the text column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import materialize

MARKUP_CHAR_PATTERN = "[#$%&*|]"


def compute_filter_signals(
    documents: DataFrame,
    passthrough_cols: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``passthrough_cols`` and the ``signals`` of its full text. Null text is treated as empty.

    The signals are ``words`` and ``distinct_words`` (split on ASCII whitespace, case-sensitive), ``characters`` (code
    points), ``capitals`` (A to Z), ``has_markup``, and ``is_copy``: whether a smaller id has text with the same
    SHA-256. Rows with the same id and text are therefore not copies of each other, and a null id is never a copy or an
    original. Other columns are ignored, and empty input produces empty output.
    """
    passthrough = F.struct(
        documents[id_col], *(documents[name] for name in passthrough_cols)
    ).alias("kept")
    text = F.coalesce(documents[text_col], F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    doc_signals = materialize(
        documents.select(
            passthrough, documents[id_col].alias("id"), digest, _text_signals(text)
        ),
        "signals",
    )
    # Include the id in the join key so that heavily duplicated text does not skew the join.
    canonical_ids = doc_signals.groupBy("digest").agg(
        F.min("id").alias("id"), F.lit(True).alias("is_first")
    )
    signals = F.col("signals").withField(
        "is_copy", F.expr("id IS NOT NULL AND is_first IS NULL")
    )
    return doc_signals.join(canonical_ids, ["digest", "id"], "left").select(
        "kept.*", signals.alias("signals")
    )


def _text_signals(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(r"\S++"), 0)
    return F.struct(
        F.size(words).cast("long").alias("words"),
        F.size(F.array_distinct(words)).cast("long").alias("distinct_words"),
        F.length(text).cast("long").alias("characters"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("capitals"),
        text.rlike(MARKUP_CHAR_PATTERN).alias("has_markup"),
    ).alias("signals")
