"""DataFrame helpers for the corpus operators: compute results on narrow rows, then join them back to the documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.runtime import materialize

BROADCAST_BYTES = "spark.panelcast.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 48


def document_key(documents: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id. It sorts by id, nulls first."""
    return F.struct(
        documents[id_col].alias("id"),
        F.xxhash64(documents[text_col]).alias("fingerprint"),
    )


def select_keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``key`` and ``text``, so the caller's other columns cannot collide with intermediate columns."""
    return documents.select(
        document_key(documents, id_col, text_col).alias("key"),
        documents[text_col].alias("text"),
    )


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and add a hint for use as the right side of a join with a much larger table.

    The table is broadcast if its measured size is within ``spark.panelcast.llm.broadcastBytes``. Otherwise a shuffle
    hash join is used, which avoids sorting the texts and lets adaptive query execution split skewed keys.
    """
    materialized = materialize(rows, label)
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = (
        materialized.agg(
            F.sum(F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return materialized.hint(
        "broadcast" if size_bytes <= broadcast_threshold else "shuffle_hash"
    )


def join_findings(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    findings: DataFrame,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Left join ``findings`` (one row per ``key``) to the documents, replacing existing columns with the same names.

    Unmatched documents get the ``defaults``, or null.
    """
    finding_names = [name for name in findings.columns if name != "key"]
    documents = documents.drop(*finding_names)
    # Compute the key before the join so the text column is not shuffled if the caller drops it.
    keyed = documents.select(
        document_key(documents, id_col, text_col).alias("key"),
        F.struct("*").alias("row"),
    )
    finding_cols = (
        F.coalesce(name, defaults.get(name, F.lit(None))).alias(name)
        for name in finding_names
    )
    return keyed.join(findings, "key", "left").select("row.*", *finding_cols)


def seeded_fraction(seed: int, *values: Column | str) -> Column:
    """Hash ``seed`` and ``values`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per element when used in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
