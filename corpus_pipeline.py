"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns, including extra columns of any name.
Every stage processes the full text, treats duplicate rows identically, and returns empty output for empty input.
Nulls in columns other than ``doc_id`` and ``text`` pass through; see the operator docstrings for null ID ordering and
tie-breaking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from panelcast.llm.queries import (
    MIN_QUALITY,
    train_quality_model,
    read_table,
    build_training_sequences,
)
from panelcast.llm.remnants import deduplicate_chunks_and_documents
from panelcast.runtime import materialize

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or blank text."""
    return docs.where(
        train_quality_model(spark, docs, sf_dir).probability(docs["text"])
        >= MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate multi-line chunks, drop leftover fragments of exact or near duplicates, and recompute ``n_chars``.

    Duplicate documents are identified before chunks are removed. Near duplicates without repeated lines are kept, as
    are documents with null or empty text.
    """
    return deduplicate_chunks_and_documents(docs, NEAR_DUPLICATE_SIMILARITY).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Those with null or blank text are kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token IDs and position.

    Null or empty text produces only the end-of-document token.
    """
    return build_training_sequences(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
