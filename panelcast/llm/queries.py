"""Report queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query takes ``(spark, data_dir)``. The directory contains ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import find_contamination
from panelcast.llm.filter_audit import audit_filters
from panelcast.llm.filter_signals import compute_filter_signals
from panelcast.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from panelcast.llm.language_id import fit_language_model
from panelcast.llm.line_dedup import remove_repeated_chunks
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import QualityModel, fit_quality_model
from panelcast.llm.secret_scan import STANDARD_PATTERNS, SecretScanner, find_secrets
from panelcast.llm.sharding import interleave_shards
from panelcast.llm.token_ids import Tokenization
from panelcast.llm.vector_dedup import find_near_duplicate_vectors

NUM_SHARDS = 8
MIN_QUALITY = 0.3
MIN_COSINE = 0.93
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096

# Failure condition per cleaning filter: too short, repetitive, excessive uppercase, contains markup, exact duplicate.
CLEANING_FILTERS = {
    "A": "signals.words < 200",
    "B": "100 * signals.distinct_words < 50 * signals.words",
    "C": "100 * signals.capitals > 3 * signals.characters",
    "D": "signals.has_markup",
    "E": "signals.is_copy",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Assignment hashes the id, so it is stable as the corpus grows."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier, holding out one fifth of the labels for evaluation."""
    return fit_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return their segments with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    segments = pack_documents(
        documents,
        Tokenization.from_file(path, by_words=True),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return segments.withColumn("ids_crc32", F.crc32("token_ids"))


def trigram_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count and source mix.

    ``grown_shard`` is null because row-balanced shards are fully reassigned when the shard count changes.
    """
    text = F.coalesce("text", F.lit(""))
    return interleave_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY``."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_quality_model(spark, documents, data_dir).score(documents)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language switch count, holding one quarter out of training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(documents.where(~in_fold(2, 4))).predict(
        documents.select("doc_id", "text")
    )
    switch_count = F.greatest(F.size("spans") - 1, F.lit(0))
    return predictions.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "lang_pred",
        "score",
        switch_count.alias("switches"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    segments = build_training_sequences(read_table(spark, data_dir, "documents"))
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document's text the multi-line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and mark one per group to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, label_col="label"
    )


def cleaning_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each cleaning filter removes (total, good and toxic), per language and filter order."""
    signals = compute_filter_signals(read_table(spark, data_dir, "documents"), ["lang"])
    label_aggs = F.expr("bool_or(quality = 1) AS is_good"), F.expr(
        "bool_or(toxic = 1) AS is_toxic"
    )
    labelled = signals.join(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs),
        "doc_id",
        "left",
    )
    failure_conditions = {
        name: F.expr(condition) for name, condition in CLEANING_FILTERS.items()
    }
    loss_conditions = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return audit_filters(
        labelled,
        failure_conditions,
        F.coalesce("lang", F.lit("")),
        loss_conditions,
        separator="",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind, a digest of their spans, and all secret ``spans``.

    Spans cover the full match, so an assignment's span runs from its keyword to the end of its value.
    """

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_plaintext_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanner = SecretScanner(
        tuple(pattern._replace(whole_match=True) for pattern in STANDARD_PATTERNS)
    )
    scanned = find_secrets(read_table(spark, data_dir, "documents"), scanner)
    return scanned.withColumn(
        "plain", F.filter("secrets", lambda secret: F.size(secret["encodings"]) == 0)
    ).select(
        "doc_id",
        *(count_plaintext_secrets(pattern.kind) for pattern in STANDARD_PATTERNS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (F.size("secrets") - F.size("plain")).cast("long").alias("n_encoded"),
    )
