"""Word-level language ID for code-switched text with a linear-chain conditional random field (Lafferty et al. 2001).

Each document has a single language label, so training data is built by splicing runs of words from different documents.
Every word then has a known label, and the CRF learns both word feature weights and transitions between languages.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.chain_crf import forward_backward
from panelcast.llm.frames import seeded_fraction
from panelcast.llm.word_features import (
    HASHED_FEATURES,
    WordFeatures,
    extract_alphabetic_words,
)
from panelcast.llm.words import Words, slice_bounds
from panelcast.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<first_word long, last_word long, lang string>>"
RUNS_PER_SEQUENCE = 4

# Forward-backward takes one step per word of a slice's longest text, so large slices amortise that over more texts.
LABELLED_BYTES = 4 << 20
# Bytes of text per block for splicing and gradient computation, and the maximum total size of the partial gradients.
BLOCK_BYTES = 1 << 20
GRADIENT_BYTES = 128 << 20


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for training the CRF.

    Training uses the full texts of a seeded sample of at most ``documents_per_language`` rows per language. Spliced
    runs average ``run_words`` words. Each language's lexicon contains its ``lexicon_words`` most frequent words.
    """

    documents_per_language: int = 400
    run_words: int = 16
    lexicon_words: int = 300
    iterations: int = 30
    learning_rate: float = 0.2
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF, with a language-by-feature ``weights`` matrix and ``transitions`` between languages."""

    languages: tuple[str, ...]
    lexicons: tuple[list[str], ...]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Predict the language of every word from the text column alone, without truncation or a shuffle.

        Adds ``lang_pred``, the language with the highest expected word count; ``score``, its expected fraction of the
        words; and ``spans``, the runs of words in one language, as 0-based indices into the whitespace-separated words.
        Existing columns with these names are replaced. Ties go to the language that sorts first.

        Text that is null or has no letters gets ``und``, a score of 0 and no spans. Duplicate rows get identical
        results, and empty input produces empty output.
        """

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            slices = slice_bounds(texts, LABELLED_BYTES)
            return pa.concat_arrays(
                [self.label(texts[start:stop]) for start, stop in slices]
            )

        documents = documents.drop("lang_pred", "score", "spans")
        predictions = documents.select(
            F.struct("*").alias("row"),
            predict_language(documents[text_col]).alias("found"),
        )
        return predictions.select("row.*", "found.*")

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Return a prediction for each text in a batch."""
        words, word_positions = extract_alphabetic_words(texts)
        scores = (
            WordFeatures.of(words.vocabulary, self.lexicons)
            .scores(self.weights)
            .astype(np.float32)
        )
        marginals = forward_backward(
            scores, words.codes, words.counts, self.transitions
        ).marginals

        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        expected_counts = np.column_stack(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        )
        languages = np.array(self.languages, object)
        predicted_langs = np.where(
            words.counts > 0, languages[expected_counts.argmax(axis=1)], UNDETERMINED
        )
        word_fractions = np.where(
            predicted_langs == UNDETERMINED,
            0.0,
            expected_counts.max(axis=1) / np.maximum(words.counts, 1),
        )

        labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_indices, prepend=-1)
        )
        span_ends = np.append(span_starts, len(labels))[1:] - 1
        span_fields = [
            word_positions[span_starts],
            word_positions[span_ends],
            pa.array(languages[labels[span_starts]], pa.string()),
        ]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.bounds).astype(np.int32),
            pa.StructArray.from_arrays(
                span_fields, ["first_word", "last_word", "lang"]
            ),
        )
        fields = [
            pa.array(predicted_langs, pa.string()),
            np.minimum(word_fractions, 1.0),
            spans,
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "spans"])


def fit_language_model(
    documents: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Fit the CRF by penalised maximum likelihood on a bounded sample. Ids are only used to seed the sampling.

    Texts stay on the executors, where tasks compute partial gradient sums. Rows with a null language or no letters are
    skipped, duplicate rows count once, and other columns are ignored. With no usable training data, the model predicts
    ``und`` for every text.
    """
    rows = documents.select(
        documents[id_col], documents[lang_col].cast("string"), documents[text_col]
    )
    sample = materialize(
        _sample_per_language(rows.toDF("id", "lang", "text"), config), "language-sample"
    )
    bytes_by_lang = dict(
        sample.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    )
    if not bytes_by_lang:
        return LanguageModel(
            (UNDETERMINED,), (), np.zeros((1, HASHED_FEATURES)), np.zeros((1, 1))
        )

    languages = sorted(bytes_by_lang)
    blocks = _build_training_blocks(
        sample, languages, math.ceil(sum(bytes_by_lang.values()) / BLOCK_BYTES), config
    )
    lexicons = _build_lexicons(blocks, len(languages), config.lexicon_words)
    return LanguageModel(
        tuple(languages), lexicons, *_fit_adagrad(blocks, lexicons, config)
    )


class _TrainingBlock(NamedTuple):
    """Concatenated training sequences of the given ``lengths``, with each word's ``vocabulary`` index and label."""

    vocabulary: pa.Array
    codes: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray

    def transition_counts(self, label_count: int) -> np.ndarray:
        source_indices = np.delete(
            np.arange(len(self.labels)), np.cumsum(self.lengths) - 1
        )
        pairs = (
            self.labels[source_indices] * label_count + self.labels[source_indices + 1]
        )
        return np.bincount(pairs, minlength=label_count**2).reshape(
            label_count, label_count
        )

    def gradient(
        self,
        lexicons: tuple[list[str], ...],
        weights: np.ndarray,
        transitions: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for word features, then transitions."""
        features = WordFeatures.of(self.vocabulary, lexicons)
        posterior = forward_backward(
            features.scores(weights), self.codes, self.lengths, transitions
        )
        residuals = np.eye(len(weights))[self.labels] - posterior.marginals
        errors = np.array(
            [
                np.bincount(self.codes, column, len(self.vocabulary))
                for column in residuals.T
            ]
        )
        return np.append(
            features.gradient(errors),
            self.transition_counts(len(weights)) - posterior.transition_counts,
        )


def _sample_per_language(rows: DataFrame, config: LanguageTrainingConfig) -> DataFrame:
    """Sample the rows with the lowest ``draw`` in each language. Only the sampled texts are shuffled."""
    valid_rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    with_draws = valid_rows.withColumn(
        "draw", seeded_fraction(config.seed, "id", "text")
    )
    ranked = with_draws.select(
        "lang",
        "draw",
        F.row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("rank"),
    )
    sampled_draws = ranked.where(F.col("rank") <= config.documents_per_language)
    thresholds = (
        sampled_draws.groupBy("lang")
        .agg(F.max("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"The language column has more than {MAX_LANGUAGES} values")
    if not thresholds:
        return with_draws
    threshold = F.create_map(*(F.lit(value) for pair in thresholds for value in pair))[
        F.col("lang")
    ]
    return with_draws.where(F.col("draw") <= threshold).dropDuplicates(["lang", "draw"])


def _build_training_blocks(
    sample: DataFrame, languages: list[str], count: int, config: LanguageTrainingConfig
) -> DataFrame:
    """Split the sample into ``count`` partitions and materialize each as a mixed-language ``_TrainingBlock`` row."""

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        words, _ = extract_alphabetic_words(
            pa.array([row["text"] for row in rows], pa.string())
        )
        if len(words.codes):
            labels = np.repeat(
                [languages.index(row["lang"]) for row in rows], words.counts
            )
            order, lengths = _splice(words, config)
            int_arrays = (
                pa.array(values, pa.int32())
                for values in (words.codes[order], labels[order], lengths)
            )
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in (words.vocabulary, *int_arrays)
            ]
            yield pa.record_batch(columns, list(_TrainingBlock._fields))

    partitioned = (
        sample.repartition(count, "draw")
        .sortWithinPartitions("draw", "lang")
        .select("lang", "text")
    )
    schema = "vocabulary array<string>, codes array<int>, labels array<int>, lengths array<int>"
    return materialize(partitioned.mapInArrow(build_block, schema), "spliced-blocks")


def _build_lexicons(
    blocks: DataFrame, label_count: int, size: int
) -> tuple[list[str], ...]:
    """Return each label's ``size`` most frequent words, among those that occur at least twice with that label."""
    words = blocks.selectExpr(
        "inline(transform(codes, (code, at) -> struct(vocabulary[code] word, labels[at] label)))"
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("count"), "word")
    )
    word_counts = (
        words.groupBy("label", "word")
        .count()
        .where("count > 1")
        .withColumn("place", rank)
    )
    top_words = sorted(word_counts.where(F.col("place") <= size).collect())
    return tuple(
        [row.word for row in top_words if row.label == label]
        for label in range(label_count)
    )


def _splice(
    words: Words, config: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts into runs and permute them, returning the new word order and the sequence lengths."""
    rng = np.random.default_rng(config.seed)
    split_points = np.union1d(
        words.bounds,
        np.flatnonzero(rng.random(len(words.codes)) < 1 / config.run_words),
    )
    runs = [
        np.arange(start, stop)
        for start, stop in rng.permutation(list(pairwise(split_points)))
    ]
    lengths = np.add.reduceat(
        [len(run) for run in runs], np.arange(0, len(runs), RUNS_PER_SEQUENCE)
    )
    return np.concatenate(runs), lengths


def _fit_adagrad(
    blocks: DataFrame, lexicons: tuple[list[str], ...], config: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transitions with AdaGrad on the log likelihood, running one Spark job per iteration."""
    label_count = len(lexicons)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(params, [-(label_count**2)])
        return weights.reshape(label_count, -1).astype(np.float32), transitions.reshape(
            label_count, label_count
        )

    # Initialise transitions from the observed frequencies, which are close to the optimum and save most iterations.
    observed = 1 + _sum_over_blocks(
        blocks, lambda block: block.transition_counts(label_count)
    ).reshape(label_count, label_count)
    params = np.append(
        np.zeros(label_count * (HASHED_FEATURES + label_count)),
        np.log(observed / observed.sum(1, keepdims=True)),
    )
    blocks = blocks.coalesce(max(GRADIENT_BYTES // (4 * len(params)), 1))
    squared_grad_sum = np.ones_like(params)
    for _ in range(config.iterations):
        weights, transitions = unpack_params(params)
        gradient_func = partial(
            _TrainingBlock.gradient,
            lexicons=lexicons,
            weights=weights,
            transitions=transitions,
        )
        gradient = _sum_over_blocks(blocks, gradient_func) - config.penalty * params
        squared_grad_sum += gradient**2
        params += config.learning_rate * gradient / np.sqrt(squared_grad_sum)
    return unpack_params(params)


def _sum_over_blocks(
    blocks: DataFrame, measure: Callable[[_TrainingBlock], np.ndarray]
) -> np.ndarray:
    """Sum ``measure`` over all blocks into a flat array. Each task sends one partial sum to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [column[i].values for column in batch.columns]
            for batch in batches
            for i in range(len(batch))
        )
        total = sum(
            measure(_TrainingBlock(vocabulary, *map(np.asarray, int_arrays)))
            for vocabulary, *int_arrays in rows
        )
        yield pa.record_batch({"total": [np.asarray(total, np.float32).tobytes()]})

    partial_sums = blocks.mapInArrow(sum_partition, "total binary").toArrow()["total"]
    return sum(
        np.frombuffer(total.as_buffer(), np.float32).astype(float)
        for total in partial_sums
    )
