"""Document quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel with a fixed-dimension linear model. Each
partition computes partial sums of the normal equations, so training uses all labelled documents and collects only one
small matrix to the driver. Isotonic regression (Zadrozny and Elkan 2002) then maps ridge scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import materialize_lookup_table
from panelcast.llm.text_statistics import STATISTICS, compute_text_statistics
from panelcast.runtime import materialize

# Bin width and clipping range (around the labels 0 and 1) applied to ridge scores for calibration.
CALIBRATION_STEP = 0.002
CALIBRATION_RANGE = (-1.0, 2.0)
# Standard deviation floor, so a statistic that is nearly constant in the training data cannot dominate the distance.
MIN_SPREAD = 0.05
DEFAULT_SCORE = 0.5


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose dot products approximate a Gaussian kernel. The last feature is a constant bias term of 1."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, feature_count: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel exp(-|(x - y) / length_scales|² / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), feature_count))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.ones((len(statistics), len(self.phases) + 1))
        projections = np.matmul(statistics, self.frequencies, out=features[:, :-1])
        projections += self.phases
        np.cos(projections, out=projections)
        projections *= np.sqrt(2 / len(self.phases))
        return features


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier features, with an isotonic calibration curve from ``knots`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, text: Column) -> Column:
        """Return the probability of label 1, computed from the full text. Null or blank text scores 0."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            statistics = compute_text_statistics(texts)
            scores = np.interp(
                self.features(statistics) @ self.weights, self.knots, self.probabilities
            )
            return pa.array(
                np.where(statistics[:, STATISTICS.index("log_words")] > 0, scores, 0.0)
            )

        return predict_quality(text)

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` to every row, including duplicates, replacing any existing column of that name.

        Requires no shuffle. Empty input returns an empty DataFrame.
        """
        return documents.withColumn("score", self.probability(documents[text_col]))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    feature_count: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels``. Scores depend only on the text.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses exact leave-one-out
    scores, so it needs no separate validation set and is not biased by overfitting.

    Null ids, other label values and blank texts are excluded. Multiple labels for one id are averaged, and duplicate
    documents count once per occurrence. Other columns are ignored. With a single class, the model always predicts that
    class; with no training examples, it always predicts 0.5.
    """
    if feature_count < 1 or bandwidth <= 0 or ridge <= 0:
        raise ValueError("feature_count, bandwidth and ridge must be positive")
    examples = materialize(
        _build_training_examples(documents, labels, label_col, id_col, text_col),
        "quality-examples",
    )
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[k]) for k in range(len(STATISTICS)))
    ).first()
    length_scales = bandwidth * np.array(
        [max(stddev or 0.0, MIN_SPREAD) for stddev in stddevs]
    )
    features = FourierFeatures.draw(length_scales, feature_count, seed)
    if stddevs[0] is None:
        return QualityModel(
            features,
            np.zeros(feature_count + 1),
            np.zeros(1),
            np.array([DEFAULT_SCORE]),
        )

    gram, moments = compute_normal_equations(examples, features)
    inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
    weights = inverse @ moments
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(
            _bin_leave_one_out_scores(examples, features, inverse, weights)
        )
    )


def compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ZᵀZ and Zᵀy from the ``statistics`` and ``label`` columns. Matrix rows are summed in parallel."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dim = len(features.phases) + 1
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            design_matrix = features(_to_matrix(batch["statistics"]))
            total += np.column_stack(
                [
                    design_matrix.T @ design_matrix,
                    design_matrix.T @ batch["label"].to_numpy(),
                ]
            )
        yield pa.record_batch({"equation": np.arange(dim), "terms": list(total)})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "equation long, terms array<double>"
    )
    sums = (
        partial_sums.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("terms")))
        .collect()
    )
    augmented_matrix = np.array(
        [terms.toArray() for _, terms in sorted(sums, key=lambda row: row[0])]
    )
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending (score sum, label sum, count) bins; return mean scores and labels."""
    pools: list[np.ndarray] = []
    for bin_totals in bins:
        pool = np.array(bin_totals, float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def extract_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(compute_text_statistics(texts)), pa.list_(pa.float64()))

    targets = labels.select(
        labels[id_col].alias("id"), labels[label_col].try_cast("double").alias("label")
    )
    targets = materialize_lookup_table(
        targets.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label")),
        "labels",
    )
    texts = documents.select(
        documents[id_col].alias("id"), documents[text_col].alias("text")
    )
    labelled = texts.where(F.col("text").rlike(r"\S")).join(targets, "id")
    return labelled.select(extract_statistics("text").alias("statistics"), "label")


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Compute each example's leave-one-out score and aggregate into a bounded number of ascending bins."""

    @F.arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(np.clip(scores, *CALIBRATION_RANGE))

    scored = examples.select(
        predict_leave_one_out("statistics", "label").alias("score"), "label"
    )
    bins = scored.groupBy(F.floor(F.col("score") / CALIBRATION_STEP)).agg(
        F.sum("score"), F.sum("label"), F.count("*")
    )
    return [tuple(row[1:]) for row in sorted(bins.collect())]


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
