"""Candidate split thresholds for boosted trees and random forests, based on feature quantiles as in MLlib."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.histograms import Layout, as_arrays
from panelcast.operators.series import PANEL

# Approximate sample size for computing candidate thresholds. Split selection still uses all rows.
QUANTILE_ROWS = 10_000


def quantile_edges(
    vectors: DataFrame,
    num_features: int,
    row_count: int,
    bins: int,
    seed: int,
    layout: Layout | None = None,
) -> list[np.ndarray]:
    """Return each feature's split thresholds. Sampling matches MLlib, so the same seed produces the same model.

    If a ``layout`` is pending, apply it only to the key columns, sample those, and join back to fetch the rows.
    """
    fraction = min(max(bins**2, QUANTILE_ROWS) / row_count, 1.0)
    if fraction < 1 and layout:
        join_key = F.xxhash64(*PANEL.columns).alias("key")
        sampled_keys = _draw_sample(
            layout(vectors.select(*PANEL.columns)).select(join_key), fraction, seed
        ).toArrow()
        keys_df = F.broadcast(vectors.sparkSession.createDataFrame(sampled_keys))
        vectors = (
            vectors.select(join_key, "inputs")
            .join(keys_df, "key", "left_semi")
            .dropDuplicates(["key"])
            .join(keys_df, "key")
        )
    elif fraction < 1:
        vectors = _draw_sample(vectors, fraction, seed)
    sample = (
        as_arrays(vectors)
        .toArrow()["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return [
        _equal_frequency_edges(column, fraction * row_count, min(bins, row_count))
        for column in sample.T
    ]


def _draw_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    spark, jdf = df.sparkSession, df.select("*")._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_jdf = spark._jsparkSession.createDataFrame(
        jdf.javaRDD().sample(False, fraction, sample_seed), jdf.schema()
    )
    return DataFrame(sampled_jdf, spark)


def _equal_frequency_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins, padding the sample with zeros to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    edges = []
    target_count = expected_size / bins
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_size / bins
    return np.array(edges)
