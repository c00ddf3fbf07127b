"""Fit one small linear model per group, for any number of groups at once.

A group's rows are never collected in one place. Each task computes partial Gram matrices from its own rows, Spark sums
these small matrices per group, and the normal equations are solved for a batch of groups at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import to_aliased_columns, quoted
from panelcast.operators.scoring import as_lists, as_matrix

# Ridge penalty on standardized features, in units of rows. Groups can have fewer rows than features.
RIDGE_PENALTY = 4.0

# A column whose variance is below this fraction of its mean square is constant up to rounding error.
CONSTANT_FEATURE_TOLERANCE = 1e-10

_FIT_TYPE = "intercept DOUBLE, coefficients ARRAY<DOUBLE>, means ARRAY<DOUBLE>, fit_rmse_log DOUBLE, rmse_log DOUBLE"


def fit_per_group(
    labelled_df: DataFrame, group_key: str, feature_names: Sequence[str]
) -> DataFrame:
    """Fit a ridge model on all rows per ``group_key``, and report its training RMSE and a holdout RMSE.

    The input must contain ``label``, ``is_holdout`` and the features, and is scanned twice. The holdout RMSE comes from
    a separate fit that excludes the holdout rows. Holdout errors are null for a group that is held out entirely.
    """
    holdout_filter = "FILTER (WHERE is_holdout)"
    training_filter = "FILTER (WHERE NOT is_holdout)"
    agg_exprs = {
        "usable_rows": "count(*)",
        "test_rows": "if(bool_and(is_holdout), 0, count_if(is_holdout))",
        "label_std": "stddev_pop(label)",
        "baseline_rmse_log": f"sqrt(var_pop(label) {holdout_filter} + pow(avg(label) {holdout_filter} - avg(label) {training_filter}, 2))",
    }
    design_df = labelled_df.selectExpr(
        group_key,
        "double(is_holdout) AS held",
        "1D AS one",
        *map(quoted, feature_names),
        "label",
    )
    key_type = labelled_df.schema[group_key].dataType.simpleString()
    models_df = (
        design_df.mapInArrow(
            _partial_gram_matrices, f"{group_key} {key_type}, sums ARRAY<DOUBLE>"
        )
        .groupBy(group_key)
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
        .select(group_key, F.arrow_udf(_fit_batch, _FIT_TYPE)("sums").alias("fit"))
        .select(group_key, "fit.*")
    )
    results_df = (
        labelled_df.groupBy(group_key)
        .agg(*to_aliased_columns(agg_exprs))
        .join(models_df, group_key)
    )
    return results_df.withColumn(
        "rmse_log", F.expr("if(test_rows > 0, rmse_log, NULL)")
    )


def _partial_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield two Gram matrices of (1, features, label) per group in each batch: over all rows and over holdout rows."""
    for batch in filter(len, batches):
        group_key = batch.schema.names[0]
        keys, *value_columns = batch.sort_by(group_key).columns
        _, group_starts = np.unique(
            keys.to_numpy(zero_copy_only=False), return_index=True
        )
        groups = np.split(as_matrix(value_columns), group_starts[1:])
        sums = np.array(
            [
                [rows[:, 1:].T @ rows[:, 1:], rows[:, 1:].T * rows[:, 0] @ rows[:, 1:]]
                for rows in groups
            ]
        )
        yield pa.record_batch(
            {
                group_key: keys.take(group_starts),
                "sums": as_lists(sums.reshape(len(group_starts), -1)),
            }
        )


def _fit_batch(sums: pa.Array) -> pa.Array:
    gram_size = round((len(sums[0]) / 2) ** 0.5)
    full_gram, holdout_gram = (
        sums.flatten().to_numpy().reshape(-1, 2, gram_size, gram_size).swapaxes(0, 1)
    )
    parameters = _solve_ridge(full_gram)
    fields = {
        "intercept": pa.array(parameters[:, 0]),
        "coefficients": as_lists(parameters[:, 1:]),
        "means": as_lists(full_gram[:, 0, 1:-1] / full_gram[:, 0, :1]),
        "fit_rmse_log": pa.array(_compute_rmse(full_gram, parameters)),
        "rmse_log": pa.array(
            _compute_rmse(holdout_gram, _solve_ridge(full_gram - holdout_gram))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _solve_ridge(gram: np.ndarray) -> np.ndarray:
    """Solve for each group's intercept and coefficients from its Gram matrix of (1, features, label)."""
    row_counts = np.maximum(gram[:, 0, :1], 1)
    means = gram[:, 0, 1:] / row_counts
    centred = (
        gram[:, 1:, 1:] - row_counts[:, :, None] * means[:, :, None] * means[:, None, :]
    )
    centred_sum_squares, sum_squares = (
        np.einsum("gii->gi", matrix)[:, :-1] for matrix in (centred, gram[:, 1:, 1:])
    )
    has_variance = (centred_sum_squares > CONSTANT_FEATURE_TOLERANCE * sum_squares) & (
        centred_sum_squares > 0
    )
    inv_std = np.where(
        has_variance,
        np.sqrt(row_counts / np.where(has_variance, centred_sum_squares, 1)),
        0,
    )
    normal_matrix = centred[:, :-1, :-1] * inv_std[:, :, None] * inv_std[
        :, None, :
    ] + RIDGE_PENALTY * np.eye(inv_std.shape[1])
    coefficients = (
        inv_std
        * np.linalg.solve(normal_matrix, (inv_std * centred[:, :-1, -1])[:, :, None])[
            :, :, 0
        ]
    )
    return np.column_stack(
        [means[:, -1] - (coefficients * means[:, :-1]).sum(axis=1), coefficients]
    )


def _compute_rmse(gram: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Compute the RMSE of each group's parameters on the rows summarized by ``gram``."""
    residual_weights = np.column_stack([-parameters, np.ones(len(parameters))])
    sum_squared_errors = np.einsum(
        "gi,gij,gj->g", residual_weights, gram, residual_weights
    )
    return np.sqrt(np.maximum(sum_squared_errors, 0) / np.maximum(gram[:, 0, 0], 1))
