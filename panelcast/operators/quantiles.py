"""Medians and quantiles of whole tables.

Spark's exact ``median`` collects every distinct value in a single task, so it is not used here.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.sql import to_aliased_columns, double, inline, quoted, text
from panelcast.operators.series import SAMPLE_SEED, Series, running_total
from panelcast.runtime import cached, coalesce_batches

# A quantile sketch has a relative rank error of at most 1 / ACCURACY.
ACCURACY = 1000

# Tables larger than 4 * RUN_ROWS are downsampled: sort each run and keep the middle of every NEIGHBOURS values.
RUN_ROWS = 128_000
NEIGHBOURS = 32

# The exact median search starts within BRACKET_ERRORS standard errors of the median of a BRACKET_ROWS-row sample.
BRACKET_ROWS = 250_000
BRACKET_ERRORS = 5


def quantile_sketch(
    value: str, probabilities: Sequence[float], accuracy: int = ACCURACY
) -> str:
    """Build an aggregate expression that estimates several quantiles from one fixed-size sketch."""
    return f"approx_percentile({value}, array({', '.join(map(double, probabilities))}), {accuracy})"


def approximate_medians(
    rows: DataFrame, names: Sequence[str]
) -> tuple[float | None, ...]:
    """Estimate the median of each column of a materialized table, with relative rank error at most ``1 / ACCURACY``.

    Sorting a value is much cheaper than adding it to a sketch, so tasks first downsample large tables. Each sorted run
    shifts a rank by at most half of ``NEIGHBOURS``. For mostly non-null columns this totals less than half the error
    budget; the remaining columns are sketched without downsampling.
    """
    row_count, medians = rows.count(), {}
    if names and row_count > 4 * RUN_ROWS:
        values_df = rows.selectExpr(
            f"array({', '.join(f'double({quoted(name)})' for name in names)}) AS cells"
        )
        schema = ", ".join(f"value{i} double" for i in range(len(names)))
        downsampled_df = values_df.coalesce(row_count // RUN_ROWS).mapInArrow(
            _condensed, schema
        )
        count_threshold = row_count // (2 * NEIGHBOURS)
        sketches = (
            f"if(count({name}) > {count_threshold}, {quantile_sketch(name, [0.5], 2 * ACCURACY)}[0], NULL)"
            for name in downsampled_df.columns
        )
        medians |= zip(names, downsampled_df.selectExpr(*sketches).first())
    if pending := [name for name in names if medians.get(name) is None]:
        medians |= zip(
            pending,
            rows.selectExpr(
                *(f"{quantile_sketch(quoted(name), [0.5])}[0]" for name in pending)
            ).first(),
        )
    return tuple(medians[name] for name in names)


def _condensed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, RUN_ROWS):
        cells, ranks = batch["cells"].flatten(), np.arange(
            NEIGHBOURS // 2, len(batch), NEIGHBOURS
        )
        # Nulls are converted to NaN, which sorts last.
        columns = cells.to_numpy(zero_copy_only=False).reshape(len(batch), -1).T
        non_null_counts = (
            cells.is_valid()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
        samples = (
            pa.array(np.sort(column)[ranks], mask=ranks >= count)
            for column, count in zip(columns, non_null_counts)
        )
        yield pa.record_batch({f"value{i}": sample for i, sample in enumerate(samples)})


def exact_medians(rows: DataFrame, names: Sequence[str]) -> tuple[float | None, ...]:
    """Compute the exact median of each column's non-null values, averaging the middle two for an even count.

    A sketch of a sample gives lower and upper bounds for the median. Clamping out-of-range values to just outside the
    bounds preserves the median and lowers the cardinality enough that counting happens almost entirely map-side. If
    the counts show that a median is out of bounds, that column is retried with bounds from a sketch of all rows.
    """
    non_null_counts = dict(
        zip(
            names,
            rows.selectExpr(*(f"count({quoted(name)})" for name in names)).first(),
        )
    )
    medians: dict[str, float] = {}
    for fraction in (BRACKET_ROWS / max(BRACKET_ROWS, *non_null_counts.values()), 1.0):
        if pending := {
            name: count
            for name, count in non_null_counts.items()
            if count and name not in medians
        }:
            medians |= _bracketed_medians(rows, pending, fraction)
    return tuple(medians.get(name) for name in names)


def _bracketed_medians(
    rows: DataFrame, non_null_counts: Mapping[str, int], share: float
) -> dict[str, float]:
    """Return the exact medians that fall within bounds estimated with sampling fraction ``share``."""
    margin = min(
        2 / ACCURACY
        + (BRACKET_ERRORS * 0.5 / math.sqrt(BRACKET_ROWS) if share < 1 else 0),
        0.5,
    )
    sketches = (
        quantile_sketch(quoted(name), [0.5 - margin, 0.5 + margin])
        for name in non_null_counts
    )
    estimates = (
        (rows.sample(share, SAMPLE_SEED) if share < 1 else rows)
        .selectExpr(*sketches)
        .first()
    )
    brackets = {
        name: bounds for name, bounds in zip(non_null_counts, estimates) if bounds
    }
    if not brackets:
        return {}
    clamped = [
        {
            "name": text(name),
            "size": f"{non_null_counts[name]}L",
            "value": _clamp(quoted(name), *bounds),
        }
        for name, bounds in brackets.items()
    ]
    counts_df = (
        rows.selectExpr(inline(clamped))
        .where("value IS NOT NULL")
        .groupBy("name", "size", "value")
        .count()
    )
    lower = "min(value) FILTER (WHERE 2 * reached >= size)"
    upper = "min(value) FILTER (WHERE 2 * reached > size)"
    with cached(counts_df):
        cumulative_df = running_total(
            counts_df, Series(("name",), ("value",)), "count", "reached"
        )
        middle_values = (
            cumulative_df.groupBy("name")
            .agg(*to_aliased_columns({"low": lower, "high": upper}))
            .collect()
        )
    out_of_bounds = {
        name
        for name, low, high in middle_values
        if low < brackets[name][0] or high > brackets[name][1]
    }
    return {
        name: (low + high) / 2
        for name, low, high in middle_values
        if share == 1 or name not in out_of_bounds
    }


def _clamp(value: str, low: float, high: float) -> str:
    below = double(math.nextafter(low, -math.inf))
    above = double(math.nextafter(high, math.inf))
    return f"if({value} < {double(low)}, {below}, if({value} > {double(high)}, {above}, {value}))"


def profile_columns(
    rows: DataFrame, names: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per column (``feature``) with exact non-null and null counts and approximate quantiles."""
    profiles = (
        {
            "feature": text(name),
            "value_rows": f"count({quoted(name)})",
            "null_rows": f"count(*) - count({quoted(name)})",
            "quantiles": quantile_sketch(quoted(name), list(probabilities.values())),
        }
        for name in names
    )
    return _expand_quantiles(rows.selectExpr(inline(profiles)), probabilities)


def quantiles_by(
    rows: DataFrame, key: str, value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the exact row ``count`` and approximate quantiles of ``value`` for each ``key``."""
    aggs = {
        "count": "count(*)",
        "quantiles": quantile_sketch(value, list(probabilities.values())),
    }
    return _expand_quantiles(
        rows.groupBy(key).agg(*to_aliased_columns(aggs)), probabilities
    )


def _expand_quantiles(rows: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"quantiles[{i}] AS {name}" for i, name in enumerate(probabilities))
    ).drop("quantiles")
