"""Prediction intervals based on a model's backtest errors.

Errors are computed on the log scale, where they are comparable across location sizes, and pooled per forecast step.
"""

from pyspark.sql import DataFrame

from panelcast.functions.sql import to_aliased_columns, with_expressions
from panelcast.functions.target import transform_target
from panelcast.operators.series import Series, running_total
from panelcast.runtime import materialize

COVERAGE_PERCENT = 80


def error_bounds(
    scored_df: DataFrame, coverage_percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Return the count ``error_rows`` and the central interval bounds ``low_error`` and ``high_error`` per ``step``.

    ``scored_df`` must have ``step`` and non-negative ``sample_0`` and ``actual`` columns. The bounds are nearest-rank
    percentiles, so both are observed errors: the 10th and 90th percentiles at 80% coverage. Errors are ranked in
    blocks, which gives exact bounds without moving a whole step into a single task.
    """
    if not 0 < coverage_percent <= 100:
        raise ValueError("The coverage must be above 0 and at most 100 percent")
    errors_df = scored_df.selectExpr(
        "step",
        f"{transform_target('actual')} - {transform_target('sample_0')} AS error",
    )
    counts_df = materialize(errors_df.groupBy("step", "error").count(), "errors")
    totals_df = counts_df.groupBy("step").agg(
        *to_aliased_columns({"error_rows": "sum(count)"})
    )
    ranked_df = running_total(
        counts_df, Series(("step",), ("error",)), "count", "reached"
    ).join(totals_df, "step")

    def build_quantile_expr(half_percents: int) -> str:
        return (
            f"min(error) FILTER (WHERE 200 * reached >= {half_percents:d} * error_rows)"
        )

    bound_exprs = {
        "low_error": build_quantile_expr(100 - coverage_percent),
        "high_error": build_quantile_expr(100 + coverage_percent),
    }
    return ranked_df.groupBy("step", "error_rows").agg(*to_aliased_columns(bound_exprs))


def with_intervals(forecasts_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Add ``error_rows``, ``lower_cases`` and ``upper_cases`` from the ``error_bounds`` of each forecast's step.

    The interval is null for null forecasts and for steps with no backtest errors. If ``bounds_df`` is materialized,
    Spark knows it is small enough to broadcast and does not shuffle the forecasts.
    """

    def build_bound_expr(error_column: str) -> str:
        bound = f"(1 + sample_0) * exp({error_column}) - 1"
        return f"if({bound} < 0, 0D, {bound})"

    interval_exprs = {
        "error_rows": "coalesce(error_rows, 0)",
        "lower_cases": build_bound_expr("low_error"),
        "upper_cases": build_bound_expr("high_error"),
    }
    return with_expressions(
        forecasts_df.join(bounds_df, "step", "left"), interval_exprs
    ).select(*forecasts_df.columns, *interval_exprs)
