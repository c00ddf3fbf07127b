"""Data quality checks to run on inputs before training or forecasting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cells import is_blank
from panelcast.functions.periods import format_period, month_index
from panelcast.functions.sql import to_aliased_columns, inline, text, with_expressions
from panelcast.operators.ingest import parse_numeric_column, row_checks, screen
from panelcast.operators.series import over
from panelcast.schema import MEASURES, PANEL_COLUMNS, PANEL_KEY, TARGET, require_columns

# With fewer history rows than this, at least one built-in feature of the first forecast falls back to a default.
WARMUP_ROWS = 3

# Distinct counts are exact up to 2^14 values, and beyond that have a standard error under 1%.
SKETCH_BITS = 14


def validate_history(raw_df: DataFrame) -> DataFrame:
    """Return the violation count and first failing row ID per ``rule``. A row may violate several rules."""
    require_columns(raw_df, ("row_id", *PANEL_COLUMNS), "history")
    checks = row_checks(raw_df)
    parsed_df = with_expressions(
        raw_df,
        checks | {f"_{name}": parse_numeric_column(raw_df, name) for name in MEASURES},
    )
    violation_exprs = {rule: f"NOT {rule}" for rule in checks}
    for name in MEASURES:
        blank = is_blank(f"string({name})")
        violation_exprs |= {
            f"blank_{name}": blank,
            f"junk_{name}": f"NOT {blank} AND _{name} IS NULL",
        }
    violation_exprs["negative_cases"] = f"_{TARGET} < 0"
    # Pre-aggregate by the bitmask of violated rules, which has low cardinality.
    rule_bits = {rule: 1 << i for i, rule in enumerate(violation_exprs)}
    bitmask = " + ".join(
        f"if({condition}, {rule_bits[rule]}, 0)"
        for rule, condition in violation_exprs.items()
    )
    mask_aggs = to_aliased_columns({"size": "count(*)", "first": "min(row_id)"})
    mask_counts_df = (
        parsed_df.selectExpr("row_id", f"{bitmask} AS broken")
        .groupBy("broken")
        .agg(*mask_aggs)
    )

    def summarize_rule(
        rule: str, condition: str, first_id: str = "first"
    ) -> dict[str, str]:
        violations = f"coalesce(sum(size) FILTER (WHERE {condition}), 0)"
        return {
            "rule": text(rule),
            "violations": violations,
            "first_row_id": f"min({first_id}) FILTER (WHERE {condition})",
        }

    summaries = [
        summarize_rule(rule, f"broken & {bit} > 0") for rule, bit in rule_bits.items()
    ]
    # Duplicates are all rows with a valid key, minus one per key. The first duplicate is always a key's second row.
    summaries.append(
        summarize_rule(
            "repeated_key",
            f"broken & {sum(rule_bits[rule] for rule in checks)} = 0",
            "bigint(NULL)",
        )
    )
    ranked_df = screen(raw_df, ()).kept.selectExpr(
        "row_id", f"row_number() {over(PANEL_KEY, ['row_id'])} AS copy"
    )
    adjustment_df = ranked_df.where("copy <= 2").selectExpr(
        "'repeated_key' AS rule",
        "-count_if(copy = 1) AS violations",
        "min(if(copy = 2, row_id, NULL)) AS first_row_id",
    )
    totals = {"violations": "sum(violations)", "first_row_id": "min(first_row_id)"}
    return (
        mask_counts_df.selectExpr(inline(summaries))
        .unionByName(adjustment_df)
        .groupBy("rule")
        .agg(*to_aliased_columns(totals))
    )


def find_gaps(panel: DataFrame) -> DataFrame:
    """Find ranges of missing months within each location's series. Row-based lags silently skip these gaps."""
    # The set holds distinct months, so it is bounded at 2,400 elements regardless of a location's row count.
    months_agg = {"months": f"sort_array(collect_set({month_index('time_period')}))"}
    return (
        panel.groupBy("location")
        .agg(*to_aliased_columns(months_agg))
        .selectExpr("location", "months", "posexplode(months) AS (at, month)")
        .selectExpr("location", "month", "get(months, at + 1) AS next_month")
        .where("next_month > month + 1")
        .selectExpr(
            "location",
            f"{format_period('month + 1')} AS gap_start",
            f"{format_period('next_month - 1')} AS gap_end",
            "next_month - month - 1 AS missing_months",
        )
    )


def check_request(future: DataFrame, history: DataFrame) -> DataFrame:
    """Report whether each requested location's history is missing, short or stale, or overlaps the forecast period."""
    last_month = f"max({month_index('time_period')})"
    history_stats_df = history.groupBy("location").agg(
        *to_aliased_columns({"known_rows": "count(*)", "last_month": last_month})
    )
    monthly_aggs = {
        "asked": "count(*)",
        "incomplete": "count_if(rainfall IS NULL OR mean_temperature IS NULL)",
    }
    requested_df = future.groupBy(
        "location", F.expr(f"{month_index('time_period')} AS month")
    ).agg(*to_aliased_columns(monthly_aggs))
    report_aggs = {
        "future_rows": "sum(asked)",
        "history_rows": "coalesce(known_rows, 0)",
        "first_future": format_period("min(month)"),
        "last_history": f"if(last_month IS NULL, NULL, {format_period('last_month')})",
        "gap_months": "if(min(month) <= last_month, 0, min(month) - last_month - 1)",
        "overlap_rows": "sum(if(month <= last_month, asked, 0))",
        "repeated_rows": "sum(asked - 1)",
        "incomplete_rows": "sum(incomplete)",
        "cold_start": f"coalesce(known_rows, 0) < {WARMUP_ROWS}",
    }
    joined_df = requested_df.join(history_stats_df, "location", "left")
    return (
        joined_df.groupBy(*history_stats_df.columns)
        .agg(*to_aliased_columns(report_aggs))
        .select("location", *report_aggs)
    )


def monthly_coverage(history: DataFrame) -> DataFrame:
    """Return each month's row count and approximate counts of reporting locations and locations with cases."""

    def approx_count_distinct(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {SKETCH_BITS}))"

    coverage_aggs = {
        "history_rows": "count(*)",
        "locations": approx_count_distinct("location"),
        "locations_with_cases": approx_count_distinct(
            f"if({TARGET} > 0, location, NULL)"
        ),
    }
    return history.groupBy("time_period").agg(*to_aliased_columns(coverage_aggs))
