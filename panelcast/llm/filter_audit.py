"""Audit how the filters of a cleaning pipeline overlap, and what each removes at every step of every ordering.

The corpus is scanned once and aggregated into counts per bitmask of failed filters. These give the number of rows each
*coalition* (subset) of filters would remove. Every step count is a difference between two coalitions, and a filter's
contribution, its Shapley value, is the kernel-weighted least-squares fit to all coalitions (Charnes et al. 1988).
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import nested_literal

# Bounded because each group's coalition table is stored in one row, and the orderings are a literal in the query plan.
MAX_FILTERS = 10
MAX_ORDERS = 5040

AUDIT_COLUMNS = (
    "part",
    "filter_order",
    "step",
    "filter",
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "shapley",
)

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, number: int, before: int>>"


def audit_filters(
    rows: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column | None = None,
    tallies: Mapping[str, Column] | None = None,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = " > ",
) -> DataFrame:
    """Return one row of counts per ``group_key`` value (``part``), filter ordering and ``step``, including zeros.

    ``fail_conditions`` maps each filter name to its failure condition. ``orders`` defaults to all permutations;
    ``filter_order`` joins the names with ``separator``. For each step's ``filter``, the output counts the group's rows
    that are ``kept`` after it, ``removed`` by it, ``redundant`` (fail it but were removed earlier) and ``unique_fails``
    (fail only this filter). Each entry in ``tallies`` adds a column counting the removed rows that meet its condition.
    ``shapley`` is the filter's removals summed over all permutations: its Shapley value times the number of
    permutations, which is always an integer.

    Null conditions are treated as false, and a null key forms its own group. Duplicate rows are all counted. Only the
    given expressions are read, so other columns may have any name. Empty input produces empty output.
    """
    names, tallies = list(fail_conditions), dict(tallies or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"Need 1 to {MAX_FILTERS} filters")
    if collisions := set(tallies) & set(AUDIT_COLUMNS):
        raise ValueError(f"A tally cannot be called {', '.join(sorted(collisions))}")
    steps = nested_literal(
        _enumerate_steps(
            names, permutations(names) if orders is None else orders, separator
        ),
        _STEPS_SCHEMA,
    )
    coalitions = _build_coalition_table(
        rows,
        list(fail_conditions.values()),
        F.lit("") if group_key is None else group_key,
        list(tallies.values()),
    )

    def removed_by(coalition: Column, metric_idx: int = 0) -> Column:
        return F.col("removals")[coalition][metric_idx]

    def compute_shapley(weights: Column) -> Column:
        terms = F.transform(
            weights, lambda weight, coalition: weight * removed_by(coalition)
        )
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term)

    shapley_values = F.transform(
        nested_literal(shapley_weights(len(names)), "array<array<bigint>>"),
        compute_shapley,
    )
    filter_bit = F.expr("shiftleft(1, number)")
    prior_mask = F.col("before")
    full_mask = F.lit(2 ** len(names) - 1)

    def removed_at_step(metric_idx: int = 0) -> Column:
        return removed_by(prior_mask + filter_bit, metric_idx) - removed_by(
            prior_mask, metric_idx
        )

    return (
        coalitions.select("*", shapley_values.alias("shares"))
        .select("*", F.inline(steps))
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("total") - removed_by(prior_mask + filter_bit)).alias("kept"),
            removed_at_step().alias("removed"),
            (removed_by(filter_bit) - removed_at_step()).alias("redundant"),
            (removed_by(full_mask) - removed_by(full_mask - filter_bit)).alias(
                "unique_fails"
            ),
            *(
                removed_at_step(metric_idx).alias(name)
                for metric_idx, name in enumerate(tallies, 1)
            ),
            F.col("shares")[F.col("number")].alias("shapley"),
            "filter",
        )
    )


def shapley_weights(num_filters: int) -> list[list[int]]:
    """Return, per filter, each coalition's weight in its Shapley value, scaled by ``num_filters`` factorial.

    Shapley values minimise the kernel-weighted squared error of their sums over all proper coalitions, subject to
    summing to the total removed by all filters. The normal equations with that constraint's Lagrange multiplier are
    linear in the removals, so they are solved once, in rational arithmetic, with one right-hand side per coalition.
    """
    full_mask = 2**num_filters - 1
    system = [
        [Fraction(0)] * (num_filters + 1 + full_mask + 1)
        for _ in range(num_filters + 1)
    ]
    for coalition in range(1, full_mask):
        members = [
            filter_idx
            for filter_idx in range(num_filters)
            if coalition >> filter_idx & 1
        ]
        kernel = Fraction(
            num_filters - 1,
            comb(num_filters, len(members))
            * len(members)
            * (num_filters - len(members)),
        )
        for member in members:
            for column in (*members, num_filters + 1 + coalition):
                system[member][column] += kernel
    for filter_idx in range(num_filters):
        system[filter_idx][num_filters] = system[num_filters][filter_idx] = Fraction(1)
    system[num_filters][-1] = Fraction(1)
    return [
        [int(weight * factorial(num_filters)) for weight in row]
        for row in _solve_linear_system(system)[:num_filters]
    ]


def _solve_linear_system(system: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a square system, augmented with its right-hand sides, by Gauss-Jordan elimination."""
    size = len(system)
    for column in range(size):
        pivot = next(row for row in range(column, size) if system[row][column])
        pivot_row = [entry / system[pivot][column] for entry in system[pivot]]
        system[pivot] = system[column]
        system = [
            [
                entry - row[column] * pivot_entry
                for entry, pivot_entry in zip(row, pivot_row)
            ]
            for row in system
        ]
        system[column] = pivot_row
    return [row[size:] for row in system]


def _build_coalition_table(
    rows: DataFrame,
    fail_conditions: Sequence[Column],
    group_key: Column,
    tallies: Sequence[Column],
) -> DataFrame:
    """Return each group's ``total`` row count and its ``removals`` by coalition: overall first, then per tally."""
    fail_mask = sum(
        F.when(condition, 1 << filter_idx).otherwise(0)
        for filter_idx, condition in enumerate(fail_conditions)
    )
    counts = F.array(F.count("*"), *map(F.count_if, tallies)).alias("counts")
    mask_counts = rows.groupBy(group_key.alias("part"), fail_mask.alias("pattern")).agg(
        counts
    )
    exploded = mask_counts.withColumn(
        "coalition",
        F.explode(F.sequence(F.lit(0), F.lit(2 ** len(fail_conditions) - 1))),
    )
    removed = (
        F.expr(f"sum(IF(pattern & coalition != 0, counts[{metric_idx}], 0))")
        for metric_idx in range(len(tallies) + 1)
    )
    coalitions = exploded.groupBy("part", "coalition").agg(
        F.array(*removed).alias("removed"), F.expr("sum(counts[0]) AS total")
    )
    sorted_coalitions = F.sort_array(F.collect_list(F.struct("coalition", "removed")))
    return coalitions.groupBy("part").agg(
        F.max("total").alias("total"), sorted_coalitions["removed"].alias("removals")
    )


def _enumerate_steps(
    names: list[str], orders: Iterable[Sequence[str]], separator: str
) -> list[dict]:
    """List the steps of each ordering, with the filter index (``number``) and bitmask of prior filters (``before``)."""
    steps = []
    for order_count, order in enumerate(orders, 1):
        if sorted(order) != sorted(names):
            raise ValueError(f"The order {list(order)} does not name each filter once")
        if order_count > MAX_ORDERS:
            raise ValueError(
                f"Over {MAX_ORDERS} orders cannot be listed; name the ones needed"
            )
        filter_indices = [names.index(name) for name in order]
        prior_masks = accumulate(
            (1 << filter_idx for filter_idx in filter_indices), initial=0
        )
        steps += [
            {
                "filter_order": separator.join(order),
                "step": step,
                "filter": name,
                "number": filter_idx,
                "before": prior_mask,
            }
            for step, (name, filter_idx, prior_mask) in enumerate(
                zip(order, filter_indices, prior_masks), 1
            )
        ]
    return steps
