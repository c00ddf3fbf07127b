"""Mergeable count, mean and variance statistics, so that no single task has to process a whole series."""

from collections.abc import Mapping
from typing import NamedTuple

from panelcast.functions.arithmetic import Arithmetic, Term, Value


def moment_column_names(measure: str) -> tuple[str, str, str]:
    """Return the names of the three columns that hold a measure's moments."""
    return f"{measure}__size", f"{measure}__total", f"{measure}__scatter"


class Moments(NamedTuple):
    """The count (``size``), sum (``total``) and sum of squared deviations from the mean (``scatter``).

    Merging uses the parallel variance algorithm of Chan, Golub and LeVeque (1979). Unlike a naive sum of squares, it is
    numerically stable for large, nearly constant values.
    """

    size: Value
    total: Value
    scatter: Value

    @classmethod
    def read(cls, row: Mapping[str, Value], measure: str) -> "Moments":
        """Read a measure's moments from ``row``."""
        return cls(*(row[name] for name in moment_column_names(measure)))

    @classmethod
    def of_value(cls, value: Value, fn: Arithmetic) -> "Moments":
        """Return the moments of a single value, which may be missing."""
        return cls(fn.present(value), fn.fill(value, 0.0), 0.0)

    def named(self, measure: str) -> dict[str, Value]:
        """Return the moments keyed by column name."""
        return dict(zip(moment_column_names(measure), self))

    def mean(self, fn: Arithmetic) -> Value:
        """Return the mean, or a missing value if the count is zero."""
        return fn.divide(self.total, self.size)

    def std(self, fn: Arithmetic) -> Value:
        """Return the sample standard deviation, or 0 if there are fewer than two values."""
        return fn.where(
            self.size > 1, fn.sqrt(fn.divide(self.scatter, self.size - 1)), 0.0
        )

    def scatter_between(self, other: "Moments", fn: Arithmetic) -> Value:
        """Return the between-group sum of squares, which accounts for the difference in means when merging."""
        delta = self.mean(fn) - other.mean(fn)
        return fn.fill(
            delta * delta * self.size * fn.divide(other.size, self.size + other.size),
            0.0,
        )

    def merge(self, other: "Moments", fn: Arithmetic) -> "Moments":
        """Return the combined moments of both groups."""
        scatter = self.scatter + other.scatter + self.scatter_between(other, fn)
        return Moments(self.size + other.size, self.total + other.total, scatter)


def moments_from_columns(measure: str) -> Moments:
    """Return a measure's moments as references to the columns named by ``moment_column_names``."""
    return Moments(*map(Term, moment_column_names(measure)))


def aggregate_moments(measure: str, over_clause: str = "") -> Moments:
    """Aggregate the moments of a column's non-null values, per group or over the window in ``over_clause``."""
    count_expr = f"count({measure}) {over_clause}"
    sum_expr = f"coalesce(sum({measure}) {over_clause}, 0D)"
    return Moments(
        Term(count_expr),
        Term(sum_expr),
        Term(f"coalesce(var_pop({measure}) {over_clause} * {count_expr}, 0D)"),
    )
