"""Arithmetic that reads the same on table columns and on arrays.

Training evaluates feature formulas on the columns of a table. A recursive forecast evaluates the same formulas
inside its tasks, on arrays, because each step needs the prediction before it. A missing value is null in the first
case and NaN in the second.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelcast.functions.sql import double, quoted


def _make_sql_function(pattern: str) -> Callable[..., "Term"]:
    def apply(*operands: "Term | float") -> "Term":
        return Term(
            pattern.format(
                *(each if isinstance(each, Term) else double(each) for each in operands)
            )
        )

    return apply


@dataclass(frozen=True)
class Term:
    """SQL text that takes Python's ``+``, ``-``, ``*``, ``<`` and ``>``."""

    sql: str

    def __str__(self) -> str:
        return self.sql

    __add__, __radd__ = _make_sql_function("({0} + {1})"), _make_sql_function(
        "({1} + {0})"
    )
    __sub__, __rsub__ = _make_sql_function("({0} - {1})"), _make_sql_function(
        "({1} - {0})"
    )
    __mul__, __rmul__ = _make_sql_function("({0} * {1})"), _make_sql_function(
        "({1} * {0})"
    )
    __lt__, __le__ = _make_sql_function("({0} < {1})"), _make_sql_function(
        "({0} <= {1})"
    )
    __gt__, __ge__ = _make_sql_function("({0} > {1})"), _make_sql_function(
        "({0} >= {1})"
    )
    __neg__ = _make_sql_function("(-{0})")


def terms(names: Iterable[str], inside: str | None = None) -> dict[str, Term]:
    """Columns, or the fields of the struct column ``inside``, by name."""
    return {
        name: Term(f"{inside}.{quoted(name)}" if inside else quoted(name))
        for name in names
    }


Value = Term | np.ndarray


class Arithmetic(NamedTuple):
    """What a formula may use besides operators.

    ``divide(a, b)`` is missing where ``b`` is zero, ``fill(a, b)`` is ``b`` where ``a`` is missing,
    ``present(a)`` is 1 where ``a`` has a value and else 0, and ``where(test, a, b)`` picks per row.
    """

    sin: Callable[[Value], Value]
    cos: Callable[[Value], Value]
    sqrt: Callable[[Value], Value]
    log1p: Callable[[Value], Value]
    divide: Callable[[Value, Value], Value]
    fill: Callable[[Value, Value | float], Value]
    present: Callable[[Value], Value]
    where: Callable[[Value, Value | float, Value | float], Value]


SQL_BACKEND = Arithmetic(
    sin=_make_sql_function("sin({0})"),
    cos=_make_sql_function("cos({0})"),
    sqrt=_make_sql_function("nanvl(sqrt({0}), double(NULL))"),
    log1p=_make_sql_function("log1p({0})"),
    divide=_make_sql_function("try_divide({0}, {1})"),
    fill=_make_sql_function("coalesce({0}, {1})"),
    present=_make_sql_function("int({0} IS NOT NULL)"),
    where=_make_sql_function("if({0}, {1}, {2})"),
)

NUMPY_BACKEND = Arithmetic(
    sin=np.sin,
    cos=np.cos,
    sqrt=np.sqrt,
    log1p=lambda value: np.log1p(np.where(value > -1, value, np.nan)),
    divide=lambda top, bottom: top / np.where(bottom == 0, np.nan, bottom),
    fill=lambda value, fallback: np.where(np.isnan(value), fallback, value),
    present=lambda value: 1.0 - np.isnan(value),
    where=np.where,
)
