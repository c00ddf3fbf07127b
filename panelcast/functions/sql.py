"""Helpers for quoting identifiers and building literals in Spark SQL expressions."""

import json
import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks if it came from a file header."""
    if "${" in name:
        raise ValueError(f"Spark would expand a variable in the column name {name!r}")
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped string literal that is also safe from Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float | None) -> str:
    """Return a full-precision double literal. Spark would parse a bare ``1.5`` as a decimal."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def struct(fields: Mapping[str, str] | Iterable[str]) -> str:
    """Build a struct from named expressions or column names."""
    field_exprs = (
        fields
        if isinstance(fields, Mapping)
        else {name: quoted(name) for name in fields}
    )
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in field_exprs.items())
        + ")"
    )


def inline(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that explodes each input row into one row per record of expressions."""
    return f"inline(array({', '.join(map(struct, records))}))"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named expressions to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{value} AS {quoted(name)}") for name, value in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original input columns."""
    return df.withColumns(
        {name: F.expr(str(value)) for name, value in expressions.items()}
    )


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Encode nested lists and dictionaries as a single literal. ``lit`` would build an expression for every element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
