"""Serialize formulas as expression trees, so they can be loaded with a model without executing stored code.

A formula is traced by calling it with symbolic inputs. The resulting tree is either a number or a list of the form
``[operation, *operands]``.
"""

import operator
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from panelcast.functions.arithmetic import SQL_BACKEND, Arithmetic, Term, Value

ExpressionTree = float | list

_INPUT = "input"
_OPERATORS = ("add", "sub", "mul", "neg", "lt", "le", "gt", "ge")


def _to_tree(operand: "_Recorded | float") -> ExpressionTree:
    return operand.tree if isinstance(operand, _Recorded) else float(operand)


def _make_recorder(operation: str, direction: int = 1) -> Callable[..., "_Recorded"]:
    return lambda *operands: _Recorded(
        [operation, *map(_to_tree, operands[::direction])]
    )


@dataclass(frozen=True)
class _Recorded:
    tree: ExpressionTree

    __add__, __sub__, __mul__, __neg__, __lt__, __le__, __gt__, __ge__ = map(
        _make_recorder, _OPERATORS
    )
    __radd__, __rsub__, __rmul__ = (
        _make_recorder(operation, -1) for operation in ("add", "sub", "mul")
    )

    def __bool__(self) -> bool:
        raise TypeError("A formula must choose with fn.where, not with if")


class _SymbolicInputs(dict):
    def __missing__(self, name: str) -> _Recorded:
        return _Recorded([_INPUT, name])


def record_formula(
    rule: Callable[[Mapping[str, Value], Arithmetic], Value],
) -> ExpressionTree | None:
    """Trace a rule into an expression tree.

    Return None if it uses anything other than the supported operators and ``Arithmetic`` functions.
    """
    try:
        return _to_tree(
            rule(
                _SymbolicInputs(), Arithmetic(*map(_make_recorder, Arithmetic._fields))
            )
        )
    except (AttributeError, TypeError):
        return None


def restore(tree: ExpressionTree) -> Callable[[Mapping[str, Value], Arithmetic], Value]:
    """Rebuild a rule from its tree, evaluating it once to fail fast on unknown operations or missing operands."""
    rule = partial(replay, tree)
    rule(defaultdict(lambda: Term("NULL")), SQL_BACKEND)
    return rule


def replay(tree: ExpressionTree, row: Mapping[str, Value], fn: Arithmetic) -> Value:
    """Evaluate an expression tree against ``row``."""
    if not isinstance(tree, list):
        return float(tree)
    operation, *operands = tree
    if operation == _INPUT:
        return row[operands[0]]
    operation_fn = (
        getattr(operator, operation)
        if operation in _OPERATORS
        else fn._asdict()[operation]
    )
    return operation_fn(*(replay(operand, row, fn) for operand in operands))
