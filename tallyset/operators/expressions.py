"""Nested set expressions over labelled relations.

An expression is the label of a relation, or a tuple of ``"union"``, ``"intersection"`` or
``"difference"`` and two or more expressions: ``("difference", "A", ("union", "B", "C"))``.  A difference
takes every later operand from the first.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyset.operators.aggregates import key_columns
from tallyset.operators.tokenize import SIDE

Expression = str | tuple


def labels_in(expression: Expression) -> list[str]:
    """The relations that an expression names, each once."""
    if isinstance(expression, str):
        return [expression]
    return sorted({label for part in expression[1:] for label in labels_in(part)})


def _holds(expression: Expression, present: dict[str, Column]) -> Column:
    if isinstance(expression, str):
        return present[expression]
    operation, *parts = expression
    if len(parts) < 2:
        raise ValueError(f"{operation!r} needs at least two operands")
    first, *rest = [_holds(part, present) for part in parts]
    match operation:
        case "union":
            return reduce(or_, rest, first)
        case "intersection":
            return reduce(and_, rest, first)
        case "difference":
            return first & ~reduce(or_, rest)
    raise ValueError(f"unknown set operation {operation!r}")


def evaluate(tagged: DataFrame, expression: Expression, side: str = SIDE) -> DataFrame:
    """Distinct keys in the value of ``expression`` over the relations that ``side`` tells apart.

    However deep the expression, one keyed aggregate finds out which relations have each key.  A label
    without rows is the empty set.
    """
    keys, labels = key_columns(tagged, (side,)), labels_in(expression)
    flags = {label: f"_in_{i}" for i, label in enumerate(labels)}
    wanted = _holds(expression, {label: F.col(flag) for label, flag in flags.items()})
    found = tagged.where(F.col(side).isin(labels)).groupBy(*keys)
    return found.agg(*[F.bool_or(F.col(side) == label).alias(flag) for label, flag in flags.items()]).where(wanted).select(*keys)
