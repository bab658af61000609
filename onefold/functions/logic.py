"""Small combinators for building expressions from lists of rules."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown on an expensive column so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference,
    but cannot push one below a generator. Use this on only one column per `select`.
    """
    return F.explode_outer(F.array(value))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimals with integer arithmetic. Division by zero gives null."""
    hundredths = F.call_function(
        "div", numerator * 200 + denominator, F.nullif(denominator * 2, F.lit(0))
    )
    return hundredths / 100
