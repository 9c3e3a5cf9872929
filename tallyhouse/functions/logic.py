"""Boolean expression helpers for SQL three-valued logic."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when


def is_true(condition: Column) -> Column:
    """Return whether the condition is true, treating null as false like a filter does."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions don't match."""
    case_expr = when(lit(False), "")
    for label, condition in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def matching_labels(cases: Iterable[tuple[Column | str, Column]]) -> Column:
    """Return an array with the labels of all true conditions."""
    return array_compact(array(*(when(condition, label) for label, condition in cases)))
