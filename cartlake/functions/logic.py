"""Helpers for building conditional expressions from collections of columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = [F.when(conditions[name], name) for name in sorted(conditions)]
    return F.array_compact(F.array(*names).cast("array<string>"))


def case_when(selector: Column, branches: Mapping[str, Column]) -> Column:
    """Return the value of the branch whose key equals ``selector``, or null if none matches."""
    (first_key, first_value), *remaining_branches = branches.items()
    case_expr = F.when(selector == first_key, first_value)
    for key, value in remaining_branches:
        case_expr = case_expr.when(selector == key, value)
    return case_expr
