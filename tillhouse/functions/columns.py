"""Helpers for composing column expressions."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(col, F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the file scan."""
    return reduce(and_, map(F.isnotnull, names))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested array or struct literal from lists and dicts, which ``lit`` doesn't support."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def search_floor(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array for the greatest element <= ``value``. Return null if there is none."""

    def advance_offset(offset: Column, exponent: Column) -> Column:
        next_offset = offset + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_offset - 1) <= value, next_offset
        ).otherwise(offset)

    exponents = F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0))
    return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance_offset) - 1)
