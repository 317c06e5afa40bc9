"""Declare and run data quality checks.

A ``Check`` is plain data that binds a check kind to a table, a column and parameters. A kind is a
function that identifies failures, registered under its own name by ``@row_check`` or ``@table_check``.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, sum_columns
from tillhouse.operators.frames import Frames, create_literal_df, union_all

_ROW_CHECKS: dict[str, Callable[..., Column]] = {}
_TABLE_CHECKS: dict[str, Callable[..., DataFrame]] = {}
_BATCH_QUERIES: dict[str, Callable[..., DataFrame]] = {}


@dataclass(frozen=True)
class Check:
    """An assertion about a table. ``name`` labels it in the results and defaults to ``kind``."""

    table: str
    kind: str
    column: str
    parameters: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None


class ChecksFailed(Exception):
    """Raised when at least one check fails."""


def row_check(condition: Callable[..., Column]) -> Callable[..., Column]:
    """Register ``condition(value, **parameters)``, a predicate on the checked column that is true for failing rows."""
    _ROW_CHECKS[_validate_new_kind(condition)] = condition
    return condition


def table_check(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register ``query(df, column, tables, **parameters)``, which returns the failing rows.

    Each returned row counts as one failure, unless a ``failures`` column gives its failure count.
    """
    _TABLE_CHECKS[_validate_new_kind(query)] = query
    return query


def register_batch_query(kind: Callable[..., DataFrame]) -> Callable:
    """Register ``query(tables, checks)`` as a cheaper, batched way to run table checks of the same kind.

    The query receives the checks keyed by index, and returns rows with a check's index (``number``) and a
    partial ``failures`` count.
    """
    return lambda query: _BATCH_QUERIES.setdefault(kind.__name__, query)


def _validate_new_kind(function: Callable) -> str:
    if function.__name__ in _ROW_CHECKS or function.__name__ in _TABLE_CHECKS:
        raise ValueError(f"there already is a kind of check called {function.__name__}")
    return function.__name__


def is_row_check(check: Check) -> bool:
    """Return whether the check evaluates each row independently."""
    return check.kind in _ROW_CHECKS


def condition_of(check: Check) -> Column:
    """Return the predicate that matches the rows failing a row check."""
    return _ROW_CHECKS[check.kind](F.col(check.column), **check.parameters)


def failing_rows(tables: Frames, check: Check) -> DataFrame:
    """Return the rows that fail a check, or an empty DataFrame if it passes."""
    df = tables[check.table]
    if is_row_check(check):
        return df.filter(condition_of(check))
    if check.kind in _TABLE_CHECKS:
        return _TABLE_CHECKS[check.kind](df, check.column, tables, **check.parameters)
    raise ValueError(
        f"unknown kind of check {check.kind!r}; known: {sorted([*_ROW_CHECKS, *_TABLE_CHECKS])}"
    )


def run_checks(tables: Frames, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``model``, ``check_name``, ``column_name``, ``failures`` and ``passed``.

    All checks run as one query. A table's row checks share a single scan, as do its relationship checks.
    """
    if not checks:
        raise ValueError("no checks were given")
    conditions_by_table = defaultdict(dict)
    batches = defaultdict(dict)
    failure_dfs = []
    for index, check in enumerate(checks):
        if is_row_check(check):
            conditions_by_table[check.table][index] = condition_of(check)
        elif check.kind in _BATCH_QUERIES:
            batches[check.kind][index] = check
        else:
            failure_dfs.append(
                _table_check_failures(failing_rows(tables, check), index)
            )
    failure_dfs.extend(
        _row_check_failures(tables[table], conditions)
        for table, conditions in conditions_by_table.items()
    )
    failure_dfs.extend(
        _BATCH_QUERIES[kind](tables, batch).select("number", "failures")
        for kind, batch in batches.items()
    )
    totals = union_all(failure_dfs).groupBy("number").agg(*sum_columns("failures"))
    labels = create_literal_df(
        totals.sparkSession,
        [
            (index, check.table, check.name or check.kind, check.column)
            for index, check in enumerate(checks)
        ],
        "number int, model string, check_name string, column_name string",
    )
    return (
        labels.join(totals, "number", "left")
        .drop("number")
        .fillna(0)
        .withColumn("passed", F.col("failures") == 0)
    )


def _table_check_failures(failing_df: DataFrame, index: int) -> DataFrame:
    failure_count = F.col("failures") if "failures" in failing_df.columns else F.lit(1)
    return failing_df.select(
        F.lit(index).alias("number"), failure_count.alias("failures")
    )


def _row_check_failures(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    """Evaluate row checks in one scan. Predicate pushdown uses Parquet statistics to skip row groups with no failures."""
    failed_index = F.explode(
        F.array(*(F.when(condition, index) for index, condition in conditions.items()))
    )
    return df.filter(any_of(conditions.values())).select(
        failed_index.alias("number"), F.lit(1).alias("failures")
    )


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in the results of ``run_checks`` passed."""
    return results.filter("NOT passed").isEmpty()


def raise_on_failure(results: DataFrame) -> None:
    """Raise ``ChecksFailed`` listing the failed checks, if there are any."""
    if failed_checks := results.filter("NOT passed").collect():
        raise ChecksFailed(
            "; ".join(
                f"{row.model}.{row.column_name} {row.check_name}: {row.failures}"
                for row in failed_checks
            )
        )
