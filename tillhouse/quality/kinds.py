"""Built-in data quality checks. Only ``not_null`` treats a null as a failure."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.times import day_of
from tillhouse.operators.frames import Frames, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.operators.repeats import repeated_keys
from tillhouse.quality.checks import Check, register_batch_query, row_check, table_check


@row_check
def not_null(value: Column) -> Column:
    """Flag null values. Empty strings pass."""
    return value.isNull()


@row_check
def non_negative(value: Column) -> Column:
    """Flag negative values."""
    return value < 0


@row_check
def in_range(value: Column, low: float, high: float) -> Column:
    """Flag values outside the inclusive range from ``low`` to ``high``."""
    return ~value.between(low, high)


@row_check
def later_than(value: Column, other: str) -> Column:
    """Flag timestamps at or before the timestamp in the ``other`` column."""
    return value <= F.col(other)


@row_check
def by_day_of(value: Column, other: str) -> Column:
    """Flag values whose calendar date is after that of the ``other`` column."""
    return day_of(value) > day_of(other)


@table_check
def unique(rows: DataFrame, column: str, tables: Frames) -> DataFrame:
    """Return duplicate values with their row counts in ``occurrences``."""
    return repeated_keys(
        rows.filter(all_not_null(column)), [column], count_as="occurrences"
    )


@table_check
def relationships(
    rows: DataFrame, column: str, tables: Frames, parent: str, key: str
) -> DataFrame:
    """Return foreign keys with no matching ``key`` in the ``parent`` table. Each orphan row counts as a failure."""
    key_counts = (
        rows.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("failures"))
    )
    return key_counts.join(
        tables[parent].select(F.col(key).alias(column)).distinct(), column, "left_anti"
    )


@register_batch_query(unique)
def repeated_values(tables: Frames, checks: Mapping[int, Check]) -> DataFrame:
    """Return one failure per check and duplicate value. Columns of the same data type share one shuffle."""
    columns = {
        check_id: (check.table, check.column) for check_id, check in checks.items()
    }
    stacked_dfs = (
        _values(tables, columns, check_ids) for check_ids in _alike(tables, columns)
    )
    duplicate_dfs = (
        repeated_keys(df, ["number", "value"]).select("number") for df in stacked_dfs
    )
    return union_all(duplicate_dfs).withColumn("failures", F.lit(1))


@register_batch_query(relationships)
def orphan_values(tables: Frames, checks: Mapping[int, Check]) -> DataFrame:
    """Return each check's orphan keys as strings in ``value``, with their row counts. Each table is scanned once."""
    children = {
        check_id: (check.table, check.column) for check_id, check in checks.items()
    }
    parents = {
        check_id: (check.parameters["parent"], check.parameters["key"])
        for check_id, check in checks.items()
    }
    orphan_dfs = []
    for check_ids in _alike(tables, children, parents):
        child_keys = _values(tables, children, check_ids).withColumn(
            "is_child", F.lit(True)
        )
        parent_keys = _values(tables, parents, check_ids).withColumn(
            "is_child", F.lit(False)
        )
        aggs = F.count("*").alias("failures"), F.bool_and("is_child").alias("is_orphan")
        orphans = (
            child_keys.union(parent_keys)
            .groupBy("number", "value")
            .agg(*aggs)
            .filter("is_orphan")
        )
        orphan_dfs.append(
            orphans.selectExpr("number", "string(value) AS value", "failures")
        )
    return union_all(orphan_dfs)


def _alike(
    tables: Frames, *column_maps: Mapping[int, tuple[str, str]]
) -> Iterable[list[int]]:
    """Group check IDs by the data types of their columns, so that each group's values can be unioned."""
    groups = defaultdict(list)
    for check_id in column_maps[0]:
        columns = (column_map[check_id] for column_map in column_maps)
        groups[
            tuple(
                tables[table].select(column).dtypes[0][1] for table, column in columns
            )
        ].append(check_id)
    return groups.values()


def _values(
    tables: Frames, columns: Mapping[int, tuple[str, str]], check_ids: Iterable[int]
) -> DataFrame:
    """Unpivot the checked columns into ``number`` (check ID) and non-null ``value``, with one scan per table."""
    structs = defaultdict(list)
    for check_id in check_ids:
        table, column = columns[check_id]
        structs[table].append(
            F.struct(F.lit(check_id).alias("number"), F.col(column).alias("value"))
        )
    stacked = union_all(
        tables[table].select(F.inline(F.array(*exprs)))
        for table, exprs in structs.items()
    )
    return stacked.filter(all_not_null("value"))


@table_check
def determines(
    rows: DataFrame, column: str, tables: Frames, dependent: str
) -> DataFrame:
    """Return values that violate the functional dependency by mapping to multiple ``dependent`` values."""
    ranges = rows.groupBy(column).agg(
        F.min(dependent).alias("lowest"), F.max(dependent).alias("highest")
    )
    return ranges.filter(all_not_null(column)).filter("lowest < highest")


@table_check
def not_before_parent(
    rows: DataFrame,
    column: str,
    tables: Frames,
    via: str,
    parent: str,
    key: str,
    start: str,
) -> DataFrame:
    """Return rows that predate the earliest ``start`` of their ``parent`` rows, joining ``via`` to ``key``."""
    parent_starts = (
        tables[parent]
        .groupBy(F.col(key).alias(via))
        .agg(F.min(start).alias("parent_start"))
    )
    return lookup(rows, parent_starts, via, "inner").filter(
        F.col(column) < F.col("parent_start")
    )
