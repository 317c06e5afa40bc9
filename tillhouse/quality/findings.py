"""Report the raw rows and ids that cause check failures, so they can be fixed at the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, all_not_null
from tillhouse.operators.frames import Frames, union_all
from tillhouse.quality.checks import Check, condition_of
from tillhouse.quality.declared import get_raw_row_checks
from tillhouse.quality.kinds import orphan_values
from tillhouse.sources.schemas import FEEDS, FOREIGN_KEYS


def find_duplicate_ids(raw: Frames) -> DataFrame:
    """Return the duplicate ids in each raw table. ``versions`` is 1 if the rows are exact duplicates."""
    versions = union_all(
        raw[feed.table]
        .filter(all_not_null(feed.key))
        .groupBy(*feed.columns)
        .count()
        .select(
            F.lit(feed.table).alias("table_name"),
            F.col(feed.key).alias("repeated_id"),
            "count",
        )
        for feed in FEEDS
    )
    versions_by_id = versions.groupBy("table_name", "repeated_id")
    return versions_by_id.agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("versions")
    ).filter("occurrences > 1")


def find_missing_values(raw: Frames) -> DataFrame:
    """Return one row for each null in a required raw column."""
    return _find_failing_values(raw, "not_null", value_type="string").drop("bad_value")


def find_negative_values(raw: Frames) -> DataFrame:
    """Return one row for each negative value in a raw column that must be non-negative."""
    return _find_failing_values(raw, "non_negative", value_type="decimal(18,4)")


def _find_failing_values(raw: Frames, kind: str, value_type: str) -> DataFrame:
    """Apply the staging layer's row checks of one kind to the raw tables, with one scan per table."""

    def build_result_struct(check: Check) -> Column:
        name = F.lit(check.column)
        value = F.col(check.column).cast(value_type)
        return F.struct(
            condition_of(check).alias("fails"),
            name.alias("column_name"),
            value.alias("bad_value"),
        )

    failure_dfs = []
    for feed in FEEDS:
        if checks := [
            check for check in get_raw_row_checks(feed) if check.kind == kind
        ]:
            failing_df = raw[feed.table].filter(any_of(map(condition_of, checks)))
            results = F.inline(F.array(*map(build_result_struct, checks)))
            failure_dfs.append(
                failing_df.select(
                    F.lit(feed.table).alias("table_name"),
                    F.col(feed.key).alias("row_id"),
                    results,
                )
            )
    return (
        union_all(failure_dfs)
        .filter("fails")
        .select("table_name", "column_name", "row_id", "bad_value")
    )


def find_orphan_ids(raw: Frames) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the number of rows that reference it."""
    checks = [
        Check(
            fk.child.table,
            "relationships",
            fk.column,
            {"parent": fk.parent.table, "key": fk.parent.key},
        )
        for fk in FOREIGN_KEYS
    ]

    def get_check_label(labels: list[str]) -> Column:
        return F.get(F.lit(labels), "number")

    return orphan_values(raw, dict(enumerate(checks))).select(
        get_check_label([check.table for check in checks]).alias("child_table"),
        get_check_label([check.column for check in checks]).alias("column_name"),
        F.col("value").cast("bigint").alias("missing_id"),
        get_check_label([check.parameters["parent"] for check in checks]).alias(
            "parent_table"
        ),
        F.col("failures").alias("child_rows"),
    )
