"""As-of (point-in-time) join: match each event to the version of its key that was valid at the event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null, all_not_null
from tillhouse.operators.lookup import lookup

SHORT_HISTORY_MAX_VERSIONS = 32


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each event to its key's latest version with ``since`` at or before ``at``.

    ``versions`` has one row per key and ``since``; a null ``since`` means an unbounded start. Each event is
    returned exactly once, with null version columns if its timestamp is null or no version is in effect yet.

    Events are never sorted or grouped by key: they are joined to the versions' validity intervals. A long history
    is first split into buckets sized by the square root of its length, so that an event is compared with its
    key's buckets and the versions in one bucket, rather than with every version.
    """
    version_window = Window.partitionBy(key).orderBy(since)
    intervals = versions.filter(all_not_null(key)).select(
        "*",
        F.lead(since).over(version_window).alias("_until"),
        F.floor(
            F.sqrt(F.row_number().over(version_window) / SHORT_HISTORY_MAX_VERSIONS)
        ).alias("_chapter"),
    )
    later_buckets = (
        intervals.filter("_chapter > 0")
        .groupBy(key, "_chapter")
        .agg(F.min(since).alias(since), F.max_by("_until", since).alias("_until"))
    )
    event_time = F.col(at)
    has_started = F.isnull(since) | (F.col(since) <= event_time)
    in_interval = (
        event_time.isNotNull()
        & has_started
        & (F.isnull("_until") | (event_time < F.col("_until")))
    )
    bucketed_events = lookup(events, later_buckets, key, where=in_interval).select(
        *events.columns, zero_if_null("_chapter").alias("_chapter")
    )
    return lookup(
        bucketed_events, intervals, [key, "_chapter"], where=in_interval
    ).drop("_chapter", "_until")
