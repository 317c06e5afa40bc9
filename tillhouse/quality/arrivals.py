"""Sales feed monitoring: daily volume anomalies and monthly completeness under late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import month_of

BASELINE_WEEKS = 4
ANOMALY_FACTOR = 2
ARRIVAL_LAG_DAYS = (1, 7, 30, 90)


def compute_delivery_volumes(sales: DataFrame, today: date) -> DataFrame:
    """Compare each day's ``row_count`` with its baseline, from the first load through yesterday.

    The baseline is the median for the same weekday over the previous four weeks. A day is missing if it has no
    rows, low below half the baseline and high above twice the baseline. A stale feed shows trailing missing days.
    """
    day = F.col("load_date")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    next_load_date = F.coalesce(F.lead(day).over(Window.orderBy(day)), F.lit(today))
    daily_counts = (
        sales.filter(day < today)
        .groupBy(day)
        .count()
        .withColumn("covers", F.sequence(day, F.date_sub(next_load_date, 1)))
        .select(F.posexplode("covers").alias("days_after", "load_date"), "count")
        .select(
            day,
            F.when(F.col("days_after") == 0, F.col("count"))
            .otherwise(0)
            .alias("row_count"),
        )
    )
    baseline_window = (
        Window.partitionBy(F.weekday(day)).orderBy(day).rowsBetween(-BASELINE_WEEKS, -1)
    )
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("usual")
    )
    return daily_counts.withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(baseline_window)
    ).withColumn("verdict", status)


def compute_month_completeness(sales: DataFrame, today: date) -> DataFrame:
    """Compute the share of each sales month's rows to date that were loaded within 1, 7, 30 and 90 days of month end.

    This shows how long after month end the figures can be considered final. A share is null until its lag
    period has fully elapsed.
    """
    arrival_lag = F.datediff("load_date", F.last_day("sales_date"))
    days_elapsed = F.datediff(F.lit(today), F.last_day("sales_month"))
    shares = {
        days: F.when(days_elapsed > days, safe_divide(f"within_{days}d", "row_count"))
        for days in ARRIVAL_LAG_DAYS
    }
    return (
        sales.filter(all_not_null("sales_date"))
        .groupBy(month_of("sales_date").alias("sales_month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(arrival_lag <= days).alias(f"within_{days}d")
                for days in ARRIVAL_LAG_DAYS
            ),
            F.max("load_date").alias("last_changed"),
        )
        .select(
            "sales_month",
            "row_count",
            *(share.alias(f"share_after_{days}d") for days, share in shares.items()),
            "last_changed",
        )
    )
