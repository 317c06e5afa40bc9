"""Customer lifetime value: expected future purchase months times the expected spend per purchase month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.customers.behaviour import registered_accounts
from tillhouse.functions.columns import zero_if_null, all_not_null
from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import timestamp_lit, months_apart
from tillhouse.learning.buying_patterns import (
    PATTERN_COLUMNS,
    Horizon,
    predict_activity,
)
from tillhouse.operators.lookup import lookup
from tillhouse.reports.lines import priced_lines
from tillhouse.storage.scratch import materialize

PRIOR_MONTHS = 3
"""Weight, in months, of the prior that shrinks each customer's monthly spend towards the median."""


def aggregate_monthly_spend(
    sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Sum net revenue per customer and purchase ``month``, where 0 is the ``as_of`` month and -1 the previous one.

    Lines without a date, or dated on or after ``as_of``, get a null month.
    """
    month = F.when(
        F.col("sales_date") < timestamp_lit(as_of),
        months_apart("sales_date", timestamp_lit(as_of)),
    )
    return (
        priced_lines(sales.filter(all_not_null("customer_id")), products)
        .groupBy("customer_id", month.alias("month"))
        .agg(zero_if_null(F.sum("net_revenue")).alias("spend"))
    )


def predict_lifetime_values(
    spend: DataFrame, customers: DataFrame, horizon: Horizon = Horizon()
) -> DataFrame:
    """Predict the lifetime value of every buyer and registered account from all purchases up to month 0.

    ``lifetime_value`` is the present value of all future net revenue; ``revenue_ahead`` is the net revenue over
    the short-term horizon. Month 0 is incomplete, so it counts towards ``revenue_to_date`` but not towards purchase
    patterns or average spend; customers who first bought in it are valued as new customers. Customers without a
    dated purchase get a value of 0.
    """
    histories = materialize(_summarize_purchase_history(spend))
    buyers = histories.filter(all_not_null(*PATTERN_COLUMNS))
    predictions = materialize(
        predict_activity(materialize(buyers.groupBy(*PATTERN_COLUMNS).count()), horizon)
    )
    total_spend = F.col("spent_in_whole_months")
    complete_months = F.col("whole_months")
    (median_spend,) = buyers.agg(
        zero_if_null(
            F.percentile_approx(safe_divide(total_spend, complete_months), 0.5)
        )
    ).first()
    smoothed_spend = F.greatest(
        (total_spend + PRIOR_MONTHS * median_spend) / (complete_months + PRIOR_MONTHS),
        F.lit(0.0),
    )
    return (
        lookup(histories, predictions, PATTERN_COLUMNS)
        .join(registered_accounts(customers), "customer_id", "full")
        .select(
            "customer_id",
            all_not_null("registered").alias("registered"),
            zero_if_null("active_months").alias("active_months"),
            zero_if_null("spent").alias("revenue_to_date"),
            F.col("still_active").alias("active_probability"),
            zero_if_null("months_ahead").alias("active_months_ahead"),
            zero_if_null(F.col("months_ahead") * smoothed_spend).alias("revenue_ahead"),
            zero_if_null(F.col("months_left") * smoothed_spend).alias("lifetime_value"),
        )
    )


def _summarize_purchase_history(spend: DataFrame) -> DataFrame:
    """Compute each buyer's totals and purchase pattern. The pattern is null without a dated purchase.

    Patterns only count months with at least one sale to any customer. Other months are not evidence of inactivity,
    for example the years between a bad timestamp from a till's clock and the first real sale.
    """
    month, months_ago = F.col("month"), F.col("ago")
    trading_months = spend.filter(month < 0).select("month").distinct()
    calendar = trading_months.withColumn(
        "ago", F.row_number().over(Window.orderBy(month.desc())) - 1
    )
    stats = (
        F.max(months_ago),
        F.greatest(F.count(months_ago) - 1, F.lit(0)),
        F.max(months_ago) - F.min(months_ago),
    )
    pattern = [
        F.when(F.count(month) > 0, zero_if_null(stat)).cast("int") for stat in stats
    ]
    return (
        lookup(spend, materialize(calendar), "month")
        .groupBy("customer_id")
        .agg(
            *(stat.alias(name) for name, stat in zip(PATTERN_COLUMNS, pattern)),
            F.count(month).cast("int").alias("active_months"),
            F.count(months_ago).alias("whole_months"),
            F.sum(F.when(all_not_null("month"), F.col("spend")))
            .cast("double")
            .alias("spent"),
            zero_if_null(F.sum(F.when(all_not_null("ago"), F.col("spend"))))
            .cast("double")
            .alias("spent_in_whole_months"),
        )
    )


def quality(
    spend: DataFrame, customers: DataFrame, holdout_months: int = 6
) -> DataFrame:
    """Backtest on the last ``holdout_months`` complete months, against a baseline that repeats the prior period."""
    month, actual = F.col("month"), F.col("actual")
    shifted_spend = spend.withColumn("month", month + holdout_months)
    period_totals = shifted_spend.groupBy("customer_id").agg(
        F.sum(
            F.when(month.between(0, holdout_months - 1), F.col("spend")).otherwise(0)
        ).alias("actual"),
        F.sum(
            F.when(month.between(-holdout_months, -1), F.col("spend")).otherwise(0)
        ).alias("baseline"),
    )
    return (
        predict_lifetime_values(
            shifted_spend.filter(month < 0),
            customers,
            Horizon(months_ahead=holdout_months),
        )
        .filter("active_months > 0")
        .join(period_totals, "customer_id")
        .agg(
            safe_divide(F.sum("revenue_ahead"), F.sum(actual)).alias(
                "predicted_to_actual"
            ),
            F.avg(F.abs(F.col("revenue_ahead") - actual)).alias("mean_error"),
            F.avg(F.abs(F.col("baseline") - actual).cast("double")).alias(
                "baseline_mean_error"
            ),
        )
    )
