"""Sales trend reports. Window functions run on monthly or yearly aggregates, which stay small at any sales volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null, sum_columns
from tillhouse.functions.money import subtract_amounts, safe_divide
from tillhouse.functions.times import month_of, year_of
from tillhouse.models.staging import SALES_DATE_STATUS
from tillhouse.reports.lines import priced_lines, priced_totals


def monthly_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue by calendar month, with month-over-month growth and a year-to-date total."""
    monthly_totals = (
        priced_totals(
            sales.filter(all_not_null("sales_date")),
            products,
            month_of("sales_date").alias("sales_month"),
        )
        .groupBy("sales_month")
        .agg(*sum_columns("line_count", "units", "gross_revenue", "net_revenue"))
    )
    year_to_date = F.sum("net_revenue").over(
        Window.partitionBy(F.year("sales_month")).orderBy("sales_month")
    )
    return _with_growth(monthly_totals, "sales_month", months_long=1).withColumn(
        "year_to_date_net", year_to_date
    )


def yearly_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate invoices, customers and revenue by calendar year, with year-over-year growth."""
    yearly_totals = (
        priced_lines(sales.filter(all_not_null("sales_date")), products)
        .groupBy(year_of("sales_date").alias("sales_year"))
        .agg(
            F.count_distinct("transaction_number").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("quantity").alias("units"),
            *sum_columns("net_revenue"),
        )
    )
    return _with_growth(yearly_totals, "sales_year", months_long=12).drop(
        "previous_net"
    )


def _with_growth(
    period_totals: DataFrame, period_column: str, months_long: int
) -> DataFrame:
    window = Window.orderBy(period_column)
    is_consecutive = F.add_months(
        F.lag(period_column).over(window), months_long
    ) == F.col(period_column)
    with_previous = period_totals.withColumn(
        "previous_net", F.when(is_consecutive, F.lag("net_revenue").over(window))
    )
    return with_previous.withColumn(
        "growth",
        safe_divide(subtract_amounts("net_revenue", "previous_net"), "previous_net"),
    )


def undated_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Break down each load month's lines and revenue by whether they have a sales date."""
    month_window = Window.partitionBy("load_month")
    return (
        priced_totals(
            sales,
            products,
            month_of("load_date").alias("load_month"),
            F.expr(SALES_DATE_STATUS),
        )
        .groupBy("load_month", "sales_date_status")
        .agg(*sum_columns("line_count", "net_revenue"))
        .select(
            "*",
            safe_divide("line_count", F.sum("line_count").over(month_window)).alias(
                "line_share"
            ),
            safe_divide("net_revenue", F.sum("net_revenue").over(month_window)).alias(
                "net_share"
            ),
        )
    )


def trading_hours(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines, invoices and revenue by ISO weekday (1 is Monday) and local hour at the point of sale."""
    return (
        priced_lines(sales.filter(all_not_null("sales_date")), products)
        .groupBy(
            (F.weekday("sales_date") + 1).alias("iso_weekday"),
            F.hour("sales_date").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_number").alias("invoices"),
            *sum_columns("net_revenue"),
        )
    )
