"""Sales force performance reports. Sales are aggregated per sales person before joining to employee records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null
from tillhouse.functions.money import multiply_amount, safe_divide
from tillhouse.functions.text import gender_name
from tillhouse.functions.times import completed_years
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.reports.lines import priced_lines
from tillhouse.storage.scratch import materialize

AGE_BAND_YEARS = 10
TENURE_BAND_YEARS = 5


def _aggregate_by_sales_person(sales: DataFrame, products: DataFrame) -> DataFrame:
    return (
        priced_lines(sales, products)
        .groupBy(F.col("sales_person_id").alias("employee_id"))
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("transaction_number").alias("invoices"),
            F.sum("net_revenue").alias("net"),
        )
    )


def sales_force_profile(
    sales: DataFrame, products: DataFrame, employees: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate headcount, lines and revenue separately by gender, age band and tenure band."""

    def bucket_years_since(date_column: str, band_years: int) -> Column:
        return (
            F.floor(completed_years(date_column, as_of) / band_years) * band_years
        ).cast("string")

    bands = {
        "gender": gender_name("gender"),
        "age": bucket_years_since("birth_date", AGE_BAND_YEARS),
        "tenure": bucket_years_since("hire_date", TENURE_BAND_YEARS),
    }
    employee_bands = (
        employees.withColumns(bands)
        .groupBy("employee_id", *bands)
        .agg(F.count("*").alias("copies"))
    )
    return (
        _aggregate_by_sales_person(sales, products)
        .join(employee_bands, "employee_id")
        .unpivot(
            ["employee_id", "copies", "lines", "net"], list(bands), "breakdown", "band"
        )
        .groupBy("breakdown", "band")
        .agg(
            F.count_distinct("employee_id").alias("sales_people"),
            F.sum(F.col("lines") * F.col("copies")).alias("line_count"),
            F.sum(multiply_amount("net", "copies")).alias("net_revenue"),
        )
        .withColumn("net_per_person", safe_divide("net_revenue", "sales_people"))
    )


def country_ranking(
    sales: DataFrame, products: DataFrame, employees: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute each sales person's net revenue rank and share within their country. Ties share a rank."""
    employee_countries = (
        lookup(employees.select("employee_id", "city_id"), locations, "city_id")
        .groupBy("employee_id", "country_name")
        .agg(F.count("*").alias("copies"))
    )
    # A struct join key is null-safe, so rows with a null country still match.
    join_key = F.struct(
        "country_name", zero_if_null(multiply_amount("net", "copies")).alias("net")
    )
    sales_people = materialize(
        _aggregate_by_sales_person(sales, products)
        .join(employee_countries, "employee_id")
        .select("employee_id", "invoices", join_key.alias("standing"))
    )
    tie_counts = sales_people.groupBy("standing").count().select("*", "standing.*")
    ranked = with_running_totals(
        tie_counts,
        ["country_name"],
        [F.desc("net")],
        people=F.col("count"),
        revenue=multiply_amount("net", "count"),
    )
    return lookup(sales_people, ranked, "standing", "inner").select(
        F.col("country_name").alias("sales_person_country"),
        F.col("employee_id").alias("sales_person_id"),
        "invoices",
        F.col("net").alias("net_revenue"),
        (F.col("people_before") + 1).alias("country_rank"),
        safe_divide("net", "revenue_total").alias("country_share"),
    )
