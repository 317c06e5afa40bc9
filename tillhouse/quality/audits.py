"""Audits that measure the impact of raw data quality issues on the marts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, zero_if_null, all_not_null, sum_columns
from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.frames import Frames, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.reports.lines import priced_lines
from tillhouse.storage.scratch import materialize

TILL_TOLERANCE = Decimal("0.01")


def find_join_fanout(raw: Frames) -> DataFrame:
    """Return each duplicate dimension key and the number of extra rows it adds to ``fct_sales``.

    Fan-out is computed from row counts, so the audit stays cheap however many rows the joins would produce.
    """
    geography = raw["raw_cities"].join(raw["raw_countries"], "country_id")
    categories = raw["raw_categories"]
    dimensions = (
        (
            "dim_customers",
            "customer_id",
            _find_fanout_keys(
                raw["raw_customers"], "customer_id", geography, "city_id"
            ),
        ),
        (
            "dim_employees",
            "sales_person_id",
            _find_fanout_keys(
                raw["raw_employees"], "employee_id", geography, "city_id"
            ),
        ),
        (
            "dim_products",
            "product_id",
            _find_fanout_keys(
                raw["raw_products"], "product_id", categories, "category_id"
            ),
        ),
    )
    fanout_keys = union_all(
        ids.select(F.lit(name).alias("dimension_name"), "*")
        for name, _, ids in dimensions
    )
    foreign_keys = [
        F.col(sales_column).alias(name) for name, sales_column, _ in dimensions
    ]
    join_keys = ["dimension_name", "repeated_id"]
    sales_counts = (
        raw["raw_sales"]
        .unpivot([], foreign_keys, *join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("sales_rows"))
    )
    fanout_counts = fanout_keys.join(sales_counts, join_keys, "left").fillna(
        0, "sales_rows"
    )
    return fanout_counts.withColumn(
        "extra_rows", F.col("sales_rows") * (F.col("dimension_rows") - 1)
    )


def _find_fanout_keys(
    df: DataFrame, key: str, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the keys that would have multiple rows after a left join."""
    match_counts = lookup_df.groupBy(join_key).agg(F.count("*").alias("matches"))
    return (
        lookup(df.filter(all_not_null(key)), match_counts, join_key)
        .groupBy(F.col(key).alias("repeated_id"))
        .agg(
            F.count("*").alias("source_rows"),
            F.sum(F.coalesce("matches", F.lit(1))).alias("dimension_rows"),
        )
        .filter("dimension_rows > 1")
    )


def find_missing_geography(raw: Frames) -> DataFrame:
    """Return customer and employee rows that do not resolve to a city and country, with the cause and sales count."""
    known_countries = (
        raw["raw_countries"]
        .select("country_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    cities = (
        raw["raw_cities"]
        .join(known_countries, "country_id", "left")
        .groupBy("city_id")
        .agg(
            F.count("country_id").alias("countries_named"),
            F.count("is_known").alias("countries_known"),
        )
    )
    cause = (
        F.when(F.isnull("city_id"), "no_city")
        .when(F.isnull("countries_named"), "unknown_city")
        .when(F.col("countries_named") == 0, "no_country")
        .when(F.col("countries_known") == 0, "unknown_country")
    )
    people, sales_counts = [], []
    for role, sales_column in (
        ("customer", "customer_id"),
        ("employee", "sales_person_id"),
    ):
        person_type = F.lit(role).alias("person_type")
        people.append(
            raw[f"raw_{role}s"].select(
                person_type, F.col(f"{role}_id").alias("person_id"), "city_id"
            )
        )
        sales_counts.append(
            _count_sales_by(raw, sales_column, "person_id").select(person_type, "*")
        )
    unmatched_df = (
        lookup(union_all(people), cities, "city_id")
        .withColumn("cause", cause)
        .filter(all_not_null("cause"))
    )
    return lookup(
        unmatched_df, materialize(union_all(sales_counts)), ["person_type", "person_id"]
    ).select(
        "person_type",
        "person_id",
        "city_id",
        "cause",
        zero_if_null("sales_rows").alias("sales_rows"),
    )


def _count_sales_by(raw: Frames, column: str, alias: str) -> DataFrame:
    return (
        raw["raw_sales"]
        .groupBy(F.col(column).alias(alias))
        .agg(F.count("*").alias("sales_rows"))
    )


def reconcile_till_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile till totals against net revenue at the catalogue price, summarized by month."""
    status = (
        F.when(F.isnull("excess"), "not_comparable")
        .when(F.abs("excess") <= TILL_TOLERANCE, "match")
        .when(F.col("total_price") == 0, "zero_total")
        .when(F.col("excess") > 0, "till_higher")
        .otherwise("till_lower")
    )
    return (
        priced_lines(sales, products)
        .withColumn("excess", F.col("total_price") - F.col("net_revenue"))
        .groupBy(month_of("sales_date").alias("sales_month"), status.alias("verdict"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_price").cast("decimal(38,4)").alias("till_total"),
            *sum_columns("net_revenue"),
        )
    )


def find_inconsistent_invoices(sales: DataFrame) -> DataFrame:
    """Return invoices with conflicting lines or inconsistently formatted numbers, which distort basket metrics.

    Invoice numbers are trimmed and uppercased for grouping, and blank numbers are excluded.
    Nulls do not count as conflicts.
    """
    columns_by_flag = {
        "several_spellings": F.col("transaction_number"),
        "several_customers": F.col("customer_id"),
        "several_sales_people": F.col("sales_person_id"),
        "several_days": day_of("sales_date"),
    }
    return (
        sales.filter(F.trim("transaction_number") != "")
        .groupBy(F.upper(F.trim("transaction_number")).alias("invoice"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                (F.min(column) < F.max(column)).eqNullSafe(True).alias(flag)
                for flag, column in columns_by_flag.items()
            ),
        )
        .filter(any_of(map(F.col, columns_by_flag)))
    )
