"""Build a golden record for each person from the full history of all their accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.customers.identity import with_match_keys
from tillhouse.functions.columns import all_not_null
from tillhouse.functions.text import title_case
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import star_join
from tillhouse.storage.scratch import materialize


def build_golden_records(
    persons: DataFrame,
    customers: DataFrame,
    updates: DataFrame,
    cities: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Build one golden record per person from ``resolve_persons``, aggregating sales across their accounts.

    Name, initial and address each come from the latest row where they are populated. Ties go to the account
    with the most sales, since its errors are the most likely to have been noticed, then to the oldest account.
    """
    activity = sales.groupBy("customer_id").agg(
        F.count("*").alias("lines"), F.max("sales_date").alias("last_sold_at")
    )
    accounts = materialize(
        persons.join(activity, "customer_id", "left").fillna(0, "lines")
    )
    account_priority = F.struct("lines", F.bitwise_not("customer_id"))
    totals = accounts.groupBy("person_id").agg(
        F.max_by("customer_id", account_priority).alias("main_customer_id"),
        F.count("*").alias("accounts"),
        F.sum("lines").alias("sales_rows"),
        F.max("last_sold_at").alias("last_sold_at"),
    )

    def apply_survivorship(*fields: str, required_col: str) -> Column:
        return F.max(
            F.struct(all_not_null(required_col), "load_date", account_priority, *fields)
        )

    city_names = cities.groupBy("city_id").agg(
        F.max(title_case("city_name")).alias("city_name")
    )
    golden_attributes = (
        star_join(
            with_match_keys(union_all([customers, updates])),
            {"customer_id": accounts, "city_id": city_names},
        )
        .groupBy("person_id")
        .agg(
            apply_survivorship(
                "first_name", "last_name", required_col="name_key"
            ).alias("name"),
            apply_survivorship("initial_key", required_col="initial_key").alias(
                "initial"
            ),
            apply_survivorship(
                "city_id",
                "city_name",
                "address_key",
                "address",
                required_col="address_key",
            ).alias("home"),
        )
    )
    return totals.join(golden_attributes, "person_id").select(
        "person_id",
        "main_customer_id",
        "accounts",
        title_case("name.first_name").alias("first_name"),
        title_case("initial.initial_key").alias("middle_initial"),
        title_case("name.last_name").alias("last_name"),
        "home.city_id",
        "home.city_name",
        F.when(all_not_null("home.address_key"), F.trim("home.address")).alias(
            "address"
        ),
        "sales_rows",
        "last_sold_at",
    )
