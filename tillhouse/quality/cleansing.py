"""Deduplicate raw sales and quarantine invalid rows, keeping every input row accounted for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.operators.frames import Frames
from tillhouse.operators.lookup import lookup, star_join
from tillhouse.quality.kinds import unique
from tillhouse.sources.schemas import SALES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import QUALITY, Warehouse

REQUIRED_COLUMNS = (
    "sales_id",
    "sales_person_id",
    "customer_id",
    "product_id",
    "quantity",
    "transaction_number",
)

# Quarantine reasons and their conditions, in the order they appear in the reasons column.
REJECTION_RULES = {
    "null_value": " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS),
    "repeated_id": "occurrences > 1",
    "negative_quantity": "quantity < 0",
    "negative_discount": "discount < 0",
    "unknown_customer": "customer_id IS NOT NULL AND customer_rows IS NULL",
    "unknown_product": "product_id IS NOT NULL AND product_rows IS NULL",
    "unknown_sales_person": "sales_person_id IS NOT NULL AND employee_rows IS NULL",
    "no_price": "prices < product_rows",
}


def drop_exact_duplicates(sales: DataFrame) -> DataFrame:
    """Deduplicate sales on all columns except the load date, adding the first load date and the number of copies."""
    return sales.groupBy(*SALES.columns).agg(
        F.min("load_date").alias("first_load_date"), F.count("*").alias("copies")
    )


def find_invalid_sales(raw: Frames) -> DataFrame:
    """Return the raw sales that match any rejection rule, with a comma-separated list of ``reasons``."""
    sales, row_count = raw["raw_sales"], F.count("*")
    employees = raw["raw_employees"].withColumnRenamed("employee_id", "sales_person_id")
    products_by_id = raw["raw_products"].groupBy("product_id")
    lookups = {
        "sales_id": materialize(unique(sales, "sales_id", raw)),
        "customer_id": raw["raw_customers"]
        .groupBy("customer_id")
        .agg(row_count.alias("customer_rows")),
        "sales_person_id": employees.groupBy("sales_person_id").agg(
            row_count.alias("employee_rows")
        ),
        "product_id": products_by_id.agg(
            row_count.alias("product_rows"), F.count("price").alias("prices")
        ),
    }
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in REJECTION_RULES.items()
        ),
    )
    return (
        star_join(sales, lookups)
        .select(*sales.columns, reasons.alias("reasons"))
        .filter("reasons <> ''")
    )


def split_sales(warehouse: Warehouse, raw: Frames) -> tuple[DataFrame, DataFrame]:
    """Publish every raw sale to either ``clean_sales`` or ``quarantined_sales``, and return both tables."""
    quarantined_sales = warehouse.publish_table(
        QUALITY, "quarantined_sales", find_invalid_sales(raw)
    )
    # All null and duplicate ids are quarantined, so an anti join on the id alone finds the clean rows.
    sales_with_id = raw["raw_sales"].filter(all_not_null("sales_id"))
    clean_sales = lookup(
        sales_with_id,
        quarantined_sales.select("sales_id").distinct(),
        "sales_id",
        "left_anti",
    )
    return (
        warehouse.publish_table(QUALITY, "clean_sales", clean_sales),
        quarantined_sales,
    )
