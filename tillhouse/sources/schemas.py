"""Central definitions of the feeds and input table schemas."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class CsvFormat:
    """A feed's file glob and CSV dialect. Embedded quotes are escaped by doubling."""

    file_pattern: str = "*.csv"
    separator: str = ","
    quote: str = '"'


@dataclass(frozen=True)
class Feed:
    """A CSV feed whose files land in the folder ``name``. ``columns`` maps names to types, in file order."""

    name: str
    columns: Mapping[str, str]
    csv: CsvFormat = CsvFormat()

    @property
    def table(self) -> str:
        """The name of the raw table that the feed is loaded into."""
        return f"raw_{self.name}"

    @property
    def key(self) -> str:
        """The primary key column. The constraint is not enforced upstream."""
        return next(iter(self.columns))


@dataclass(frozen=True)
class ForeignKey:
    """A column in the child feed that is expected to reference the parent feed's primary key."""

    child: Feed
    column: str
    parent: Feed


CATEGORIES = Feed("categories", {"category_id": "bigint", "category_name": "string"})
CITIES = Feed(
    "cities",
    {
        "city_id": "bigint",
        "city_name": "string",
        "zipcode": "string",
        "country_id": "bigint",
    },
)
COUNTRIES = Feed(
    "countries",
    {"country_id": "bigint", "country_name": "string", "country_code": "string"},
)
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "middle_initial": "string",
        "last_name": "string",
        "city_id": "bigint",
        "address": "string",
    },
)
EMPLOYEES = Feed(
    "employees",
    {
        "employee_id": "bigint",
        "first_name": "string",
        "middle_initial": "string",
        "last_name": "string",
        "birth_date": "timestamp_ntz",
        "gender": "string",
        "city_id": "bigint",
        "hire_date": "timestamp_ntz",
    },
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "price": "decimal(18,4)",
        "category_id": "bigint",
        "product_class": "string",
        "modify_date": "timestamp_ntz",
        "resistant": "string",
        "is_allergic": "string",
        "vitality_days": "decimal(9,2)",
    },
)
SALES = Feed(
    "sales",
    {
        "sales_id": "bigint",
        "sales_person_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "discount": "decimal(5,4)",
        "total_price": "decimal(18,4)",
        "sales_date": "timestamp_ntz",
        "transaction_number": "string",
    },
)

FEEDS = (CATEGORIES, CITIES, COUNTRIES, CUSTOMERS, EMPLOYEES, PRODUCTS, SALES)

FOREIGN_KEYS = (
    ForeignKey(SALES, "customer_id", CUSTOMERS),
    ForeignKey(SALES, "product_id", PRODUCTS),
    ForeignKey(SALES, "sales_person_id", EMPLOYEES),
    ForeignKey(CUSTOMERS, "city_id", CITIES),
    ForeignKey(EMPLOYEES, "city_id", CITIES),
    ForeignKey(CITIES, "country_id", COUNTRIES),
    ForeignKey(PRODUCTS, "category_id", CATEGORIES),
)

_LOAD_DATE = {"load_date": "date"}
_FILE_ARCHIVE = {
    "file_path": "string",
    "landed_at": "timestamp_ntz",
    "file_text": "string",
}

TABLE_COLUMNS: Mapping[str, Mapping[str, str]] = {
    **{feed.table: feed.columns for feed in FEEDS},
    SALES.table: {**SALES.columns, **_LOAD_DATE},
    "customer_updates": {**CUSTOMERS.columns, **_LOAD_DATE},
    "product_updates": {**PRODUCTS.columns, **_LOAD_DATE},
    "landing_files": _FILE_ARCHIVE,
    "backfill_files": _FILE_ARCHIVE,
    "crew_documents": {
        "document_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "payload": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
