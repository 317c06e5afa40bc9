"""Staging layer: clean and standardize the values of each raw table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.sql_text import (
    gender_name,
    null_if_future,
    timestamp_literal,
    title_case,
)
from tillhouse.sources.catalog import CatalogSources
from tillhouse.sources.schemas import Feed

MISSING_SALES_DATE = datetime(1200, 1, 1)
"""Sentinel for a missing sales date, so that the sale still has a month and year to be partitioned by."""

SALES_DATE_STATUS = "IF(sales_date IS NULL, 'Data_Error', 'Valid') AS sales_date_status"

TITLE_CASE_COLUMNS = (
    "category_name",
    "city_name",
    "country_name",
    "first_name",
    "last_name",
    "product_name",
    "product_class",
    "resistant",
    "is_allergic",
)
TRIM_COLUMNS = ("zipcode", "country_code", "middle_initial", "address")


@dataclass(frozen=True)
class Staging:
    """Cleaning rules for raw rows. A column is cleaned the same way in every feed that has it.

    Birth dates after ``as_of`` (default: the current time) are set to null. No rows are dropped unless
    ``drop_copies`` is set, which deduplicates rows that are identical after cleaning. The staging views read
    the warehouse's own raw tables unless ``sources`` overrides them.
    """

    as_of: datetime | None = None
    drop_copies: bool = False
    sources: CatalogSources | None = None

    def apply(self, raw_df: DataFrame, feed: Feed) -> DataFrame:
        """Apply the cleaning rules to a feed's raw rows."""
        staged_df = raw_df.selectExpr(*self._columns(feed))
        return staged_df.distinct() if self.drop_copies else staged_df

    def query(self, raw_table: str, feed: Feed) -> str:
        """Return the SQL equivalent of ``apply``, for defining a view over a catalog table."""
        return f"SELECT {'DISTINCT ' if self.drop_copies else ''}{', '.join(self._columns(feed))} FROM {raw_table}"

    def _columns(self, feed: Feed) -> list[str]:
        cleaning_exprs = {
            **{name: title_case(name) for name in TITLE_CASE_COLUMNS},
            **{name: f"trim({name})" for name in TRIM_COLUMNS},
            "gender": gender_name("gender"),
            "birth_date": null_if_future("birth_date", self.as_of),
            "sales_date": f"coalesce(sales_date, {timestamp_literal(MISSING_SALES_DATE)})",
        }
        select_exprs = []
        for name in feed.columns:
            select_exprs.append(
                f"{cleaning_exprs[name]} AS {name}" if name in cleaning_exprs else name
            )
            if name == "sales_date":
                select_exprs.append(SALES_DATE_STATUS)
        return select_exprs


def stage(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean a feed's raw rows as of the current time, without deduplicating."""
    return Staging().apply(raw_df, feed)
