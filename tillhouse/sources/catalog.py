"""Read externally managed raw tables in place from the session catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import FEEDS, Feed


@dataclass(frozen=True)
class CatalogSources:
    """One table per feed in ``namespace``, which may be ``catalog.schema``, in any format that Spark reads.

    Table names default to the capitalized feed name, such as ``Sales``. ``tables`` maps feed names to overrides.
    """

    namespace: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def table_of(self, feed: Feed) -> str:
        """Return the feed's unqualified table name."""
        return self.tables.get(feed.name, feed.name.capitalize())

    def identifier(self, feed: Feed) -> str:
        """Return the feed's fully qualified table name, quoted for SQL."""
        parts = [*self.namespace.split("."), self.table_of(feed)]
        return ".".join("`" + part.replace("`", "``") + "`" for part in parts)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the tables keyed by raw table name, as the checks and reports expect."""
        return {feed.table: spark.table(self.identifier(feed)) for feed in FEEDS}
