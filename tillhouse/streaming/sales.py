"""Streaming jobs over raw sales. None uses a watermark, so sales are never dropped for arriving late."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.columns import any_of, all_not_null, sum_columns
from tillhouse.functions.times import day_of
from tillhouse.models.enrichment import Dimensions
from tillhouse.operators.lookup import star_join
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.winners import least_row
from tillhouse.reports.lines import priced_lines
from tillhouse.session import setting
from tillhouse.sources.folder import stream_table
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.table import CommitMetadata, Table
from tillhouse.storage.warehouse import MARTS, QUALITY, Warehouse
from tillhouse.streaming.job import StreamingJob

LAST_BATCH_KEY = "last_batch"
STATE_PARTITIONS = 4


def _delay_days() -> Column:
    return F.datediff("load_date", "sales_date")


class SalesJob(StreamingJob):
    """Applies each micro-batch of sales from ``inbox`` to a table exactly once.

    The batch ID is committed atomically with the data. When Spark replays a batch after a crash, the
    commit metadata shows whether it was already applied.
    """

    def __init__(self, inbox: str, table: Table):
        self.inbox = inbox
        self.table = table

    @abstractmethod
    def apply(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        """Write a micro-batch to the table in a single commit that includes ``metadata``."""

    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
        return self.table.read()

    def writer(self) -> DataStreamWriter:
        sales = stream_table(self.table.spark, self.inbox, "raw_sales")
        return self._into_table(sales).option(
            "checkpointLocation", f"{self.table.root.uri}/checkpoint"
        )

    def _into_table(self, sales: DataFrame) -> DataStreamWriter:
        return sales.writeStream.foreachBatch(self._apply_once)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.notes.get(LAST_BATCH_KEY, -1):
            self.apply(batch_df, {LAST_BATCH_KEY: batch_id})


class WideSalesAppender(SalesJob):
    """Enriches each arriving sale and appends it to a wide sales table."""

    def __init__(self, warehouse: Warehouse, inbox: str, dimensions: Dimensions):
        super().__init__(
            inbox, warehouse.table(MARTS, "fct_live_sales", partition_by="sales_month")
        )
        self.dimensions = dimensions

    def apply(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        self.table.append_merging(self.dimensions.enrich(batch_df), metadata)


class SalesDeduplicator(SalesJob):
    """Deduplicates sales by ``sales_id``, keeping one row from the earliest load date.

    IDs must be retained indefinitely. They are looked up in the output table, scanning only the batch's ID
    ranges; a state store would hold a second copy of every ID.
    """

    def __init__(self, warehouse: Warehouse, inbox: str):
        super().__init__(
            inbox,
            KeyedTable(
                warehouse.spark, warehouse.path(MARTS, "first_arrivals"), "sales_id"
            ),
        )

    def apply(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        self.table.insert_new(
            batch_df, lambda df: least_row(df, ["sales_id"], by=["load_date"]), metadata
        )


class DailyRevenueAggregator(SalesJob):
    """Maintains line count, units and revenue by sale date and category.

    Key cardinality is low, so the totals are kept in Spark's state store and overwrite the table on each batch.
    """

    def __init__(self, warehouse: Warehouse, inbox: str, products: DataFrame):
        super().__init__(inbox, warehouse.table(MARTS, "daily_revenue"))
        self.products = products

    def apply(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        self.table.replace(batch_df, metadata)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        if not fits_broadcast(self.products):
            return super()._start(**trigger)
        # Use few partitions: only partial aggregates are shuffled, and each partition writes a state file per batch.
        with setting(
            self.table.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
        ):
            return super()._start(**trigger)

    def _into_table(self, sales: DataFrame) -> DataStreamWriter:
        totals = (
            priced_lines(sales, self.products)
            .groupBy(day_of("sales_date").alias("sales_day"), "category_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                *sum_columns("net_revenue"),
                F.count_if(_delay_days() > 1).alias("late_lines"),
            )
        )
        # A replayed batch must run in full to restore the state. Overwriting the table is idempotent.
        return totals.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, {LAST_BATCH_KEY: batch_id})
        )


class CustomerTotalsAggregator(SalesJob):
    """Maintains each customer's totals and latest invoice. The stored totals are the job's only state."""

    def __init__(self, warehouse: Warehouse, inbox: str, products: DataFrame):
        super().__init__(
            inbox,
            KeyedTable(
                warehouse.spark, warehouse.path(MARTS, "customer_totals"), "customer_id"
            ),
        )
        self.products = products

    def apply(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        line_totals = priced_lines(batch_df, self.products).selectExpr(
            "customer_id",
            "1L AS line_count",
            "quantity AS units",
            "net_revenue",
            "sales_date AS first_sold_at",
            "sales_date AS last_sold_at",
            "IF(sales_date IS NULL, NULL, transaction_number) AS last_invoice",
        )
        self.table.merge(line_totals, _aggregate_customer_totals, metadata)


def _aggregate_customer_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        *sum_columns("line_count", "units", "net_revenue"),
        F.min("first_sold_at").alias("first_sold_at"),
        F.max("last_sold_at").alias("last_sold_at"),
        F.max(F.struct("last_sold_at", "last_invoice")).last_invoice.alias(
            "last_invoice"
        ),
    )


class DeliveryMonitor(SalesJob):
    """Tracks counts of undated, late, future-dated, negative and orphaned rows per load date."""

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str,
        customers: DataFrame,
        products: DataFrame,
    ):
        super().__init__(inbox, warehouse.table(QUALITY, "delivery_log"))
        self.known = {
            key: parent_df.select(key)
            .distinct()
            .withColumn(f"known_{key}", F.lit(True))
            for key, parent_df in (("customer_id", customers), ("product_id", products))
        }

    def apply(self, batch_df: DataFrame, metadata: CommitMetadata) -> None:
        is_orphan = any_of(
            all_not_null(key) & F.isnull(f"known_{key}") for key in self.known
        )
        metrics_df = (
            star_join(batch_df, self.known)
            .groupBy("load_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull("sales_date")).alias("undated_rows"),
                F.count_if(_delay_days() > 1).alias("late_rows"),
                F.count_if(_delay_days() < 0).alias("future_rows"),
                F.max(_delay_days()).alias("max_delay_days"),
                F.count_if((F.col("quantity") < 0) | (F.col("discount") < 0)).alias(
                    "negative_rows"
                ),
                F.count_if(is_orphan).alias("orphan_rows"),
            )
        )
        if self.table.exists:
            aggs = [
                (F.max if name == "max_delay_days" else F.sum)(name).alias(name)
                for name in metrics_df.columns[1:]
            ]
            metrics_df = (
                metrics_df.unionByName(self.read()).groupBy("load_date").agg(*aggs)
            )
        self.table.replace(metrics_df, metadata)
