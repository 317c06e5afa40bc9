"""Enrich raw sales with dimension attributes, for jobs that reuse the same dimensions across batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.models.graph import DIMENSIONS, define_models
from tillhouse.models.marts import fct_sales
from tillhouse.models.staging import Staging, stage
from tillhouse.operators.frames import Frames
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import SALES
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dimensions:
    """The three materialized dimension tables."""

    customers: DataFrame
    products: DataFrame
    employees: DataFrame

    @classmethod
    def publish(
        cls, warehouse: Warehouse, raw_tables: Frames, staging: Staging = Staging()
    ) -> "Dimensions":
        """Build the dimensions from raw tables and store them in the warehouse."""
        parents = define_models(
            raw_tables,
            staging,
            *(name for model in DIMENSIONS for name in model.parents)
        )
        return cls(
            *map_concurrently(
                warehouse.spark,
                lambda model: model.publish(warehouse, parents, staging),
                DIMENSIONS,
            )
        )

    @classmethod
    def open(cls, warehouse: Warehouse) -> "Dimensions":
        """Read the dimension tables written by the latest warehouse build."""
        return cls(
            *(warehouse.reopen_table(model.layer, model.name) for model in DIMENSIONS)
        )

    def enrich(self, raw_sales: DataFrame) -> DataFrame:
        """Build ``fct_sales`` rows from ``raw_sales``, clustered by month for a partitioned write."""
        staged_sales = stage(raw_sales, SALES)
        return fct_sales(
            staged_sales,
            self.customers,
            self.products,
            self.employees,
            cluster_by="sales_month",
        )
