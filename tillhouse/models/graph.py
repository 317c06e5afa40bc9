"""The DAG of the twelve models: their dependencies and how each is materialized."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillhouse.models import marts
from tillhouse.models.staging import Staging
from tillhouse.operators.frames import Frames
from tillhouse.sources.schemas import FEEDS, Feed
from tillhouse.storage.warehouse import INTERMEDIATE, MARTS, RAW, STAGING, Warehouse


class Model(ABC):
    """A named dataset with a ``key`` column, built from upstream models (``parents``) or from a raw table."""

    layer: str
    published_as: str

    def __init__(self, name: str, key: str, parents: tuple[str, ...] = ()):
        self.name = name
        self.key = key
        self.parents = parents

    @abstractmethod
    def define(self, frames: Frames, staging: Staging) -> DataFrame:
        """Return the model's DataFrame without materializing it. ``frames`` must contain all of its inputs."""

    def publish(
        self, warehouse: Warehouse, frames: Frames, staging: Staging
    ) -> DataFrame:
        """Build the model from its published parents and return the DataFrame for downstream consumers."""
        return self.define(frames, staging)

    def reopen(
        self, warehouse: Warehouse, frames: Frames, staging: Staging
    ) -> DataFrame:
        """Return the model as published by a previous run."""
        return self.publish(warehouse, frames, staging)


class StagingView(Model):
    """A view that cleans one raw table."""

    layer, published_as = STAGING, "view"

    def __init__(self, feed: Feed):
        super().__init__(f"stg_{feed.name}", feed.key)
        self.feed = feed

    def define(self, frames: Frames, staging: Staging) -> DataFrame:
        return staging.apply(frames[self.feed.table], self.feed)

    def publish(
        self, warehouse: Warehouse, frames: Frames, staging: Staging
    ) -> DataFrame:
        default_table = warehouse.identifier(RAW, self.feed.table)
        query = staging.query(
            staging.sources.identifier(self.feed) if staging.sources else default_table,
            self.feed,
        )
        return warehouse.publish_view(self.layer, self.name, query)


class Intermediate(Model):
    """An ephemeral transformation of other models, inlined into each consumer's query plan."""

    layer, published_as = INTERMEDIATE, "none"

    def __init__(self, transform: Callable[..., DataFrame], key: str, *parents: str):
        super().__init__(transform.__name__, key, parents)
        self.transform = transform

    def define(self, frames: Frames, staging: Staging) -> DataFrame:
        return self.transform(*(frames[parent] for parent in self.parents))


class Mart(Intermediate):
    """A transformation of other models, materialized as a table and fully refreshed on every build."""

    layer, published_as = MARTS, "table"

    def publish(
        self, warehouse: Warehouse, frames: Frames, staging: Staging
    ) -> DataFrame:
        return warehouse.publish_table(
            self.layer, self.name, self.define(frames, staging)
        )

    def reopen(
        self, warehouse: Warehouse, frames: Frames, staging: Staging
    ) -> DataFrame:
        return warehouse.reopen_table(self.layer, self.name)


class MonthlyMart(Mart):
    """A mart partitioned by ``sales_month``, so that queries filtering on month benefit from partition pruning."""

    def publish(
        self, warehouse: Warehouse, frames: Frames, staging: Staging
    ) -> DataFrame:
        df = self.transform(
            *(frames[parent] for parent in self.parents), cluster_by="sales_month"
        )
        return warehouse.publish_table(
            self.layer, self.name, df, partition_by="sales_month"
        )


DIMENSIONS = (
    Mart(marts.dim_customers, "customer_id", "stg_customers", "int_locations"),
    Mart(marts.dim_products, "product_id", "stg_products", "stg_categories"),
    Mart(marts.dim_employees, "employee_id", "stg_employees", "int_locations"),
)

LEVELS: tuple[tuple[Model, ...], ...] = (
    tuple(StagingView(feed) for feed in FEEDS),
    (Intermediate(marts.int_locations, "city_id", "stg_cities", "stg_countries"),),
    DIMENSIONS,
    (
        MonthlyMart(
            marts.fct_sales,
            "sales_id",
            "stg_sales",
            "dim_customers",
            "dim_products",
            "dim_employees",
        ),
    ),
)
"""The models in build order. Models in the same level are independent of each other."""

MODELS: Mapping[str, Model] = {model.name: model for level in LEVELS for model in level}


def get_lineage(*names: str) -> list[Model]:
    """Return the named models and all their upstream dependencies, in topological order."""
    required_names = set(names)
    for model in reversed(MODELS.values()):
        if model.name in required_names:
            required_names.update(model.parents)
    return [model for model in MODELS.values() if model.name in required_names]


def get_upstream_raw_tables(*names: str) -> list[str]:
    """Return the names of the raw tables that the given models depend on."""
    return [
        model.feed.table
        for model in get_lineage(*names)
        if isinstance(model, StagingView)
    ]


def define_models(
    raw_tables: Frames, staging: Staging, *names: str
) -> dict[str, DataFrame]:
    """Define the named models and their ancestors as lazy DataFrames over ``raw_tables``. Nothing is materialized."""
    frames = dict(raw_tables)
    for model in get_lineage(*names):
        frames[model.name] = model.define(frames, staging)
    return frames
