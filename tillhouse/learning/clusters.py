"""Behavioural segmentation: k-means on each category's share of a customer's sales lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import nested_literal, zero_if_null, all_not_null
from tillhouse.learning.training import fit_kmeans
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.lookup import lookup
from tillhouse.session import map_concurrently

NUM_RESTARTS = 4
MAX_ITERATIONS = 50
TOLERANCE = 1e-3


def get_category_ids(products: DataFrame) -> list[int]:
    """Return the sorted, distinct non-null category IDs, which define the element order of ``mix``."""
    return sorted(
        row[0] for row in products.select("category_id").dropna().distinct().collect()
    )


def compute_category_mixes(
    sales: DataFrame, products: DataFrame, categories: Sequence[int]
) -> DataFrame:
    """Compute each customer's ``line_count`` and category shares (``mix``), ignoring lines without a category."""
    shares = F.transform(
        nested_literal(list(categories), "array<bigint>"),
        lambda category: zero_if_null(F.try_element_at("lines", category))
        / F.col("line_count"),
    )
    return (
        lookup(
            sales.filter(all_not_null("customer_id")),
            products.filter(all_not_null("category_id")),
            "product_id",
            "inner",
        )
        .groupBy("customer_id", "category_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.map_from_entries(F.collect_list(F.struct("category_id", "count"))).alias(
                "lines"
            ),
        )
        .select("customer_id", "line_count", shares.alias("mix"))
    )


@dataclass(frozen=True)
class Segments:
    """Cluster centres of the customer segments, each a vector of category shares."""

    categories: Sequence[int]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, mixes: DataFrame, categories: Sequence[int], k: int = 6) -> "Segments":
        """Fit k-means with several seeds and keep the lowest-cost model, as one run may end in a local optimum."""
        if mixes.isEmpty():
            return cls(categories, [])
        features = mixes.select(array_to_vector(F.col("mix")).alias("features"))

        def fit_with_seed(seed: int) -> KMeansModel:
            return fit_kmeans(
                KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE), features
            )

        models = map_concurrently(
            mixes.sparkSession, fit_with_seed, range(NUM_RESTARTS)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            categories, [centre.tolist() for centre in best_model.clusterCenters()]
        )

    @classmethod
    def from_table(cls, centres: DataFrame) -> "Segments":
        """Load segments from a DataFrame produced by ``to_table``."""
        rows = sorted(centres.collect())
        return cls(rows[0].categories if rows else [], [row.centre for row in rows])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment, to be stored for scoring new customers."""
        rows = [
            (cluster_id, self.categories, centre)
            for cluster_id, centre in enumerate(self.centres)
        ]
        return create_literal_df(
            spark,
            rows,
            "cluster_id int, categories array<bigint>, centre array<double>",
        )

    def assign(self, mixes: DataFrame) -> DataFrame:
        """Assign each customer to the nearest cluster and include the squared distance to its centre."""

        def squared_distance(centre: Column) -> Column:
            squared_diffs = F.zip_with("mix", centre, lambda x, y: (x - y) * (x - y))
            return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

        distances = F.transform(
            nested_literal(list(self.centres), "array<array<double>>"), squared_distance
        )
        min_distance = F.array_min("distances")
        return mixes.withColumn("distances", distances).select(
            "customer_id",
            "line_count",
            (F.array_position("distances", min_distance) - 1)
            .cast("int")
            .alias("cluster_id"),
            min_distance.alias("squared_distance"),
        )
