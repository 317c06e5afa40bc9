"""Cluster-based product recommendations from purchase history.

Customers are clustered by the products they bought. Within each cluster, the full catalog is ranked by the share
of members who bought each product, and each customer is recommended the top-ranked products they haven't bought.
This needs only equi-joins and avoids scoring every customer against every product.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_not_null
from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import timestamp_lit
from tillhouse.learning.training import fit_kmeans
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize

NUM_CLUSTERS = 12
MAX_ITERATIONS = 100

PRIOR_MEMBERS = 10
"""Pseudo-count of average customers added to each cluster to smooth the scores of small clusters."""


def build_purchase_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Collect the distinct products each customer ``bought`` before the cutoff. Catalog size bounds the array."""
    return (
        sales.filter(
            all_not_null("customer_id", "product_id")
            & (F.col("sales_date") < timestamp_lit(cutoff))
        )
        .groupBy("customer_id")
        .agg(F.collect_set("product_id").alias("bought"))
    )


def assign_taste_clusters(histories: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Add a ``taste`` cluster ID to each customer, using k-means with cosine distance between product sets.

    Each product is one binary feature, so the vocabulary and the centroids both grow with the catalog.
    """
    products = sorted(
        str(row[0])
        for row in histories.select(F.explode("bought")).distinct().collect()
    )
    if not products:
        return assign_single_cluster(histories)
    vectorizer = CountVectorizerModel.from_vocabulary(
        products, "names", "features", binary=True
    )
    examples = vectorizer.transform(
        histories.withColumn("names", F.col("bought").cast("array<string>"))
    )
    kmeans = KMeans(
        k=k,
        distanceMeasure="cosine",
        maxIter=MAX_ITERATIONS,
        predictionCol="taste",
        seed=0,
    )
    return fit_kmeans(kmeans, examples).transform(examples).drop("names", "features")


def assign_single_cluster(histories: DataFrame) -> DataFrame:
    """Assign all customers to one ``taste`` cluster, so that ``recommend`` returns the overall best sellers."""
    return histories.withColumn("taste", F.lit(0))


def recommend(customers: DataFrame, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` top-ranked products that each clustered customer hasn't bought yet."""
    purchases = customers.select(
        "customer_id", "taste", F.explode("bought").alias("product_id")
    )
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    ranking = materialize(
        _rank_products_per_cluster(purchases, cluster_sizes or {0: 1})
    )
    candidate_ranks = F.array_except(
        F.sequence(F.lit(1), F.size("taken") + top_k), "taken"
    )
    top_ranks = (
        lookup(purchases, ranking, ["taste", "product_id"], "inner")
        .groupBy("customer_id", "taste")
        .agg(F.collect_list("place").alias("taken"))
        .select(
            "customer_id",
            "taste",
            F.posexplode(F.slice(candidate_ranks, 1, top_k)).alias("position", "place"),
        )
    )
    return lookup(top_ranks, ranking, ["taste", "place"], "inner").select(
        "customer_id", (F.col("position") + 1).alias("list_rank"), "product_id", "score"
    )


def _rank_products_per_cluster(
    purchases: DataFrame, cluster_sizes: dict[int, int]
) -> DataFrame:
    """Compute each product's smoothed ``score`` and rank (``place``) in every cluster."""
    prior_buyers = PRIOR_MEMBERS * F.count("*") / sum(cluster_sizes.values())
    scores = [
        F.struct(
            F.lit(cluster_id).alias("taste"),
            (
                (F.count_if(F.col("taste") == cluster_id) + prior_buyers)
                / (size + PRIOR_MEMBERS)
            ).alias("score"),
        )
        for cluster_id, size in cluster_sizes.items()
    ]
    return (
        purchases.groupBy("product_id")
        .agg(F.array(*scores).alias("scores"))
        .select("product_id", F.inline("scores"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
            ),
        )
    )


def quality(
    recommended: DataFrame, best_sellers: DataFrame, sales: DataFrame, cutoff: date
) -> DataFrame:
    """Count recommendations bought on or after the cutoff, with the lift over the best sellers' ``baseline_hits``."""
    combined = recommended.withColumn("learned", F.lit(True)).union(
        best_sellers.withColumn("learned", F.lit(False))
    )
    holdout = (
        sales.filter(F.col("sales_date") >= timestamp_lit(cutoff))
        .select("customer_id", "product_id")
        .distinct()
    )
    return (
        combined.join(holdout, ["customer_id", "product_id"], "left_semi")
        .agg(
            F.count_if("learned").alias("hits"),
            F.count_if(~F.col("learned")).alias("baseline_hits"),
        )
        .withColumn("lift", safe_divide("hits", "baseline_hits"))
    )
