"""Queries that train models on a data folder. Outputs and metrics go to ``warehouse`` or a scratch warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF, FORECAST_FROM, HOLDOUT_FROM
from tillhouse.learning import (
    churn,
    clusters,
    discounts,
    forecast,
    lifetime_value,
    recommendations,
)
from tillhouse.learning.buying_patterns import Horizon
from tillhouse.learning.registry import save_model
from tillhouse.learning.training import repartition_deterministically, report_quality
from tillhouse.session import run_concurrently
from tillhouse.sources.folder import read_table, read_tables
from tillhouse.storage.scratch import checkpoint, materialize
from tillhouse.storage.warehouse import LEARNING, Warehouse


def customer_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster customers into six segments by the category mix of their purchases."""
    sales, products = read_tables(spark, data_dir, "raw_sales", "raw_products")
    categories = clusters.get_category_ids(products)
    mixes = repartition_deterministically(
        clusters.compute_category_mixes(sales, products, categories), "customer_id"
    )
    segments = clusters.Segments.fit(mixes, categories)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.publish_table(LEARNING, "cluster_centres", segments.to_table(spark))
    return segments.assign(mixes)


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_FROM,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each customer's churn probability and actual outcome for the three months from the cutoff."""
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshots = checkpoint(
        churn.build_snapshots(read_table(spark, data_dir, "raw_sales"), cutoff)
    )
    model = churn.fit(snapshots)
    scores = churn.score(snapshots, model)
    if model:
        save_model(warehouse, "churn", model)
    report_quality(warehouse, "churn", churn.quality(scores))
    return scores


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_FROM,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recommend ten products per customer, excluding those the customer bought before the cutoff."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales = read_table(spark, data_dir, "raw_sales")
    histories = repartition_deterministically(
        recommendations.build_purchase_histories(sales, cutoff), "customer_id"
    )
    predictions, baseline = run_concurrently(
        spark,
        lambda: recommendations.recommend(
            checkpoint(recommendations.assign_taste_clusters(histories))
        ),
        lambda: recommendations.recommend(
            recommendations.assign_single_cluster(histories)
        ),
    )
    published = warehouse.publish_table(LEARNING, "recommendations", predictions)
    report_quality(
        warehouse,
        "recommendations",
        recommendations.quality(published, baseline, sales, cutoff),
    )
    return published


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = FORECAST_FROM,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish and return an eight-week demand forecast per product, alongside actual sales."""
    warehouse = warehouse or Warehouse.scratch(spark)
    demand = materialize(
        forecast.aggregate_weekly_demand(
            *read_tables(spark, data_dir, "raw_sales", "raw_products"), first_week
        )
    )
    forecasts = forecast.forecast(
        demand, first_week, forecast.select_best_method(demand)
    )
    published = warehouse.publish_table(LEARNING, "demand_forecast", forecasts)
    report_quality(warehouse, "demand_forecast", forecast.quality(published))
    return published


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warehouse: Warehouse | None = None,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Predict each customer's net revenue over the next year and over their remaining lifetime."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sales, products, customers = read_tables(
        spark, data_dir, "raw_sales", "raw_products", "raw_customers"
    )
    spend = materialize(lifetime_value.aggregate_monthly_spend(sales, products, as_of))
    predictions, _ = run_concurrently(
        spark,
        lambda: lifetime_value.predict_lifetime_values(spend, customers, horizon),
        lambda: report_quality(
            warehouse, "lifetime_value", lifetime_value.quality(spend, customers)
        ),
    )
    return warehouse.publish_table(LEARNING, "lifetime_value", predictions)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per sales line change with the discount, per category."""
    return discounts.discount_response(
        *read_tables(spark, data_dir, "raw_sales", "raw_products")
    )
