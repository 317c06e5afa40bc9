"""Tests that the ML models beat their baselines on holdout sales, without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from shutil import copy

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support import (
    collect_rows,
    sale,
    sample_data_dir,
    fetch_duckdb_rows,
    table,
    collect_values,
    write_data_dir,
)
from tillhouse.defaults import AS_OF, FORECAST_FROM, HOLDOUT_FROM
from tillhouse.learning import (
    buying_patterns,
    churn,
    clusters,
    forecast,
    lifetime_value,
    queries,
    recommendations,
)
from tillhouse.learning.registry import load_model, save_model
from tillhouse.learning.training import repartition_deterministically
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import setting
from tillhouse.sources.folder import read_table, read_tables
from tillhouse.storage.warehouse import LEARNING

PURCHASES_SQL = "SELECT DISTINCT customer_id, product_id FROM raw_sales WHERE customer_id NOTNULL AND product_id NOTNULL"


@pytest.fixture
def sample():
    return sample_data_dir("sf0.01")


def write_data_before_cutoff(data_dir: str, output_dir: Path, cutoff: date) -> str:
    sales = pq.read_table(f"{data_dir}/raw_sales.parquet")
    pq.write_table(
        sales.filter(pc.field("sales_date") < cutoff), output_dir / "raw_sales.parquet"
    )
    copy(f"{data_dir}/raw_products.parquet", output_dir)
    return str(output_dir)


def products_by_customer(data_dir: str, comparison_op: str) -> dict[int, set[int]]:
    products = defaultdict(set)
    for customer_id, product_id in fetch_duckdb_rows(
        f"{PURCHASES_SQL} AND sales_date {comparison_op} '{HOLDOUT_FROM}'", data_dir
    ):
        products[customer_id].add(product_id)
    return products


def test_clusters_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, sample
):
    category_counts = fetch_duckdb_rows(
        """SELECT customer_id, category_id, count(*) FROM raw_sales JOIN raw_products USING (product_id)
           WHERE customer_id NOTNULL AND category_id NOTNULL GROUP BY ALL""",
        sample,
    )
    customer_ids, line_counts, labels, reported_distances = map(
        np.array, zip(*collect_rows(queries.customer_clusters(spark, sample)))
    )
    categories = sorted({category for _, category, _ in category_counts})
    counts = np.zeros((len(customer_ids), len(categories)))
    for customer_id, category, count in category_counts:
        counts[
            np.searchsorted(customer_ids, customer_id), categories.index(category)
        ] = count
    mixes = counts / line_counts[:, None]
    centroids = np.array([mixes[labels == label].mean(axis=0) for label in range(6)])
    distances = ((mixes[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == set(range(6)) and (counts.sum(axis=1) == line_counts).all()
    assert distances[np.arange(len(labels)), labels] == pytest.approx(
        reported_distances, abs=0.01
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert reported_distances.sum() <= 0.65 * ((mixes - mixes.mean(axis=0)) ** 2).sum()


def test_six_category_mixes_yield_six_clusters_despite_imbalance(spark, tmp_path):
    products = [{"product_id": i, "category_id": i} for i in range(6)]
    sales = [sale(i, customer_id=i, product_id=min(i, 5)) for i in range(500)]
    data_dir = write_data_dir(
        tmp_path,
        {"raw_sales": [*sales, sale(None, product_id=None)], "raw_products": products},
    )
    segments_df = queries.customer_clusters(spark, data_dir)
    assert collect_values(segments_df.groupBy("cluster_id").count(), "count") == [
        1,
        1,
        1,
        1,
        1,
        495,
    ]


def test_saved_centroids_score_new_customers(spark, warehouse):
    warehouse.publish_table(
        LEARNING,
        "centres",
        clusters.Segments([4, 9], [[1.0, 0.0], [0.25, 0.75]]).to_table(spark),
    )
    segments = clusters.Segments.from_table(warehouse.read(LEARNING, "centres"))
    products_df = table(
        spark, "raw_products", [{"product_id": 1, "category_id": 9}, {"product_id": 2}]
    )
    sales_df = table(
        spark, "raw_sales", [sale(1), sale(2, product_id=2), sale(3, customer_id=None)]
    )
    assert collect_rows(
        segments.assign(
            clusters.compute_category_mixes(sales_df, products_df, segments.categories)
        )
    ) == [(1, 1, 1, 0.125)]


def test_churn_scores_rank_well_and_are_calibrated_without_leakage(
    spark, sample, tmp_path
):
    scores_df = queries.churn_scores(spark, sample)
    _, _, churned, probability = map(np.array, zip(*collect_rows(scores_df)))
    auc = (
        np.sign(probability[churned][:, None] - probability[~churned]).mean() / 2 + 0.5
    )
    assert auc >= 0.8 and abs(probability.mean() - churned.mean()) <= 0.1
    assert churn.quality(scores_df).first().auc == pytest.approx(auc, abs=0.001)
    scores_without_holdout = collect_rows(
        queries.churn_scores(
            spark, write_data_before_cutoff(sample, tmp_path, HOLDOUT_FROM)
        )
    )
    assert [row[-1] for row in scores_without_holdout] == pytest.approx(
        probability, abs=1e-9
    )


def test_churn_recency_and_labels_match_duckdb_on_edge_cases(spark, odd_data):
    expected_sql = f"""
        SELECT customer_id, DATE '{HOLDOUT_FROM}' - max(day) FILTER (day < '{HOLDOUT_FROM}') AS recency,
               count(*) FILTER (day BETWEEN '{HOLDOUT_FROM}' AND '2026-05-31') = 0
        FROM (SELECT customer_id, sales_date::DATE AS day FROM raw_sales WHERE customer_id NOTNULL)
        GROUP BY 1 HAVING recency NOTNULL"""
    scores = collect_rows(queries.churn_scores(spark, odd_data))
    assert [row[:3] for row in scores] == fetch_duckdb_rows(expected_sql, odd_data)
    assert all(0 <= row[3] <= 1 for row in scores)


@pytest.mark.parametrize(
    ("day", "probability"), [("2026-02-01", 0.5), ("2025-01-01", 1)]
)
def test_churn_is_scored_with_empty_or_single_class_training_data(
    spark, tmp_path, day, probability
):
    scores_df = queries.churn_scores(
        spark, write_data_dir(tmp_path, {"raw_sales": [sale(1, sales_date=day)]})
    )
    assert collect_rows(scores_df, "churned", "churn_probability") == [
        (True, probability)
    ]


def test_load_model_returns_latest_version(spark, warehouse, odd_data):
    with pytest.raises(FileNotFoundError):
        load_model(warehouse, "churn", LogisticRegressionModel)
    snapshots_df = churn.build_snapshots(
        read_table(spark, odd_data, "raw_sales"), HOLDOUT_FROM
    )
    old_model = churn.fit(snapshots_df.filter("customer_id > 8"))
    new_model = churn.fit(snapshots_df)
    save_model(warehouse, "churn", old_model)
    save_model(warehouse, "churn", new_model)
    assert (
        load_model(warehouse, "churn", LogisticRegressionModel).intercept
        == new_model.intercept
        != old_model.intercept
    )


def collect_validated_offers(spark, data_dir: str) -> dict[int, list[int]]:
    train_purchases = products_by_customer(data_dir, "<")
    offers = defaultdict(list)
    for customer_id, *offer in collect_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        offers[customer_id].append(offer)
    for customer_id in train_purchases.keys() | offers.keys():
        candidates = (
            set().union(*train_purchases.values()) - train_purchases[customer_id]
        )
        ranks, products, scores = (
            [offer[field] for offer in offers[customer_id]] for field in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(products)) == len(
            products
        ) and scores == sorted(scores, reverse=True)
        offers[customer_id] = products
    return offers


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, sample, tmp_path
):
    offers = collect_validated_offers(spark, sample)
    train_purchases = products_by_customer(sample, "<")
    holdout_purchases = products_by_customer(sample, ">=")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer_id: [
            product
            for product in best_sellers
            if product not in train_purchases[customer_id]
        ][:10]
        for customer_id in train_purchases
    }
    hits, baseline_hits = (
        sum(
            len(holdout_purchases[customer_id] & set(top_k[customer_id]))
            for customer_id in train_purchases
        )
        for top_k in (offers, baseline)
    )
    assert hits >= 1.2 * baseline_hits
    assert (
        collect_validated_offers(
            spark, write_data_before_cutoff(sample, tmp_path, HOLDOUT_FROM)
        )
        == offers
    )


def test_fewer_than_ten_products_are_recommended_when_few_candidates_remain(
    spark, odd_data
):
    assert any(
        len(products) < 10
        for products in collect_validated_offers(spark, odd_data).values()
    )


def test_hits_count_recommendations_purchased_in_holdout_period(spark):
    recommended_df = create_literal_df(
        spark, [(1, 1), (1, 2), (1, 3), (2, 1)], "customer_id bigint, product_id bigint"
    )
    holdout_sales = [sale(1, sales_date="2026-03-01")] * 2 + [
        sale(2, product_id=2, sales_date="2026-04-01")
    ]
    sales_df = table(spark, "raw_sales", [*holdout_sales, sale(3, product_id=3)])
    best_sellers_df = recommended_df.filter("product_id = 1")
    assert collect_rows(
        recommendations.quality(recommended_df, best_sellers_df, sales_df, HOLDOUT_FROM)
    ) == [(2, 1, 2)]


def test_forecast_beats_naive_baseline_without_leakage(spark, sample, tmp_path):
    *_, actual, baseline, predicted = map(
        np.array, zip(*collect_rows(queries.demand_forecast(spark, sample)))
    )
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.3
    )
    forecasts_without_holdout = collect_rows(
        queries.demand_forecast(
            spark, write_data_before_cutoff(sample, tmp_path, FORECAST_FROM)
        )
    )
    assert [row[-1] for row in forecasts_without_holdout] == pytest.approx(predicted)


def test_forecast_actuals_and_baseline_match_duckdb_on_edge_cases(spark, odd_data):
    expected_sql = f"""
        SELECT product_id, week::DATE, coalesce(sum(quantity) FILTER (date_trunc('week', sales_date) = week), 0),
               coalesce(sum(quantity) FILTER (date_trunc('week', sales_date) = DATE '{FORECAST_FROM}' - 7), 0)
        FROM raw_sales, (SELECT DATE '{FORECAST_FROM}' + 7 * range::INT AS week FROM range(8))
        WHERE product_id NOTNULL AND quantity > 0 GROUP BY 1, 2 HAVING min(sales_date) < '{FORECAST_FROM}'"""
    forecasts = collect_rows(queries.demand_forecast(spark, odd_data))
    assert [row[:4] for row in forecasts] == fetch_duckdb_rows(expected_sql, odd_data)
    assert all(0 <= row[4] < float("inf") for row in forecasts)


def test_forecast_weeks_start_on_monday(spark, empty_data):
    with pytest.raises(ValueError, match="Monday"):
        forecast.aggregate_weekly_demand(
            *read_tables(spark, empty_data, "raw_sales", "raw_products"),
            date(2026, 4, 7),
        )


def test_buying_pattern_probabilities_sum_to_one_and_fit_recovers_parameters(spark):
    purchase_prior = buying_patterns.BetaPrior(1.2, 0.8)
    dropout_prior = buying_patterns.BetaPrior(0.7, 2.8)
    history_counts = Counter(
        (8, month_mask.bit_count(), month_mask.bit_length())
        for month_mask in range(2**8)
    )
    patterns = np.array(list(history_counts))
    probabilities = buying_patterns.pattern_likelihoods(
        patterns, purchase_prior, dropout_prior
    ) * list(history_counts.values())
    assert probabilities.sum() == pytest.approx(1)
    pattern_counts = np.column_stack(
        [patterns, (probabilities * 1e7).astype(int)]
    ).tolist()
    fitted_priors = buying_patterns.fit(
        create_literal_df(
            spark, pattern_counts, "observed int, repeats int, last int, count bigint"
        )
    )
    parameters = [value for prior in fitted_priors for value in (prior.a, prior.b)]
    assert parameters == pytest.approx([1.2, 0.8, 0.7, 2.8], rel=0.05)


def test_lifetime_value_beats_naive_baseline_on_holdout_months(spark, sample):
    sales_df, products_df, customers_df = read_tables(
        spark, sample, "raw_sales", "raw_products", "raw_customers"
    )
    metrics = lifetime_value.quality(
        lifetime_value.aggregate_monthly_spend(sales_df, products_df, AS_OF),
        customers_df,
    ).first()
    assert metrics.mean_error < metrics.baseline_mean_error
    assert metrics.predicted_to_actual == pytest.approx(1, abs=0.25)


def test_lifetime_value_ranks_active_above_churned_and_is_zero_without_history(spark):
    def make_monthly_sales(customer_id, year, months):
        days = [date(year, month, 5) for month in months]
        return [
            sale(1, customer_id=customer_id, sales_date=day, load_date=day)
            for day in days
        ]

    invalid_date_sales = [
        sale(1, customer_id=3, sales_date=sales_date)
        for sales_date in ("2036-01-01", None)
    ]
    sales_df = table(
        spark,
        "raw_sales",
        [
            *make_monthly_sales(1, 2026, range(1, 6)),
            *make_monthly_sales(2, 2025, range(1, 6)),
            *invalid_date_sales,
        ],
    )
    spend_df = lifetime_value.aggregate_monthly_spend(
        sales_df, table(spark, "raw_products", [{"product_id": 1, "price": 10}]), AS_OF
    )
    predictions_df = lifetime_value.predict_lifetime_values(
        spend_df, table(spark, "raw_customers", [{"customer_id": 3}] * 2 + [{}])
    )
    active_ltv, churned_ltv, no_history_ltv = (
        value
        for _, value in collect_rows(predictions_df, "customer_id", "lifetime_value")
    )
    assert active_ltv > churned_ltv > no_history_ltv == 0
    assert collect_values(predictions_df.filter("registered"), "customer_id") == [3]


def test_lifetime_value_includes_old_and_late_arriving_sales(spark):
    def make_full_year_sales(customer_id, year, load_date=None):
        days = [date(year, month, 5) for month in range(1, 13)]
        return [
            sale(1, customer_id=customer_id, sales_date=day, load_date=load_date or day)
            for day in days
        ]

    single_sale_dates = {4: "2000-01-01", 5: "2026-06-03", 6: "2026-06-04", 7: None}
    rows = [
        *make_full_year_sales(1, 2022),
        *make_full_year_sales(2, 2022, load_date="2026-06-01"),
        *make_full_year_sales(3, 2020),
    ]
    sales_df = table(
        spark,
        "raw_sales",
        rows
        + [
            sale(1, customer_id=customer_id, sales_date=day)
            for customer_id, day in single_sale_dates.items()
        ],
    )
    spend_df = lifetime_value.aggregate_monthly_spend(
        sales_df, table(spark, "raw_products", [{"product_id": 1, "price": 10}]), AS_OF
    )
    predictions = sorted(
        lifetime_value.predict_lifetime_values(
            spend_df, table(spark, "raw_customers", [])
        ).collect()
    )
    assert [row.revenue_to_date for row in predictions] == [120, 120, 120, 10, 10, 0, 0]
    assert (
        predictions[0][1:] == predictions[1][1:]
        and predictions[4].lifetime_value > predictions[3].lifetime_value > 0
    )


def test_segment_and_taste_clusters_are_independent_of_shuffle_partition_count(spark):
    sales_df = spark.range(44_000).selectExpr(
        "id DIV 4 AS customer_id",
        "customer_id % 9 * 3 + pmod(xxhash64(id), 5) AS product_id",
        "TIMESTAMP_NTZ '2026-01-01' AS sales_date",
    )
    products_df = spark.range(30).selectExpr(
        "id AS product_id", "id DIV 5 AS category_id"
    )

    def collect_cluster_assignments(num_partitions):
        with setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            mixes_df = repartition_deterministically(
                clusters.compute_category_mixes(sales_df, products_df, range(6)),
                "customer_id",
            )
            histories_df = repartition_deterministically(
                recommendations.build_purchase_histories(sales_df, HOLDOUT_FROM),
                "customer_id",
            )
            segments_df = clusters.Segments.fit(mixes_df, range(6)).assign(mixes_df)
            taste_clusters_df = recommendations.assign_taste_clusters(histories_df)
            return collect_rows(segments_df, "customer_id", "cluster_id"), collect_rows(
                taste_clusters_df, "customer_id", "taste"
            )

    assert collect_cluster_assignments("1") == collect_cluster_assignments("4")
