"""Churn model: the probability that a customer makes no purchase in the next three months.

The model trains on customer snapshots taken three and six months before the cutoff, whose labels are already
known. No data on or after the cutoff leaks into the features or the training set.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import zero_if_null, all_not_null
from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import day_of

HORIZON_MONTHS = 3
NUM_LOOKBACKS = 2
RANKING_BINS = 10_000

FEATURES = (
    "ln(recency_days)",
    "least(recency_days, 365) / 365",
    "ln(tenure_days)",
    "ln(visits)",
    "log1p(visits_90d)",
    "log1p(visits_365d)",
    # Expected visits since the last purchase, at the customer's historical visit rate.
    "log1p(recency_days * visits / (tenure_days - recency_days + 30))",
)


def build_snapshots(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build customer features and ``churned`` labels at the cutoff (``looks_back`` 0) and at each lookback."""
    day = F.col("day")
    snapshot_date = F.col("today")
    days_ago = F.col("days_ago")
    return (
        sales.filter(all_not_null("customer_id", "sales_date"))
        .select("customer_id", day_of("sales_date").alias("day"))
        .distinct()
        .withColumn("looks_back", F.explode(F.lit(list(range(NUM_LOOKBACKS + 1)))))
        .withColumn(
            "today", F.add_months(F.lit(cutoff), F.col("looks_back") * -HORIZON_MONTHS)
        )
        .withColumn(
            "days_ago", F.when(day < snapshot_date, F.datediff(snapshot_date, day))
        )
        .groupBy("customer_id", "looks_back")
        .agg(
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count(days_ago).alias("visits"),
            F.count_if(days_ago <= 90).alias("visits_90d"),
            F.count_if(days_ago <= 365).alias("visits_365d"),
            F.bool_and(
                (day < snapshot_date)
                | (day >= F.add_months(snapshot_date, HORIZON_MONTHS))
            ).alias("churned"),
        )
        .filter("visits > 0")
    )


def fit(snapshots: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on snapshots whose label window ends by the cutoff, or return None if none exist."""
    history = _with_features(snapshots.filter("looks_back > 0"))
    train_df = history.select(
        "features", F.col("churned").cast("double").alias("label")
    )
    return (
        None
        if train_df.isEmpty()
        else LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
    )


def score(snapshots: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return each customer's ``churn_probability`` at the cutoff, along with the actual label.

    The probability defaults to 0.5 when the history was too short to fit a model.
    """
    customers = snapshots.filter("looks_back = 0")
    probability = F.lit(0.5)
    if model:
        customers = model.transform(_with_features(customers))
        probability = vector_to_array(F.col("probability"))[1]
    return customers.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Compute calibration metrics and the ROC AUC, approximated from binned scores."""
    bins = scores.groupBy(
        F.floor(F.col("churn_probability") * RANKING_BINS).alias("bin")
    ).agg(
        F.count_if("churned").alias("gone"),
        F.count_if(~F.col("churned")).alias("stayed"),
        F.sum("churn_probability").alias("expected"),
    )
    retained_below = F.sum("stayed").over(Window.orderBy("bin")) - F.col("stayed") / 2
    churned, retained = F.sum("gone"), F.sum("stayed")
    return bins.withColumn("pairs_won", F.col("gone") * retained_below).agg(
        zero_if_null(churned + retained).alias("customers"),
        safe_divide(churned, churned + retained).alias("churned_share"),
        safe_divide(F.sum("expected"), churned + retained).alias("mean_probability"),
        safe_divide(F.sum("pairs_won"), churned * retained.cast("double")).alias("auc"),
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, FEATURES)))
    )
