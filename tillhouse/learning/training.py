"""Shared training utilities: deterministic partitioning of examples and metrics reporting on held-out sales."""

import logging
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tillhouse.storage.scratch import checkpoint
from tillhouse.storage.warehouse import LEARNING, Warehouse

log = logging.getLogger(__name__)

MIN_EXAMPLES_PER_PARTITION = 10_000
MAX_PARTITIONS = 4_000


def repartition_deterministically(examples: DataFrame, *key_cols: str) -> DataFrame:
    """Checkpoint the examples, partitioned and sorted only by ``key_cols``.

    Spark seeds training randomness per partition. A fixed layout makes the same examples produce the same
    model, regardless of session settings, input file splits or any other rows in those files.
    """
    checkpointed = checkpoint(examples)
    n_partitions = min(
        ceil(checkpointed.count() / MIN_EXAMPLES_PER_PARTITION), MAX_PARTITIONS
    )
    return checkpoint(
        checkpointed.repartition(max(n_partitions, 1), *key_cols).sortWithinPartitions(
            *key_cols
        )
    )


def fit_kmeans(estimator: KMeans, examples: DataFrame) -> KMeansModel:
    """Fit k-means and log whether it converged or reached the iteration limit."""
    model = estimator.fit(examples)
    if model.summary.numIter < estimator.getMaxIter():
        log.info("k-means converged after %d passes", model.summary.numIter)
    else:
        log.warning(
            "k-means was stopped after %d passes, and may not have converged",
            model.summary.numIter,
        )
    return model


def report_quality(warehouse: Warehouse, model_name: str, metrics: DataFrame) -> None:
    """Publish a model's single row of holdout metrics as ``<model_name>_quality`` and log it."""
    published = warehouse.publish_table(LEARNING, f"{model_name}_quality", metrics)
    log.info("%s on held-out sales: %s", model_name, published.first().asDict())
