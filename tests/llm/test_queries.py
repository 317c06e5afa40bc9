"""Tests for the queries on the sample corpus, validated against DuckDB and held-out labels."""

from statistics import mean

import duckdb
import pytest

from tests.support import get_physical_plan, collect_rows, sample_data_dir
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.workspace import workspace
from tillhouse.storage.folder import Folder


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.nearest_embeddings,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_duckdb_reference(spark, query):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(getattr(duckdb_sql, query.__name__.upper()))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert collect_rows(result) == sorted(expected.fetchall())


def test_toxicity_precision_and_recall_on_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_rows = scores_df.join(
        queries.read_corpus(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert mean(row.toxic for row in labeled_rows if row.predicted) >= 0.95
    assert (
        mean(row.predicted for row in labeled_rows if row.toxic and row.quality) >= 0.95
    )
    # Overall recall is lower because some garbled texts are labeled toxic but no longer contain abusive words.
    assert mean(row.predicted for row in labeled_rows if row.toxic) >= 0.9


def test_shard_report_does_not_shuffle_text(spark):
    plan = get_physical_plan(
        queries.balanced_shards(spark, sample_data_dir("sf0.001")), "formatted"
    )
    (shuffle,) = (
        node
        for node in plan.split("\n\n")
        if node.partition(") ")[2].startswith("Exchange")
    )
    assert "text#" not in shuffle and "row#" not in shuffle


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize:
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Folder(spark, file).exists()
        raise ZeroDivisionError
    assert not Folder(spark, file).exists()
    assert Folder(spark, file.partition("/work-")[0]).exists()
