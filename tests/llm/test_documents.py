"""Tests that joining annotations to documents with a Bloom filter matches a plain join."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import collect_rows
from tillhouse.llm.documents import join_annotations, wrap_documents
from tillhouse.llm.workspace import keep


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr("tillhouse.llm.documents.MAX_SIEVE_WORDS", 2)
    docs = wrap_documents(
        documents(spark, [*EDGE_CASE_DOCUMENTS, *((n, "same") for n in range(300))])
    )
    annotations_df = keep(
        docs.filter("key.id % 3 = 1")
        .select("key", F.col("key.digest").alias("note"))
        .distinct()
    )
    columns = ["key.id", "text", *(["note"] if how != "left_anti" else [])]
    assert collect_rows(
        join_annotations(docs, annotations_df, how), *columns
    ) == collect_rows(docs.join(annotations_df, "key", how), *columns)
