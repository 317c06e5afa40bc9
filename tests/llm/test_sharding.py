"""Tests that shards are contiguous and balanced by size. All texts are synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
)
from tests.support import get_physical_plan, collect_rows
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.session import setting


def make_corpus():
    rng = Random(12)
    return [(n**5, "é" * rng.randrange(300)) for n in range(-100, 400)]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_assigns_shard_by_midpoint_byte_offset(spark, partitions):
    sizes = [len(text.encode()) + 16 for _, text in make_corpus()]
    expected = []
    offset = 0
    slots = Counter()
    shard_bytes = Counter()
    for (doc_id, _), size in zip(make_corpus(), sizes):
        shard = (2 * offset + size) * 7 // (2 * sum(sizes))
        expected.append((doc_id, size, shard, slots[shard]))
        offset, slots[shard], shard_bytes[shard] = (
            offset + size,
            slots[shard] + 1,
            shard_bytes[shard] + size,
        )
    with setting(spark, "spark.sql.shuffle.partitions", partitions):
        assert (
            collect_rows(
                assign_shards(documents(spark, make_corpus()), 7),
                "doc_id",
                "size",
                "shard",
                "slot",
            )
            == expected
        )
    assert all(
        abs(shard_bytes[shard] - sum(sizes) / 7) < max(sizes) for shard in range(7)
    )


def test_edge_case_rows_get_unique_slots_without_python_udfs(spark):
    sharded_df = assign_shards(
        documents(spark, EDGE_CASE_DOCUMENTS).withColumn("Shard", F.lit("old")), 40
    )
    assignments = collect_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert sort_rows(row[2:] for row in assignments) == sort_rows(EDGE_CASE_DOCUMENTS)
    counts = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in counts for slot in range(counts[shard])
    ]
    assert (assignments[0][2], assignments[-1][2]) == (-5, None)
    assert_extra_columns_preserved(sharded_df)
    assert "Python" not in get_physical_plan(sharded_df)


def test_skewed_null_ids_are_spread_across_tasks_without_changing_assignments(spark):
    docs = documents(spark, [(n if n % 3 else None, f"text {n}") for n in range(3000)])
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        single_partition_rows = collect_rows(
            assign_shards(docs, 7), "text", "shard", "slot"
        )
    with setting(spark, "spark.sql.shuffle.partitions", "30"):
        sharded_df = assign_shards(docs, 7).withColumn("task", F.spark_partition_id())
        multi_partition_rows = collect_rows(sharded_df, "text", "shard", "slot", "task")
    assert [row[:3] for row in multi_partition_rows] == single_partition_rows
    assert max(Counter(row[3] for row in multi_partition_rows).values()) < 250


def test_shard_files_preserve_document_order(spark, tmp_path):
    write_shards(
        documents(spark, make_corpus()).select("doc_id", "text"),
        str(tmp_path / "shards"),
        3,
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        (row["doc_id"], row["text"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ] == make_corpus()


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
