"""Verify that table writes are atomic and touch only the affected files."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import inject_failure, collect_rows, collect_values
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import SHARED_FOLDER_CONFIG_KEY, get_shared_folder
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import MARTS, Warehouse

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def make_monthly_df(spark, *rows):
    return create_literal_df(spark, rows, "month date, id int")


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    warehouse.publish_table(MARTS, "numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.publish_table(
            MARTS, "numbers", spark.range(100).union(inject_failure(spark.range(1)))
        )
    table = warehouse.table(MARTS, "numbers")
    assert (
        collect_values(table.read(), "id")
        == collect_values(warehouse.read(MARTS, "numbers"), "id")
        == [0, 1, 2]
    )
    assert len(table.unused_folders()) == 1


def test_republish_replaces_all_partitions_without_affecting_existing_readers(
    spark, warehouse
):
    previous_df = warehouse.publish_table(
        MARTS,
        "t",
        make_monthly_df(spark, (JANUARY, 1), (None, 2)),
        partition_by="month",
    )
    assert collect_values(warehouse.read(MARTS, "t"), "id") == [1, 2]
    warehouse.publish_table(
        MARTS, "t", make_monthly_df(spark, (FEBRUARY, 3)), partition_by="month"
    )
    assert collect_rows(warehouse.read(MARTS, "t"), "month", "id") == [(FEBRUARY, 3)]
    assert collect_rows(previous_df) == [(None, 2), (JANUARY, 1)]


def test_republish_allows_schema_change(spark, warehouse):
    warehouse.publish_table(MARTS, "t", spark.range(1))
    warehouse.publish_table(MARTS, "t", spark.range(1).withColumn("tag", F.lit("new")))
    assert collect_rows(warehouse.read(MARTS, "t")) == [(0, "new")]


def test_publish_does_not_overwrite_table_it_does_not_own(spark, warehouse):
    warehouse.create_layer(MARTS)
    spark.range(2).write.saveAsTable(warehouse.identifier(MARTS, "theirs"))
    with pytest.raises(ValueError, match="was not published by this warehouse"):
        warehouse.publish_table(MARTS, "theirs", spark.range(5))
    assert warehouse.read(MARTS, "theirs").count() == 2


def test_rejects_sql_injection_in_target_name(spark, tmp_path):
    with pytest.raises(ValueError, match="target's name"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_replace_partitions_preserves_files_of_other_partitions(spark, warehouse):
    table = warehouse.table(MARTS, "t", partition_by="month")
    table.replace(make_monthly_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    january_files = table.read([JANUARY]).inputFiles()
    table.replace_partitions(
        [FEBRUARY, None], make_monthly_df(spark, (FEBRUARY, 4)), {"step": 2}
    )
    reopened_table = warehouse.table(MARTS, "t")
    assert collect_rows(reopened_table.read()) == [(JANUARY, 1), (FEBRUARY, 4)]
    assert reopened_table.read([JANUARY]).inputFiles() == january_files
    assert reopened_table.notes == {"step": 2}


def test_small_appends_are_compacted(spark, warehouse):
    table = warehouse.table(MARTS, "t", partition_by="month")
    folder_counts = []
    for row_id in range(10):
        table.append_merging(
            make_monthly_df(spark, (JANUARY if row_id % 2 else None, row_id)), every=3
        )
        folder_counts.append(len(table.version.folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_values(table.read(), "id") == list(range(10))


def test_second_writer_fails_on_commit_conflict(spark, warehouse):
    first_writer = warehouse.table(MARTS, "t")
    second_writer = warehouse.table(MARTS, "t")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert warehouse.table(MARTS, "t").read().count() == 1


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table(MARTS, "t")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="don't fit"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table(MARTS, "t").read()


def fake_cluster_session(conf: dict):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            fake_cluster_session({SHARED_FOLDER_CONFIG_KEY: "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(fake_cluster_session({}))


def test_remaining_concurrent_jobs_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_partitioned_write_avoids_sort(spark, warehouse):
    df = spark.range(400, numPartitions=1).selectExpr("id", "int(id % 40) AS part")
    assert collect_rows(
        warehouse.publish_table(MARTS, "parted", df, partition_by="part")
    ) == collect_rows(df)
    table_name = warehouse.identifier(MARTS, "parted")
    (plan,) = spark.sql(
        f"EXPLAIN INSERT INTO {table_name} SELECT id, int(id % 40) FROM range(400)"
    ).first()
    assert "WriteFiles" in plan and "Sort " not in plan


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    table = Table(session, str(tmp_path))
    table.replace(session.range(10))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    table.append(session.range(10))
    assert {path.split(".")[-2] for path in table.read().inputFiles()} == {
        "zstd",
        "snappy",
    }
    assert table.read().count() == 20
