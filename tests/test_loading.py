"""Tests that each file is loaded atomically and exactly once. All file contents are synthetic."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    csv_text,
    write_landing_files,
    collect_rows,
    sales_line,
    table,
    collect_values,
)
from tillhouse.loading.changes import audit_loaded_files
from tillhouse.loading.loads import (
    ABORTED,
    LOADED,
    LoadResult,
    load_feed,
    validate_files,
)
from tillhouse.loading.quarantine import load_with_quarantine, get_quarantine_table
from tillhouse.loading.raw_table import Load, RawTable
from tillhouse.session import setting
from tillhouse.sources.archive import restore_files
from tillhouse.sources.csv_files import MAX_FOLDERS_PER_LISTING_TASK, FeedFolder
from tillhouse.sources.schemas import CATEGORIES, SALES, CsvFormat
from tillhouse.storage.warehouse import RAW

DAY = date(2026, 6, 4)


def make_sales_csv(*ids):
    return csv_text(SALES, *map(sales_line, ids))


def loaded_ids(warehouse):
    return collect_values(RawTable(warehouse, SALES).read(), "sales_id")


def test_records_are_typed_and_include_source_file_and_load_date(warehouse, tmp_path):
    line = '-1,,"",4,"5",0.25,12.3456,2023-10-01 00:30:00.120," a,""b"" "'
    path = "sales/a b/c+d%20é[10:30].csv"
    landing_dir = write_landing_files(
        tmp_path / "in box", {path: csv_text(SALES, line, line_end="\r\n")}
    )
    load_feed(warehouse, landing_dir, SALES, DAY)
    expected_values = (
        -1,
        None,
        None,
        4,
        5,
        Decimal("0.25"),
        Decimal("12.3456"),
        datetime(2023, 10, 1, 0, 30, 0, 120000),
    )
    assert collect_rows(RawTable(warehouse, SALES).read()) == [
        (*expected_values, ' a,"b" ', DAY, path)
    ]


def test_each_file_is_loaded_once_even_if_it_arrives_with_an_old_mtime(
    warehouse, tmp_path
):
    landing_dir = write_landing_files(tmp_path, {"sales/a.csv": make_sales_csv(1, 2)})
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 1, 2
    )
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 1, 0
    )
    write_landing_files(tmp_path, {"sales/copy.csv": make_sales_csv(1, 2)})
    os.utime(tmp_path / "sales/copy.csv", (1e9, 1e9))
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 2, 2
    )
    assert loaded_ids(warehouse) == [1, 1, 2, 2]


def test_loaded_files_are_not_reread_when_an_older_invalid_file_is_pending(
    spark, warehouse, tmp_path
):
    load_feed(
        warehouse,
        write_landing_files(
            tmp_path, {"sales/old.csv": make_sales_csv(1), "sales/blank.csv": "\n\n"}
        ),
        SALES,
        DAY,
    )
    source = FeedFolder(
        spark,
        write_landing_files(
            tmp_path, {"sales/new.csv": make_sales_csv(2), "sales/bad.csv": "?"}
        ),
        SALES,
    )
    os.utime(tmp_path / "sales/bad.csv", (1e9, 1e9))
    raw_table = RawTable(warehouse, SALES)
    lines_df = Load(raw_table, source, raw_table.inventory(source), DAY).lines
    assert set(collect_values(lines_df, "file_path")) == {
        "sales/new.csv",
        "sales/bad.csv",
    }


def test_dot_and_underscore_prefixed_paths_are_not_skipped(spark, warehouse, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_late/d.csv",
        ".deep/_er/e.csv",
        "_f.csv.tmp",
        "g.CSV",
    ]
    landing_dir = write_landing_files(
        tmp_path,
        {
            f"sales/{name}": make_sales_csv(sales_id)
            for sales_id, name in enumerate(names)
        },
    )
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 5, 5
    )
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 5, 0
    )
    write_landing_files(tmp_path, {"sales/_bad.csv": make_sales_csv("seven")})
    assert load_feed(warehouse, landing_dir, SALES, DAY).status == ABORTED
    invalid_files_df = validate_files(spark, landing_dir).filter(
        "malformed_records > 0"
    )
    assert collect_rows(invalid_files_df, "file_path", "feed_loadable") == [
        ("sales/_bad.csv", False)
    ]
    assert loaded_ids(warehouse) == [0, 1, 2, 3, 4]


def test_listing_finds_all_files_in_a_large_directory_tree(spark, tmp_path):
    folders = [f"sales/{n % 7}/{n}" for n in range(3 * MAX_FOLDERS_PER_LISTING_TASK)]
    paths = sorted(
        f"{folder}/{name}" for folder in folders for name in ("a.csv", "b/c.csv")
    )
    source = FeedFolder(
        spark, write_landing_files(tmp_path, dict.fromkeys(paths, "")), SALES
    )
    assert collect_values(source.files(), "file_path") == paths


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 7])
def test_each_line_is_read_once_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    source = FeedFolder(
        spark,
        write_landing_files(
            tmp_path, {"sales/a.csv": "\ufeffone\r\n\n\nzwölf\na\nthe last"}
        ),
        SALES,
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(block_bytes)):
        lines = collect_rows(source.lines(), "block_start", "position", "text")
    assert [text for _, _, text in lines] == ["one", "", "", "zwölf", "a", "the last"]


def test_files_modified_after_load_are_reported_and_not_reloaded(
    warehouse, tmp_path, caplog
):
    names = ["edited", "grown", "gone", "rewritten", "disguised"]
    landing_dir = write_landing_files(
        tmp_path,
        {
            "sales/empty.csv": "",
            **{f"sales/{name}.csv": make_sales_csv(1, 2) for name in names},
        },
    )
    for file in tmp_path.glob("sales/*"):
        os.utime(file, (1e9, 1e9))
    load_feed(warehouse, landing_dir, SALES, DAY)
    changes = {
        "edited": (2, 1),
        "grown": (1, 2, 3),
        "rewritten": (1, 2),
        "disguised": (1, 3),
    }
    write_landing_files(
        tmp_path,
        {f"sales/{name}.csv": make_sales_csv(*ids) for name, ids in changes.items()},
    )
    os.utime(tmp_path / "sales/disguised.csv", (1e9, 1e9))
    (tmp_path / "sales/gone.csv").unlink()

    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 5, 0, files_changed=3
    )
    assert "3 loaded files, such as sales/edited.csv" in caplog.text
    size = len(make_sales_csv(1, 2))
    assert collect_rows(audit_loaded_files(warehouse, landing_dir).drop("feed")) == [
        ("sales/disguised.csv", "changed", size, size, 2),
        ("sales/edited.csv", "changed", size, size, 2),
        ("sales/empty.csv", "unchanged", 0, 0, 0),
        ("sales/gone.csv", "missing", size, None, 2),
        ("sales/grown.csv", "changed", size, len(make_sales_csv(1, 2, 3)), 2),
        ("sales/rewritten.csv", "unchanged", size, size, 2),
    ]


def test_malformed_record_blocks_feed_until_its_file_is_fixed(warehouse, tmp_path):
    load_feed(
        warehouse,
        write_landing_files(tmp_path, {"sales/a.csv": make_sales_csv(1)}),
        SALES,
        DAY,
    )
    landing_dir = write_landing_files(
        tmp_path,
        {"sales/b.csv": make_sales_csv(2), "sales/c.csv": make_sales_csv(3, "four")},
    )
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", ABORTED, 3, 0
    )
    RawTable(warehouse, SALES).register()
    assert (
        loaded_ids(warehouse)
        == collect_values(warehouse.read(RAW, "raw_sales"), "sales_id")
        == [1]
    )
    load_feed(
        warehouse,
        write_landing_files(tmp_path, {"sales/c.csv": make_sales_csv(3, 4)}),
        SALES,
        DAY,
    )
    RawTable(warehouse, SALES).register()
    assert collect_values(warehouse.read(RAW, "raw_sales"), "sales_id") == [1, 2, 3, 4]


def test_uncommitted_load_is_not_visible_and_can_be_retried(spark, warehouse, tmp_path):
    landing_dir = write_landing_files(tmp_path, {"sales/a.csv": make_sales_csv(1)})
    source = FeedFolder(spark, landing_dir, SALES)
    raw_table = RawTable(warehouse, SALES)
    Load(raw_table, source, raw_table.inventory(source), DAY)
    assert loaded_ids(warehouse) == []
    load_feed(warehouse, landing_dir, SALES, DAY)
    assert loaded_ids(warehouse) == [1]


def test_empty_and_header_only_files_load_with_zero_records(warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"sales/a.csv": make_sales_csv(), "sales/b.csv": ""}
    )
    assert load_feed(warehouse, landing_dir, SALES, DAY) == LoadResult(
        "sales", LOADED, 2, 0
    )
    assert loaded_ids(warehouse) == []


def test_feed_supports_custom_csv_format(warehouse, tmp_path):
    feed = replace(CATEGORIES, csv=CsvFormat("*.txt", separator=";", quote="'"))
    files = {
        "categories/a.txt": "category_id;category_name\n1;'tea; it''s hot'\n",
        "categories/b.csv": "other",
    }
    load_feed(warehouse, write_landing_files(tmp_path, files), feed, DAY)
    assert collect_rows(RawTable(warehouse, feed).read(), *feed.columns) == [
        (1, "tea; it's hot")
    ]


def test_line_numbers_are_correct_when_a_file_spans_multiple_partitions(
    spark, warehouse, tmp_path
):
    bad_line_numbers = {4, 250, 401}
    lines = [
        sales_line(line_number, quantity="x" if line_number in bad_line_numbers else 1)
        for line_number in range(4, 402)
    ]
    landing_dir = write_landing_files(
        tmp_path, {"sales/big.csv": "\n\n" + csv_text(SALES, *lines)}
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        assert (
            FeedFolder(spark, landing_dir, SALES)
            .lines()
            .select("block_start")
            .distinct()
            .count()
            > 8
        )
        records_df = load_with_quarantine(warehouse, landing_dir, SALES, DAY)
        assert collect_rows(validate_files(spark, landing_dir)) == [
            ("sales/big.csv", "sales", True, 398, 3, False)
        ]
    assert records_df.filter("line_number <> sales_id").isEmpty()
    assert collect_values(
        get_quarantine_table(warehouse, SALES).read(), "line_number"
    ) == sorted(bad_line_numbers)
    assert loaded_ids(warehouse) == sorted(set(range(4, 402)) - bad_line_numbers)


def test_csv_parser_edge_cases_are_validated_like_other_lines(warehouse, tmp_path):
    cr_joined_records = "\r".join(map(sales_line, range(5000)))
    special_chars = "\uffffx\ue000\ue002\ue000\ue001"
    lines = [
        cr_joined_records,
        sales_line("1\uffff"),
        sales_line(2) + special_chars,
        f'3,,,,,,,,"{"," * 50_000}"',
    ]
    records_df = load_with_quarantine(
        warehouse,
        write_landing_files(tmp_path, {"sales/a.csv": csv_text(SALES, *lines)}),
        SALES,
        DAY,
    )
    expected_outcomes = [
        (2, "bad_field_count"),
        (3, "bad_value"),
        (4, LOADED),
        (5, LOADED),
    ]
    assert collect_rows(records_df, "line_number", "outcome") == expected_outcomes
    assert (
        collect_values(get_quarantine_table(warehouse, SALES).read(), "rejected_text")
        == lines[:2]
    )
    assert (
        RawTable(warehouse, SALES)
        .read()
        .filter("sales_id = 2")
        .first()
        .transaction_number
        == f"T2{special_chars}"
    )


def test_each_record_is_loaded_or_quarantined_exactly_once_after_failed_commit(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = write_landing_files(
        tmp_path,
        {
            "sales/a.csv": make_sales_csv(1, "two"),
            "sales/b.csv": f"id\n{sales_line(3)}",
        },
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Load, "commit", None)
        load_with_quarantine(warehouse, landing_dir, SALES, DAY)
    assert load_with_quarantine(warehouse, landing_dir, SALES, DAY).count() == 3
    assert load_with_quarantine(warehouse, landing_dir, SALES, DAY).count() == 0
    assert loaded_ids(warehouse) == [1]
    assert collect_rows(
        get_quarantine_table(warehouse, SALES).read().drop("folder")
    ) == [
        ("sales/a.csv", 3, "bad_value", sales_line("two")),
        ("sales/b.csv", 2, "bad_header", sales_line(3)),
    ]


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    archive_df = table(
        spark, "landing_files", [{"file_path": "../escaped.csv", "file_text": "x"}]
    )
    with pytest.raises(Exception, match="leads out of the landing area"):
        restore_files(archive_df, str(tmp_path / "landing"))
    assert not (tmp_path / "escaped.csv").exists()
