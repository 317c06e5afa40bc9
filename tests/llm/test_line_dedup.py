"""Tests for line deduplication against a sequential reference implementation. All texts are synthetic."""

from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
)
from tests.support import get_physical_plan, collect_rows
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.session import setting


def reference_line_dedup(rows, window):
    seen = set()
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for pos in range(len(non_blank) - window + 1):
            line_numbers, content = zip(*non_blank[pos : pos + window])
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, cleaned_text, len(lines) if text else 0, len(removed)


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(3, "10m"), (3, "-1"), (1, "10m")]
)
def test_removes_duplicate_windows_after_first_occurrence(
    spark, window, broadcast_bytes
):
    rng = Random(15)
    lines = [*"abcdefgh", "", " ", "a\r", "\tb ", "é"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(200)]
    rows.append((200, "\n".join(f"line {n % 7000}" for n in range(20_000))))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        result = remove_repeated_lines(documents(spark, rows), window)
        assert collect_rows(
            result, "doc_id", "text", "n_lines", "n_removed_lines"
        ) == list(reference_line_dedup(rows, window))


def test_merges_overlapping_windows_and_preserves_edge_case_rows_without_python_udfs(
    spark,
):
    unchanged_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "a\nb\nother\nc\nd"),
    ]
    result = remove_repeated_lines(
        documents(spark, [*unchanged_rows, (None, "own\na\nb\nc\nd\nmine\nb\nc\nd")])
    )
    assert collect_rows(result, "doc_id", "text") == sort_rows(
        [*unchanged_rows, (None, "own\nmine")]
    )
    assert result.filter("n_removed_lines > 0").first().removed_lines == [
        (1, 5),
        (6, 9),
    ]
    assert_extra_columns_preserved(result)
    assert "Python" not in get_physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
