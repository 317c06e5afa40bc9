"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "hash",
    "first",
    "found",
    "spans",
    "rank",
    "partition",
    "pool",
    "original",
    "a.b",
)

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n\n"),
    (9004, "word"),
    (9005, "Zoë’s İ ſ ǅ 漢字 🙂 \x00 \x1c \x85 a\xa0b \uffff"),
    (9006, "x" * 30_000),
    (9007, "the very same row"),
    (9007, "the very same row"),
    (9007, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-5, "a text with a negative id"),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that the extra columns added by ``documents`` are unchanged in the first row."""
    row = result.first().asDict()
    assert [row[name] for name in INTERNAL_COLUMN_NAMES] == list(INTERNAL_COLUMN_NAMES)


def random_words(rng: Random, count: int, vocabulary: int = 100_000) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
