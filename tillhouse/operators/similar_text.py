"""Similarity self-join: find all strings in a block within two edits of each other, without comparing all pairs.

Candidate pairs come from shared buckets, initially one per block. An oversized bucket is split on the substring
in which its strings may still differ, such that any two similar strings still share at least one bucket:

- A short string is assigned one bucket for each way to delete up to two of its characters.
- A long string is split into six segments. Two edits affect at most two of them, so it is assigned one bucket per
  pair of segments, keyed by the other four. If that bucket is also oversized, it is split on the two segments.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import nested_literal
from tillhouse.operators.frames import repartition_across_cores, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.storage.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6
SHORT_TEXT_THRESHOLD = 24
SMALL_BUCKET_THRESHOLD = 16

# Each alignment is the length difference between two strings, and the shift of the substring between the two edits.
ALIGNMENTS = tuple(
    (length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
)
CHOICES_SCHEMA = "array<struct<one: int, two: int, longer: int, shift: int>>"


def find_similar_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return pairs of distinct, similar rows in a block as structs ``a`` and ``b``, with their edit ``distance``."""
    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = F.levenshtein(f"a.{text_col}", f"b.{text_col}", MAX_EDITS)
    return (
        find_candidate_pairs(df, blocking_keys, text_col)
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def find_candidate_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return row pairs ``a`` and ``b``, once per shared bucket. The text of ``a`` is never the shorter one."""
    # Emit each row twice: as a probe for strings up to its own length, and as an index entry for other probes.
    pending_df = df.select(
        F.struct(*df.columns).alias("row"),
        F.xxhash64(*blocking_keys).alias("bucket"),
        F.col(text_col).alias("rest"),
        F.explode(F.lit([True, False])).alias("seeks"),
    )
    length = F.length("rest")
    is_probe = F.col("seeks")
    finalized_dfs = []
    while pending_df is not None:
        bucket_sizes = pending_df.groupBy("bucket").agg(
            F.count_if(is_probe).alias("seekers"), F.count_if(~is_probe).alias("sought")
        )
        entries = materialize(
            lookup(
                pending_df,
                bucket_sizes.filter("seekers > 1 AND sought > 0"),
                "bucket",
                "inner",
            )
        )
        oversized_df = repartition_across_cores(
            entries.filter(F.col("sought") > SMALL_BUCKET_THRESHOLD)
        )
        finalized_dfs.append(entries.filter(F.col("sought") <= SMALL_BUCKET_THRESHOLD))
        finalized_dfs.append(
            _bucket_by_deletions(
                oversized_df.filter(
                    length
                    <= SHORT_TEXT_THRESHOLD + F.when(is_probe, MAX_EDITS).otherwise(0)
                )
            )
        )
        long_text_df = oversized_df.filter(length > SHORT_TEXT_THRESHOLD)
        pending_df = (
            None
            if long_text_df.isEmpty()
            else materialize(_bucket_by_segments(long_text_df))
        )

    bucketed_df = materialize(union_all(finalized_dfs).select("row", "bucket", "seeks"))
    index_df = bucketed_df.filter(~is_probe).selectExpr("row AS b", "bucket")
    candidates = lookup(
        bucketed_df.filter(is_probe).selectExpr("row AS a", "bucket"),
        index_df,
        "bucket",
        "inner",
    )
    in_same_block = " AND ".join(f"a.{name} = b.{name}" for name in blocking_keys)
    length_diff = F.length(f"a.{text_col}") - F.length(f"b.{text_col}")
    return (
        candidates.filter(in_same_block)
        .filter((length_diff > 0) | ((length_diff == 0) & F.expr("a > b")))
        .select("a", "b")
    )


def _bucket_by_deletions(entries: DataFrame) -> DataFrame:
    def generate_deletions(text: Column) -> Column:
        """Return every single-character deletion of ``text``, plus ``text`` itself."""
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    deletion_variants = F.array_distinct(
        F.flatten(F.transform(generate_deletions(F.col("rest")), generate_deletions))
    )
    return entries.withColumn("rest", F.explode(deletion_variants)).withColumn(
        "bucket", F.xxhash64("bucket", "rest")
    )


def _bucket_by_segments(entries: DataFrame) -> DataFrame:
    """Emit a row per alignment and segment pair (``one``, ``two``), with those two segments as the new ``rest``."""

    def build_segment_choices(alignments: Sequence[tuple[int, int]]) -> Column:
        choices = [
            {"one": first, "two": second, "longer": length_diff, "shift": shift}
            for first, second in combinations(range(NUM_SEGMENTS), 2)
            for length_diff, shift in alignments
        ]
        return nested_literal(choices, CHOICES_SCHEMA)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    choice = F.col("choice")
    length = F.length("rest") - choice.longer
    first_start, first_end, second_start, second_end = (
        (boundary * length / NUM_SEGMENTS).cast("int")
        for boundary in (choice.one, choice.one + 1, choice.two, choice.two + 1)
    )
    first_end = first_end + choice.shift
    second_start = second_start + choice.shift
    second_end = second_end + choice.longer
    unedited_parts = (
        F.left("rest", first_start),
        slice_text(first_end, second_start),
        F.substr("rest", second_end + 1),
    )
    all_choices = F.explode(
        F.when(F.col("seeks"), build_segment_choices(ALIGNMENTS)).otherwise(
            build_segment_choices([(0, 0)])
        )
    )
    return entries.withColumn("choice", all_choices).select(
        "row",
        F.xxhash64("bucket", length, choice.one, choice.two, *unedited_parts).alias(
            "bucket"
        ),
        F.concat(
            slice_text(first_start, first_end), slice_text(second_start, second_end)
        ).alias("rest"),
        "seeks",
    )
