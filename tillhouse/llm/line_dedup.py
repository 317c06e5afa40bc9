"""Line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import unwrap_documents, join_annotations, wrap_documents
from tillhouse.llm.workspace import keep, workspace
from tillhouse.operators.lookup import lookup

TRIM_CHARS = " \t\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate runs of ``window`` consecutive lines across all documents, keeping the first occurrence.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines don't count toward a window and are removed only inside a removed one. Occurrences are ordered by
    ``doc_id``, then position, so repeats within a document count too. A duplicate window is removed in full even
    if it overlaps the first occurrence. Windows are compared by a 128-bit hash.

    Replaces ``text`` with the remaining lines and adds ``n_lines``, ``n_removed_lines`` and ``removed_lines``
    (zero-based, end-exclusive spans of line numbers). Every row is returned, even if all its lines are removed.
    Null and empty texts have no lines, and a text with fewer lines than a window is unchanged. Null ids sort
    last, and rows with the same id and text count as one document. Existing columns with the output names are
    overwritten. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    wrapped = wrap_documents(docs)
    with workspace(docs.sparkSession) as store:
        windows = store(_hash_line_windows(wrapped, window))
        position = F.struct("key", "start")
        counts = windows.groupBy("hash", "check").agg(
            F.min(position).alias("first"), F.count("*").alias("times")
        )
        repeated = store(counts.filter("times > 1").drop("times"))
        duplicates = lookup(windows, repeated, ["hash", "check"], "inner").filter(
            position > F.col("first")
        )
        duplicate_spans = keep(_merge_windows(duplicates))
    return _drop_covered_lines(join_annotations(wrapped.drop("text"), duplicate_spans))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with ``key``, ``hash``, ``check`` and the ``start`` and ``end`` line numbers."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(TRIM_CHARS))).alias("hash"),
        )

    non_blank = F.filter(
        F.transform(_split_lines(F.col("text")), hash_line),
        lambda x: x["hash"] != F.xxhash64(F.lit("")),
    )
    n_windows = F.greatest(F.size("lines") - (window - 1), F.lit(0))
    shifted = [
        F.slice("lines", n + 1, n_windows).alias(f"line_{n}") for n in range(window)
    ]
    hashes = [f"line_{n}.hash" for n in range(window)]
    windows = docs.select("key", non_blank.alias("lines")).select(
        "key", F.inline(F.arrays_zip(*shifted))
    )
    return windows.select(
        "key",
        F.xxhash64(*hashes).alias("hash"),
        F.xxhash64(F.lit(window), *hashes).alias("check"),
        F.col("line_0.number").alias("start"),
        (F.col(f"line_{window - 1}.number") + 1).alias("end"),
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into ``spans``, each with its preceding line ``gap``."""
    window_spec = Window.partitionBy("key").orderBy("start")
    gaps = windows.withColumn(
        "gap", F.col("start") - F.lag("end", default=0).over(window_spec)
    )
    with_span_ids = gaps.withColumn(
        "span", F.count_if(F.col("gap") > 0).over(window_spec)
    )
    span = F.struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("gap").alias("gap"),
    )
    spans = with_span_ids.groupBy("key", "span").agg(span.alias("covered"))
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list("covered")).alias("spans")
    )


def _drop_covered_lines(docs: DataFrame) -> DataFrame:
    def span_length(span: Column) -> Column:
        return span["end"] - span["start"]

    def span_to_mask(span: Column) -> Column:
        return F.concat(
            F.array_repeat(F.lit(False), span["gap"]),
            F.array_repeat(F.lit(True), span_length(span)),
        )

    text = F.col("row.text").cast("string")
    spans = F.coalesce("spans", F.array())
    drop_mask = F.flatten(F.transform(spans, span_to_mask))
    retained_lines = F.zip_with(
        _split_lines(text),
        drop_mask,
        lambda line, drop: F.when(~drop.eqNullSafe(True), line),
    )
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return unwrap_documents(
        docs,
        text=F.when(F.isnull("spans"), text).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        n_lines=F.when(text != "", n_newlines + 1).otherwise(0),
        n_removed_lines=F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span_length(span)
        ),
        removed_lines=F.transform(spans, lambda span: span.dropFields("gap")),
    )
