"""Five-stage pipeline that turns raw documents into packed training sequences using ``tillhouse.llm``.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the labels and
benchmark tables. Every stage except the last preserves the input schema. Handling of null IDs, duplicate rows
and empty tables is defined by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    make_context_packer,
    build_manifest,
    read_corpus,
    read_training_labels,
)
from tillhouse.llm.toxicity import learn_lexicon, score_toxicity
from tillhouse.llm.workspace import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold. Null and empty texts are kept."""
    lexicon = learn_lexicon(docs, read_training_labels(spark, sf_dir))
    return (
        score_toxicity(_pack_original_row(docs), lexicon)
        .filter(F.col("score") < TOXICITY_THRESHOLD)
        .select("original.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, keeping the first, and drop documents left blank as a result."""
    cleaned_df = remove_repeated_lines(_pack_original_row(docs))
    return _restore_with_cleaned_text(
        cleaned_df.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicated(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark and drop documents that are mostly contaminated."""
    cleaned_df = decontaminate(
        _pack_original_row(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _restore_with_cleaned_text(cleaned_df.filter(~F.col("rejected")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into context-length sequences and return a manifest of each piece's position."""
    return build_manifest(make_context_packer().pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and nest the full row in a struct so output columns can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def _restore_with_cleaned_text(cleaned_df: DataFrame) -> DataFrame:
    """Restore the original rows with the cleaned text, recomputing ``n_chars`` where the text changed."""
    columns = {
        name: F.col("original")[name]
        for name in cleaned_df.schema["original"].dataType.names
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("text") != columns["text"], F.length("text")
        ).otherwise(columns["n_chars"])
    columns["text"] = F.col("text")
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))
