"""Queries that run the operators with production settings on the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import rotate_perspectives
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.packing import SequencePacker
from tillhouse.llm.search import quantize_vectors, top_k
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import learn_lexicon, score_toxicity
from tillhouse.llm.vocabulary import get_tokenizer_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.5


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of documents outside the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def make_context_packer(tokenizer_dir: str | None = None) -> SequencePacker:
    """Create a sequence packer for the model's context length."""
    return SequencePacker(
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        CONTEXT_TOKENS,
    )


def build_manifest(pieces: DataFrame) -> DataFrame:
    """Build a manifest of packed pieces, replacing their token ids with a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a mask of that participant's messages."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_manifest(
        make_context_packer(tokenizer_dir).pieces(read_corpus(spark, data_dir))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus(spark, data_dir),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that match an earlier document exactly or approximately."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matching items."""
    return decontaminate(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = quantize_vectors(read_corpus(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors.filter("id % 100 = 0"), vectors, k=10).withColumnRenamed(
        "id", "vec_id"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard threshold 0.85, four-word shingles)."""
    return JaccardJoin(shingle_words=4, threshold=0.85).groups(
        read_corpus(spark, data_dir)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards. ``grown_shard`` is null, as a new count needs a full reshard."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", F.crc32(text_or_empty()).alias("text_crc32")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar whose lexicon is learned from the training labels only."""
    docs = read_corpus(spark, data_dir)
    return score_toxicity(
        docs, learn_lexicon(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus."""
    return remove_repeated_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )
