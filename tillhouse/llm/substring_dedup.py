"""Substring deduplication by collinear chaining, as used in long-read aligners (Li, 2018).

1. Extract seeds from each text, by default all word 4-grams. Every repeated passage retains some of them.
2. Join each shared seed to its first occurrence, so a seed in n documents yields n anchors instead of n^2 pairs.
3. Compare, chain and align text and source word by word around every anchor, including isolated ones. The source
   lookup is skipped only where too few seeds repeat to form a passage, e.g. around a phrase shared by chance.
4. A passage's seeds may all occur even earlier in other contexts, e.g. as template lines. Realign the regions
   that are still uncovered against the first text that contains several of their seeds together.
5. Run an exact-match check, so verbatim duplicates are found regardless of where their seeds first occur.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    KEY_TYPE,
    SPANS_TYPE,
    doc_id_of,
    apply_text_udf,
    unwrap_documents,
    join_annotations,
    wrap_documents,
)
from tillhouse.llm.memory import limit_arrow_batch_size
from tillhouse.llm.passages import (
    REMOVAL_RESULT_TYPE,
    WORD_HASH_DTYPE,
    PassageRule,
    cut_spans,
)
from tillhouse.llm.seeds import SeedGenerator, chunked, earlier_occurrences
from tillhouse.llm.workspace import Store, keep, workspace
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup, shuffled_lookup
from tillhouse.operators.sizing import is_estimated_broadcastable

MATCHES_TYPE = "array<struct<source: bigint, start: int, end: int, source_start: int, source_end: int>>"

CHUNK_COLUMNS = (
    f"chunk bigint, key array<{KEY_TYPE}>, number array<bigint>, codes array<binary>"
)
SEED_COLUMNS = (
    "chunk bigint, bucket bigint, hash binary, offset binary, position binary"
)
EARLIER_OCCURRENCE_COLUMNS = (
    "chunk bigint, offset binary, source binary, source_position binary"
)
TEXT_COLUMNS = f"key {KEY_TYPE}, number bigint, codes binary"
SEED_MATCH_COLUMNS = f"{TEXT_COLUMNS}, clusters {MATCHES_TYPE}, pieces {MATCHES_TYPE}, doubtful {SPANS_TYPE}"
COMBINED_SEED_COLUMNS = (
    "number bigint, hash bigint, start int, end int, is_open boolean"
)
OCCURRENCE_COLUMNS = "number bigint, hash bigint, positions array<int>"
ALIGNED_COLUMNS = (
    f"number bigint, source bigint, spans {SPANS_TYPE}, exact {SPANS_TYPE}"
)

CHUNKS_PER_BUCKET = 4
MIN_CHUNKS_PER_PASS = 100
MAX_PASSES = 4
"""Seeds and excerpts are larger than the texts. They are shuffled one shard per pass, so only one shard is on disk."""

EXCERPTS_PER_CHUNK = 1000
"""This many excerpts are about the size of a chunk's codes. Each pass scans all texts, so fewer are not sharded."""


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove each repeated passage from all but the first document that contains it, ordered by ``doc_id``.

    Replaces ``text`` with the remaining text and adds ``n_words``, ``n_removed_words``, ``removed_spans``
    (zero-based, end-exclusive word indices) and ``source_ids`` (the earlier documents that contain the
    removed passages). All rows are returned, even if their text becomes empty.

    Passages repeated only within one document are kept. Null and empty texts have no words. Null ids sort
    last, and rows with the same id and text count as one document. Existing output columns are overwritten,
    and empty input returns no rows.
    """
    wrapped_docs = wrap_documents(docs)
    limit_arrow_batch_size(docs.sparkSession)
    with workspace(docs.sparkSession) as store:
        seed_matches, n_chunks = _find_seed_matches(
            wrapped_docs.drop("row"), rule, store
        )
        texts, keys = (seed_matches.select("number", name) for name in ("codes", "key"))
        aligned = _align_passages(seed_matches, texts, rule, n_chunks, store)
        multi_piece_texts = seed_matches.filter("size(pieces) > 1")
        multi_seed_clusters = _find_multi_seed_clusters(
            multi_piece_texts, aligned, SeedGenerator(rule), store
        )
        aligned = aligned.unionByName(
            _align_passages(
                multi_seed_clusters,
                multi_piece_texts.select("number", "codes"),
                rule,
                n_chunks,
                store,
            )
        )

        candidates = seed_matches.filter("size(doubtful) > 0").select(
            "number", "doubtful", "codes"
        )
        duplicates = store(
            aligned.drop("exact").unionByName(
                _find_exact_repeats(candidates, aligned, rule, store)
            )
        )
        id_lookup = keys.select(
            F.col("number").alias("source"), doc_id_of("key").alias("source_id")
        )
        source_ids = F.sort_array(F.collect_set("source_id")).alias("source_ids")
        spans_per_text = (
            lookup(duplicates, id_lookup, "source", "inner")
            .groupBy("number")
            .agg(_collect_spans("spans"), source_ids)
        )
        annotations = keep(spans_per_text.join(keys, "number").drop("number"))

    text = F.col("row.text").cast("string")
    removal_result = apply_text_udf(
        lambda: cut_spans, REMOVAL_RESULT_TYPE, text, F.col("spans")
    )
    return unwrap_documents(
        join_annotations(wrapped_docs.drop("text"), annotations).withColumn(
            "cut", removal_result
        ),
        text=F.coalesce(F.col("cut.remainder").cast("string"), text),
        n_words=F.col("cut.n_words"),
        n_removed_words=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
        source_ids=F.coalesce("source_ids", F.array()),
    )


def _find_seed_matches(
    texts: DataFrame, rule: PassageRule, store: Store
) -> tuple[DataFrame, int]:
    """Return the ``SeedGenerator.traced`` output for the deduplicated texts, and the number of chunks."""
    sorted_texts = (
        texts.repartitionByRange("key").dropDuplicates(["key"]).orderBy("key")
    )
    with workspace(texts.sparkSession) as temp_store:
        chunks = temp_store(sorted_texts.mapInArrow(chunked, CHUNK_COLUMNS))
        n_chunks = chunks.count()
        passes = _get_pass_count(n_chunks)
        buckets_per_pass = n_chunks // (CHUNKS_PER_BUCKET * passes) + 1
        seed_generator = SeedGenerator(rule, passes * buckets_per_pass)
        occurrence_dfs = []
        match_dfs = []
        for first_bucket in range(0, seed_generator.buckets, buckets_per_pass):
            generate_seeds = partial(
                seed_generator.dealt,
                range(first_bucket, first_bucket + buckets_per_pass),
            )
            seeds = chunks.select("chunk", "codes").mapInArrow(
                generate_seeds, SEED_COLUMNS
            )
            occurrence_dfs.append(
                temp_store(
                    seeds.groupBy("bucket").applyInArrow(
                        earlier_occurrences, EARLIER_OCCURRENCE_COLUMNS
                    )
                )
            )
        # Codes and earlier occurrences are usually less than half the size of the seeds.
        for shard_filter in _shares("chunk", (passes + 1) // 2):
            grouped_chunks, grouped_occurrences = (
                df.filter(shard_filter).groupBy("chunk")
                for df in (chunks, union_all(occurrence_dfs))
            )
            shard_matches = grouped_chunks.cogroup(grouped_occurrences).applyInArrow(
                lambda chunk, occurrences: seed_generator.traced(chunk, occurrences),
                SEED_MATCH_COLUMNS,
            )
            match_dfs.append(store(shard_matches))
        return union_all(match_dfs), n_chunks


def _get_pass_count(n_chunks: int) -> int:
    return min(n_chunks // MIN_CHUNKS_PER_PASS + 1, MAX_PASSES)


def _shares(column: str, passes: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(column), F.lit(passes)) == shard for shard in range(passes)
    ]


def _find_multi_seed_clusters(
    seed_matches: DataFrame,
    aligned: DataFrame,
    seed_generator: SeedGenerator,
    store: Store,
) -> DataFrame:
    """Return texts with ``clusters`` linking each uncovered seed combination to the first text that contains it."""
    aligned_spans = aligned.groupBy("number").agg(
        _collect_spans("spans"), _collect_spans("exact")
    )
    pieces = seed_matches.select("number", "pieces").join(
        aligned_spans, "number", "left"
    )
    source_bounds = (
        F.col(bound).alias(f"source_{bound}") for bound in ("start", "end")
    )
    first_occurrence = F.min(
        F.struct(F.col("number").alias("source"), *source_bounds)
    ).alias("first")
    with workspace(seed_matches.sparkSession) as temp_store:
        combined_seeds = temp_store(
            pieces.mapInArrow(seed_generator.combined, COMBINED_SEED_COLUMNS)
        )
        hash_stats = combined_seeds.groupBy("hash").agg(
            first_occurrence, F.expr("max(IF(is_open, number, NULL)) AS last")
        )
        source_lookup = temp_store(
            hash_stats.filter("first.source < last").select("hash", "first.*")
        )
        anchors = lookup(
            combined_seeds.filter("is_open"), source_lookup, "hash", "inner"
        ).filter("source < number")
        position_bins = (
            F.expr(f"{bound} div {4 * seed_generator.rule.min_words}")
            for bound in ("start", "source_start")
        )
        starts = (F.min(bound).alias(bound) for bound in ("start", "source_start"))
        ends = (F.max(bound).alias(bound) for bound in ("end", "source_end"))
        clusters = anchors.groupBy("number", "source", *position_bins).agg(
            *starts, *ends
        )
        cluster = F.struct("source", "start", "end", "source_start", "source_end")
        clusters_per_text = clusters.groupBy("number").agg(
            F.collect_list(cluster).alias("clusters")
        )
        return store(
            clusters_per_text.join(seed_matches.select("number", "codes"), "number")
        )


def _align_passages(
    texts: DataFrame, sources: DataFrame, rule: PassageRule, n_chunks: int, store: Store
) -> DataFrame:
    """Align passages around each text's ``clusters``. Sources get a wider margin because a text may omit words."""

    def extract_excerpt(
        start_col: str, end_col: str, margin: int
    ) -> tuple[Column, Column]:
        first_word = F.greatest(F.col(start_col) - margin, F.lit(0))
        bytes_per_word = WORD_HASH_DTYPE.itemsize
        return first_word, F.substring(
            "codes",
            first_word * bytes_per_word + 1,
            (F.col(end_col) + margin - first_word) * bytes_per_word,
        )

    offset, text_excerpt = extract_excerpt("start", "end", rule.min_words)
    _, source_excerpt = extract_excerpt(
        "source_start", "source_end", round(rule.min_words * (2 - rule.min_identity))
    )
    clusters = texts.select("number", "codes", F.inline("clusters"))
    sources = sources.withColumnRenamed("number", "source")
    results = []
    if (passes := _get_pass_count(n_chunks)) > 1:
        n_excerpts = texts.select(F.explode("clusters.start")).count()
        passes = min(passes, n_excerpts // (EXCERPTS_PER_CHUNK * n_chunks) + 1)
    join_fn = lookup if is_estimated_broadcastable(sources) else shuffled_lookup
    for shard_filter in _shares("source", passes):
        shard_clusters = clusters.filter(shard_filter)
        excerpts = shard_clusters.withColumns(
            {"offset": offset, "excerpt": text_excerpt}
        ).drop("codes")
        pairs = join_fn(
            excerpts,
            sources.filter(shard_filter),
            ["source"],
            "inner",
            keys_like=shard_clusters,
        )
        pairs = pairs.select(
            "number",
            "source",
            "offset",
            "excerpt",
            source_excerpt.alias("source_excerpt"),
        )
        results.append(store(pairs.mapInArrow(rule.aligned, ALIGNED_COLUMNS)))
    return union_all(results)


def _find_exact_repeats(
    candidates: DataFrame, aligned: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Find exact duplicates missed by the anchors, by comparing n-grams of ``min_words`` words.

    All seeds of such an n-gram are marked ``doubtful`` in every document that contains it. N-grams known to match
    an earlier text exactly can be skipped: they are already removed and cannot be a first occurrence.
    """
    exact_spans = aligned.groupBy("number").agg(_collect_spans("exact"))
    ngrams = store(
        candidates.join(exact_spans, "number", "left").mapInArrow(
            rule.open_runs, OCCURRENCE_COLUMNS
        )
    )
    spans = F.transform(
        "positions",
        lambda pos: F.struct(pos.alias("start"), (pos + rule.min_words).alias("end")),
    )
    duplicates = _with_first_occurrence(ngrams, store).filter("source < number")
    return duplicates.select("number", "source", spans.alias("spans"))


def _collect_spans(column: str) -> Column:
    return F.flatten(F.collect_list(column)).alias(column)


def _with_first_occurrence(occurrences: DataFrame, store: Store) -> DataFrame:
    """Keep hashes that occur in multiple documents, adding the ``source`` and position of their first occurrence."""
    location = F.struct(
        F.col("number").alias("source"), F.col("positions")[0].alias("source_position")
    )
    hash_stats = occurrences.groupBy("hash").agg(
        F.min(location).alias("first"), F.max("number").alias("last")
    )
    return lookup(
        occurrences,
        store(hash_stats.filter("first.source < last").select("hash", "first.*")),
        "hash",
        "inner",
    )
