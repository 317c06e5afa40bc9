"""Exact Jaccard self-join on word shingles, grouping near duplicates into connected components.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that provably have too many unique shingles to match any other set.
3. Partition the rest into bounded-size blocks, co-locating near duplicates, and index each block.
4. Apply a prefix filter: a set probes only blocks where one of its rarest shingles is among another set's rarest.
5. Within each block, use DivideSkip to find the sets that reach the required overlap.

Each task returns a spanning forest and link counts, so the pairs of a component are never materialized.
Unless link counts are requested, sets already known to be connected don't probe each other's blocks.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    KEY_TYPE,
    doc_id_of,
    apply_text_udf,
    unwrap_documents,
    join_annotations,
    wrap_documents,
)
from tillhouse.llm.memory import release_memory
from tillhouse.llm.shingles import (
    SHINGLES_TYPE,
    SKETCH,
    Shingler,
    link_similar_sets_in_block,
)
from tillhouse.llm.workspace import Store, keep, workspace
from tillhouse.operators.components import label_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals

SCREEN_MARGIN = Fraction(5, 3)
"""Sampling rate for pruning, as a multiple of the fraction of shingles in which two linked sets may differ."""

FEW_BLOCKS = 4
"""A shingle indexed in more blocks than this is a hot key. This affects the search order, not the result."""


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle becomes
    a single shingle. A null or empty text has no shingles and is never linked, not even to another empty text.
    Shingles are compared by 64-bit hashes, so two documents of a thousand words have a 1 in 10^13 chance of a
    hash collision. Apart from that, there are no false negatives or false positives.

    Null ids sort last and are never a component's id if it has a non-null one. Rows with the same id but
    different text are separate documents. Empty input returns no rows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    def groups(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row. Other columns are ignored.

        ``component_id`` is the smallest id in the row's connected component, including its own. ``n_links``
        counts the other rows directly linked to it, including exact duplicates and repeated rows.

        Counting links requires every member of a near-duplicate cluster to probe every block the cluster spans.
        ``count_links=False`` omits that column and finds the same components, at linear cost for dense clusters.
        """
        components = self._members(docs, count_links).select(
            doc_id_of("key").alias("doc_id"),
            "n_shingles",
            doc_id_of("first").alias("component_id"),
            "n_links",
        )
        return components if count_links else components.drop("n_links")

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """Keep each component's first document, with all columns. Rows with equal id and text are one document."""
        duplicate_keys = (
            self._members(docs, count_links=False)
            .filter("key > first")
            .select("key")
            .distinct()
        )
        return unwrap_documents(
            join_annotations(
                wrap_documents(docs).drop("text"), keep(duplicate_keys), "left_anti"
            )
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _members(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's ``key``, ``n_shingles``, smallest component key (``first``) and ``n_links`` found."""
        texts = wrap_documents(docs).drop("row")
        shingler = Shingler(self.shingle_words, SCREEN_MARGIN * (1 - self._ratio))
        with workspace(docs.sparkSession) as store:
            sketch = apply_text_udf(lambda: shingler.sketches, SKETCH, F.col("text"))
            sketches = store(
                texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
            )
            by_set = sketches.filter("size > 0").groupBy("hash", "check", "size")
            sets = store(
                by_set.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
            )

            candidates = join_annotations(
                texts, store(self._screen(sets, sketches)), "inner"
            ).dropDuplicates(["key"])
            shingles = apply_text_udf(
                lambda: shingler.lists, SHINGLES_TYPE, F.col("text")
            )
            candidates = candidates.select(
                "key", "size", "copies", shingles.alias("shingles")
            )
            candidates = store(
                candidates.withColumn("set_id", F.monotonically_increasing_id())
            )
            forest = self._forest(candidates, count_links, store)

            degrees = forest.groupBy(F.col("node").alias("key")).agg(
                F.sum("links").alias("links")
            )
            components = store(label_components(degrees, "key", forest, "root"))
            n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
            labeled_sets = sets.join(components, "key", "left").select(
                "hash",
                "check",
                F.coalesce("root", "key").alias("first"),
                n_links.alias("n_links"),
            )
            members = lookup(
                sketches.drop("screened"),
                store(labeled_sets.filter("n_links > 0")),
                ["hash", "check"],
            )
            return keep(
                members.select(
                    "key",
                    F.col("size").alias("n_shingles"),
                    F.coalesce("first", "key").alias("first"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                )
            )

    def _screen(self, sets: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the candidate sets, pruning those that cannot have a link.

        Every set samples all of its shingles in the same hash range, so a shingle sampled by only one set is
        unique to it. A set that cannot reach the required overlap without its unique shingles is safe to prune.
        """
        sampled = sketches.select("hash", F.explode("screened").alias("shingle"))
        by_shingle = sampled.groupBy("shingle").agg(
            F.min("hash").alias("hash"), F.max("hash").alias("last")
        )
        unique = (
            by_shingle.filter("hash = last")
            .groupBy("hash")
            .agg(F.count("*").alias("own"))
        )
        stats = sets.withColumn(
            "namesakes", F.count("*").over(Window.partitionBy("hash"))
        ).join(unique, "hash", "left")
        max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
        candidates = stats.filter(
            _meets_threshold(max_overlap, self._ratio) | (F.col("namesakes") > 1)
        )
        return candidates.select("key", "size", "copies")

    def _forest(
        self, candidates: DataFrame, count_links: bool, store: Store
    ) -> DataFrame:
        """Find links that span every component, in one probe pass or, where that saves work, two.

        In the first pass, a hot shingle maps only to the block of its smallest set. The second pass runs the
        skipped probes, except those between two sets in the shingle's largest component so far.
        """
        blocks = store(self._homes(candidates))
        prefixes = store(self._rarest(candidates, store))
        index = store(self._offers(prefixes, blocks))

        def run_probes(probes: DataFrame) -> DataFrame:
            return store(self._search(candidates, blocks, store(probes.distinct())))

        if (
            count_links
            or (hot_keys := store(_smallest_set_per_hot_shingle(index))).isEmpty()
        ):
            return run_probes(self._visits(prefixes, index))
        first_pass_index = lookup(
            index, hot_keys.select("shingle"), "shingle", "left_anti"
        ).unionByName(hot_keys)
        forest = run_probes(self._visits(prefixes, store(first_pass_index)))

        components = label_components(
            candidates.select("set_id", "key"), "key", forest, "group"
        ).drop("key")
        labeled = store(
            lookup(prefixes, hot_keys.select("shingle"), "shingle", "left_semi").join(
                components, "set_id"
            )
        )
        largest = F.max(F.struct("count", "group"))["group"].alias("largest")
        top_components = store(
            labeled.groupBy("shingle", "group").count().groupBy("shingle").agg(largest)
        )
        joined = lookup(labeled, top_components, "shingle", "inner")
        in_largest = F.col("group") == F.col("largest")
        connected = joined.filter(in_largest)
        remaining = store(joined.filter(~in_largest))
        probes_to_remaining = self._visits(
            connected, store(self._offers(remaining, blocks))
        )
        return forest.union(
            run_probes(self._visits(remaining, index).union(probes_to_remaining))
        )

    def _homes(self, candidates: DataFrame) -> DataFrame:
        """Assign each set to an index ``block``, ordering by minimum hash, which near duplicates tend to share."""
        min_hashes = candidates.select(
            "set_id", "size", F.col("shingles")[0].alias("smallest")
        )
        totals = with_running_totals(
            min_hashes, [], ["smallest", "set_id"], size=F.col("size")
        )
        return totals.select(
            "set_id", F.expr(f"size_before div {self.block_shingles}").alias("block")
        )

    def _rarest(self, candidates: DataFrame, store: Store) -> DataFrame:
        """Return the shingles in each set's probe prefix, using the prefix filter of Xiao et al. (2008).

        If two sets share n shingles, the rarest of them is not among the n - 1 most frequent of either set.
        """
        exploded = candidates.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shared = store(
            exploded.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        rank = F.row_number().over(
            Window.partitionBy("set_id").orderBy(F.desc("holders"), "shingle")
        )
        ranked = lookup(exploded, shared, "shingle", "inner").select(
            "set_id", "size", "shingle", rank.alias("rank")
        )
        return ranked.filter(_meets_threshold(F.col("rank"), self._ratio))

    def _offers(self, prefixes: DataFrame, blocks: DataFrame) -> DataFrame:
        """Build a shingle-to-block index with each entry's smallest set (``least``) and maximum size (``most``)."""
        # The overlap is a larger fraction of the smaller of two linked sets, so a shorter index prefix suffices.
        postings = prefixes.filter(
            _meets_threshold(F.col("rank"), 2 * self._ratio / (1 + self._ratio))
        ).join(blocks, "set_id")
        smallest_set = F.min(F.struct("size", "set_id"))
        return postings.groupBy("shingle", "block").agg(
            smallest_set.alias("least"), F.max("size").alias("most")
        )

    def _visits(self, prefixes: DataFrame, index: DataFrame) -> DataFrame:
        """Return the blocks each set must probe for smaller matching sets, with one row per matching shingle."""
        size_filter = (F.col("least") < F.struct("size", "set_id")) & _meets_threshold(
            F.col("most"), self._ratio
        )
        return lookup(prefixes, index, "shingle", "inner", size_filter).select(
            "set_id", "size", "block"
        )

    def _search(
        self, candidates: DataFrame, blocks: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Match each block against its probes. If they exceed the block size, salt them and replicate the block."""
        n_salts = F.ceil(F.sum("size") / self.block_shingles)
        salt_counts = probes.groupBy("block").agg(n_salts.alias("shifts"))
        probe_side = lookup(probes, salt_counts, "block", "inner").select(
            "set_id",
            "block",
            F.pmod(F.xxhash64("set_id"), "shifts").alias("shift"),
            F.lit(True).alias("visits"),
        )
        build_side = blocks.join(salt_counts, "block").select(
            "set_id",
            "block",
            F.explode(F.expr("sequence(0, shifts - 1)")).alias("shift"),
            F.lit(False).alias("visits"),
        )
        salted = candidates.join(
            probe_side.unionByName(build_side).hint("shuffle_hash"), "set_id"
        )
        ratio = self._ratio
        schema = f"node {KEY_TYPE}, neighbour {KEY_TYPE}, links bigint"

        def find_links(block: pa.Table) -> pa.Table:
            links = link_similar_sets_in_block(block, ratio)
            release_memory()
            return links

        return salted.groupBy("block", "shift").applyInArrow(find_links, schema)


def _smallest_set_per_hot_shingle(index: DataFrame) -> DataFrame:
    """Return the index entry with the smallest set for each shingle in more than ``FEW_BLOCKS`` blocks."""
    min_entry = F.min(F.struct("least", "most", "block"))
    shingles = index.groupBy("shingle").agg(
        F.count("*").alias("blocks"), min_entry.alias("first")
    )
    return shingles.filter(F.col("blocks") > FEW_BLOCKS).select("shingle", "first.*")


def _meets_threshold(count: Column, ratio: Fraction) -> Column:
    """Check whether ``count`` is at least ``ratio`` times the ``size`` column, using integer arithmetic."""
    return count.cast("bigint") * ratio.denominator >= F.col("size") * ratio.numerator
