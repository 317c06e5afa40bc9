"""Toxicity scoring with a weighted clause grammar and an insult lexicon learned from labelled data."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    apply_text_udf,
    unwrap_documents,
    text_or_empty,
    wrap_documents,
)
from tillhouse.llm.grammar import (
    ABUSE,
    INSULT,
    MATCHABLE_SYMBOLS,
    SLIGHT,
    UNTARGETED_WEIGHTS,
    WORD,
    SEED_LEXICON,
    Transducer,
    build_abuse_grammar,
    match_clauses,
)
from tillhouse.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    build_byte_classes,
    lengths_to_offsets,
)
from tillhouse.llm.workspace import workspace

Lexicon = Mapping[str, float]
"""Maps insult stems (word prefixes) to strengths of up to 1. A stem ending in a space matches a whole word."""

STEM_LENGTHS = range(3, 9)

MIN_EVIDENCE = 9.0
"""Minimum log-likelihood ratio for a stem's toxic rate to count as higher than the base rate."""

MIN_PROBABILITY = 0.1
"""Stems with a lower probability of making a text toxic are excluded from the lexicon."""

INSULT_COUNT_CAP = 32
"""Higher per-text insult counts are rounded down to a power of two to keep each stem's histogram small."""

SHORT_TEXT_MAX_WORDS = 150
"""Learned stems count twice in texts of up to this many words and punctuation marks, as chance matches are rarer."""

STRINGS = pa.list_(pa.string())
CLAUSES = pa.list_(
    pa.struct([("kind", pa.string()), ("weight", pa.float64()), ("words", pa.string())])
)

WORDS_AND_PUNCTUATION = build_byte_classes(ASCII_NON_ALPHANUMERIC, alone=b'",;:.!?\n')

# Normalize typographic quotes, English contractions and all other non-ASCII symbols for the grammar.
NORMALIZATION_RULES = (
    ("[“”„«»]", '"'),
    (r"n['’]t\b", " not"),
    (r"['’]ll\b", " will"),
    (r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "),
)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 5_000,
) -> Lexicon:
    """Learn the word stems that predict toxicity from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Reads the full text of at most ``max_examples`` labelled documents, sampled by id hash, and selects up to
    ``max_stems`` stems that occur mostly, and significantly more often, in toxic texts. Each gets a maximum
    likelihood estimate of the probability that one occurrence makes a text toxic. This is high for words that are
    toxic alone, lower for words also used in clean texts, and near zero for words only seen among many insults.

    Null labels, null ids and labels without a matching document are ignored. An id with conflicting labels counts
    as toxic, and duplicate texts count once. The lexicon is empty if there are no toxic examples.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    sampled_labels = valid_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
        < 2 * max_examples
    )
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    training_labels = F.broadcast(
        sampled_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    labelled_docs = docs.select(
        "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).join(training_labels, "doc_id")

    with workspace(docs.sparkSession) as store:
        examples = store(
            labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        stems = _select_predictive_stems(examples, max_stems)
        # Stems that merely co-occur with insults inflate the per-text insult counts, so refit without them.
        initial_probs = _estimate_stem_probabilities(examples, stems)
        probs = _estimate_stem_probabilities(
            examples,
            [
                stem
                for stem in stems
                if initial_probs.get(stem, 0) >= MIN_PROBABILITY / 3
            ],
        )
    return {
        stem: min(prob / UNTARGETED_WEIGHTS[ABUSE], 1.0)
        for stem, prob in probs.items()
        if prob >= MIN_PROBABILITY
    }


def _select_predictive_stems(examples: DataFrame, max_stems: int) -> list[str]:
    """Return the top stems by log-likelihood ratio. Ties favour longer stems, which match fewer unseen words.

    Within each text, a stem is counted once per distinct word that starts with it.
    """
    tokenized = examples.select(
        "toxic",
        apply_text_udf(lambda: _get_distinct_words, STRINGS, F.col("text")).alias(
            "words"
        ),
    )
    grouped_words = tokenized.select("toxic", F.explode("words").alias("word")).groupBy(
        "word"
    )
    prefixes = F.array(
        *(
            F.substring(F.concat("word", F.lit(" ")), 1, length)
            for length in STEM_LENGTHS
        )
    )
    stems = grouped_words.agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("uses")
    )
    stems = stems.withColumn("stem", F.explode(F.array_distinct(prefixes))).groupBy(
        "stem"
    )

    total_toxic, total_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)

    def log_likelihood_ratio(
        n_toxic: Column, n_clean: Column, toxic_rate: Column
    ) -> Column:
        return n_toxic * F.log(toxic_rate / base_rate) + n_clean * F.log(
            (1 - toxic_rate) / (1 - base_rate)
        )

    n_toxic = F.sum("toxic")
    n_clean = F.sum("uses") - F.sum("toxic")
    toxic_rate = n_toxic / (n_toxic + n_clean + 1)
    # When toxic examples are common, most of the evidence comes from texts without the stem being clean.
    n_other_toxic = F.greatest(total_toxic - n_toxic, F.lit(0))
    n_other_clean = F.greatest(total_clean - n_clean, F.lit(0))
    other_toxic_rate = (n_other_toxic + base_rate) / (n_other_toxic + n_other_clean + 1)
    evidence = log_likelihood_ratio(
        n_toxic, n_clean, toxic_rate
    ) + log_likelihood_ratio(n_other_toxic, n_other_clean, other_toxic_rate)
    scored_stems = stems.agg(toxic_rate.alias("share"), evidence.alias("evidence"))
    predictive_stems = scored_stems.filter(
        (F.col("share") >= (1 + base_rate) / 2) & (F.col("evidence") >= MIN_EVIDENCE)
    )
    return [
        row.stem
        for row in predictive_stems.orderBy(
            F.desc("evidence"), F.length("stem").desc(), "stem"
        ).take(max_stems)
    ]


def _estimate_stem_probabilities(
    examples: DataFrame, stems: list[str]
) -> dict[str, float]:
    """Estimate the probability that one occurrence makes a text toxic, for each stem that is a word's first match."""
    stem_matcher = partial(_match_stems, pa.array(stems, pa.string()))
    matched = examples.select(
        "toxic",
        apply_text_udf(lambda: stem_matcher, STRINGS, F.col("text")).alias("stems"),
    )
    n_matches = F.size("stems")
    insult_count = (
        F.when(n_matches < INSULT_COUNT_CAP, n_matches)
        .otherwise(2 ** F.floor(F.log2(n_matches)))
        .cast("bigint")
        .alias("insults")
    )
    occurrences = matched.select(
        F.explode("stems").alias("stem"), "toxic", insult_count
    )
    stats_by_stem = defaultdict(list)
    for stem, *stats in sorted(
        occurrences.groupBy(*occurrences.columns).count().collect()
    ):
        stats_by_stem[stem].append(stats)
    return {
        stem: _estimate_max_likelihood_probability(*np.array(stats).T)
        for stem, stats in stats_by_stem.items()
    }


def _estimate_max_likelihood_probability(
    is_toxic: np.ndarray, insult_counts: np.ndarray, occurrence_counts: np.ndarray
) -> float:
    """Fit a stem's probability to its occurrences by text label and insult count, plus one clean pseudocount."""
    candidate_probs = np.arange(1, 100) / 100
    clean_probs = 1 - candidate_probs[:, None]
    log_likelihood = (
        np.where(
            is_toxic,
            np.log(1 - clean_probs**insult_counts) / insult_counts,
            np.log(clean_probs),
        )
        @ occurrence_counts
    )
    return candidate_probs[
        np.argmax(log_likelihood + np.log(1 - candidate_probs))
    ].item()


def score_toxicity(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add ``clauses`` (the insults and threats matched by the grammar) and a toxicity ``score`` from 0 to 1.

    Each clause has a ``kind``, ``weight`` and ``words``. The score is the probability that at least one clause is
    abusive, treating the weights as independent probabilities (noisy-OR). Without a ``lexicon``, only the built-in
    words match. Scores depend only on the text, and no shuffle is required.

    Texts with no match, including null and empty texts, score 0. Invalid UTF-8 bytes act as word separators.
    Rows are scored independently, regardless of id. Existing output columns are overwritten, and empty input
    returns no rows.
    """
    grammar = build_abuse_grammar()
    stems = dict(lexicon or {})
    clauses = apply_text_udf(
        lambda: ClauseFinder(grammar, stems), CLAUSES, F.make_valid_utf8("text")
    )
    clean_prob = F.aggregate(
        "clauses", F.lit(1.0), lambda acc, clause: acc * (1 - clause["weight"])
    )
    return unwrap_documents(
        wrap_documents(docs).withColumn("clauses", clauses),
        score=1 - clean_prob,
        clauses=F.col("clauses"),
    )


def _tokens(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the word and punctuation tokens, their distinct values, and each token's index into those values."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words.split(texts, WORDS_AND_PUNCTUATION)
    encoded = words.spellings().dictionary_encode()
    return words, encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def _extract_stems(distinct_words: pa.Array) -> list[pa.Array]:
    """Return one array of word stems for each stem length."""
    padded_words = pc.binary_join_element_wise(distinct_words, "", " ")
    return [pc.utf8_slice_codeunits(padded_words, 0, length) for length in STEM_LENGTHS]


def _get_distinct_words(texts: pa.Array) -> pa.Array:
    words, distinct_words, word_ids = _tokens(texts)
    ids_per_text = [
        pc.unique(word_ids[start:end]) for start, end in pairwise(words.bounds)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, ids_per_text))),
        distinct_words.take(pa.concat_arrays(ids_per_text)),
    )


def _match_stems(stems: pa.Array, texts: pa.Array) -> pa.Array:
    """For each text, list each word's first match in ``stems``, if any. Matches in short texts are listed twice."""
    words, distinct_words, word_ids = _tokens(texts)
    first_match = pc.min_element_wise(
        *(pc.index_in(prefixes, stems) for prefixes in _extract_stems(distinct_words))
    ).take(word_ids)
    match_positions = np.flatnonzero(first_match.is_valid())
    match_positions = np.repeat(
        match_positions, 1 + _short_text_mask(words)[match_positions]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(match_positions, words.bounds),
        stems.take(first_match.take(match_positions)),
    )


def _short_text_mask(words: Words) -> np.ndarray:
    return np.repeat(words.counts <= SHORT_TEXT_MAX_WORDS, words.counts)


class ClauseFinder:
    """Match the grammar against texts line by line, skipping lines that contain no matchable symbol."""

    def __init__(self, grammar: Transducer, lexicon: Lexicon):
        symbol_by_word = {
            word: symbol
            for symbol, words in SEED_LEXICON.items()
            for word in words.split()
        }
        self._grammar = grammar
        self._words = pa.array(symbol_by_word.keys())
        self._symbols = pa.array(symbol_by_word.values())
        self._stems = pa.array(lexicon.keys(), pa.string())
        self._strengths = pa.array(lexicon.values(), pa.float64())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, distinct_words, word_ids = _tokens(texts)
        symbols, strengths = (
            values[word_ids] for values in self._readings(distinct_words)
        )
        # The strength at which one occurrence is as likely to be abusive as at least one of two.
        boosted_strengths = np.minimum(
            strengths * (2 - strengths * UNTARGETED_WEIGHTS[ABUSE]), 1.0
        )
        strengths = np.where(_short_text_mask(words), boosted_strengths, strengths)
        newline_positions = np.flatnonzero(
            word_ids == distinct_words.index("\n").as_py()
        )
        line_bounds = np.union1d(
            words.bounds, np.append(newline_positions, newline_positions + 1)
        )
        candidate_lines = np.unique(
            np.searchsorted(
                line_bounds,
                np.flatnonzero(np.isin(symbols, MATCHABLE_SYMBOLS)),
                "right",
            )
            - 1
        )
        starts = line_bounds[candidate_lines]
        ends = line_bounds[candidate_lines + 1]

        clauses_per_text = [[] for _ in range(len(texts))]
        for text_index, line in zip(
            words.text_of(starts), map(slice, starts, ends), strict=True
        ):
            for clause in match_clauses(
                self._grammar, symbols[line].tolist(), strengths[line].tolist()
            ):
                clause_bytes = words.lowered[
                    words.starts[line][clause.start] : words.ends[line][clause.end - 1]
                ]
                clauses_per_text[text_index].append(
                    (clause.kind, clause.weight, clause_bytes.decode())
                )
        return pa.array(clauses_per_text, CLAUSES)

    def _readings(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and strength. A learned stem promotes ``WORD`` or ``SLIGHT`` to ``INSULT``."""
        seed_symbols = (
            self._symbols.take(pc.index_in(distinct_words, self._words))
            .fill_null(WORD)
            .to_numpy()
        )
        strengths_by_length = (
            self._strengths.take(pc.index_in(stems, self._stems))
            for stems in _extract_stems(distinct_words)
        )
        learned_strengths = pc.max_element_wise(0.0, *strengths_by_length).to_numpy()
        is_learned = (learned_strengths > 0) & np.isin(seed_symbols, (WORD, SLIGHT))
        return np.where(is_learned, INSULT, seed_symbols), np.where(
            is_learned, learned_strengths, 1.0
        )
