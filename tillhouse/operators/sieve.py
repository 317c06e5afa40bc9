"""Bloom filtering to separate the few rows that need a shuffle from those that don't."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SIEVE_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_SIEVE_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in the materialized ``keys_df`` and the rest.

    Rows with the same key, including null, land on the same side. The filter sets one bit per key hash. It is
    broadcast, so it is capped at ``max_words`` 64-bit words; more keys only raise the false positive rate.
    """
    num_words = min(keys_df.count() + 1, max_words)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    word_bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("sieve_word")).agg(
            word_bits.alias("sieve_bits")
        )
    )
    might_contain = F.getbit("sieve_bits", bit_index).eqNullSafe(1)
    joined_df = df.join(bloom_filter, word_index == F.col("sieve_word"), "left")
    return joined_df.filter(might_contain).select(*df.columns), joined_df.filter(
        ~might_contain
    ).select(*df.columns)
