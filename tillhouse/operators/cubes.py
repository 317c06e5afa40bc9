"""Exact distinct counts for every cell of a cube, without replicating each row for every grouping set."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import nested_literal, zero_if_null, sum_columns

WORD_BITS = 64


def count_distinct_in_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    members: Sequence[str],
    **cols_by_alias: str,
) -> DataFrame:
    """Compute ``grouping_id()`` and the distinct count of each given column, as ``df.cube(*dimensions)`` would.

    The last dimension must be a low-cardinality string column whose values are null or in ``members``. Each
    counted value is first reduced to a bitmap of the members it occurs with. Only the bitmaps are then expanded
    into the grouping sets of the other dimensions, and values with identical bitmaps are counted together.
    """
    *other_dims, last_dim = dimensions
    value_cols = list(cols_by_alias.values())
    member_array = nested_literal(list(members), "array<string>")
    bitmap_words = _build_one_hot_bitmap(
        zero_if_null(F.array_position(member_array, F.col(last_dim))), len(members) + 1
    )
    bitmap_aggs = [F.bit_or(word).alias(word) for word in bitmap_words]
    grouping_sets = [
        [*value_cols, *subset]
        for size in range(len(other_dims) + 1)
        for subset in combinations(other_dims, size)
    ]
    bitmap_counts = (
        df.withColumns(bitmap_words)
        .groupingSets(
            [[value_col, *other_dims] for value_col in value_cols],
            *value_cols,
            *other_dims,
        )
        .agg(*bitmap_aggs)
        .groupingSets(grouping_sets, *value_cols, *other_dims)
        .agg(F.grouping_id().alias("totalled"), *bitmap_aggs)
        .groupBy(*other_dims, "totalled", *bitmap_words)
        .agg(
            *(
                F.count(value_col).alias(name)
                for name, value_col in cols_by_alias.items()
            )
        )
    )
    # Bit 0 represents null, and index -1 represents the total across all members.
    bit = F.col("bit")
    is_set = (
        F.getbit(
            F.get(F.array(*bitmap_words), F.floor(bit / WORD_BITS).cast("int")),
            bit % WORD_BITS,
        )
        == 1
    )
    return (
        bitmap_counts.withColumn(
            "bit", F.explode(F.sequence(F.lit(-1), F.lit(len(members))))
        )
        .filter(F.when(bit < 0, True).otherwise(is_set))
        .groupBy(
            *other_dims,
            F.get(member_array, bit - 1).alias(last_dim),
            (F.col("totalled") * 2 + (bit < 0).cast("int")).alias("grouping_id"),
        )
        .agg(*sum_columns(*cols_by_alias))
    )


def _build_one_hot_bitmap(bit_index: Column, num_bits: int) -> dict[str, Column]:
    """Return enough 64-bit word columns to hold ``num_bits`` bits, with only ``bit_index`` set."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % WORD_BITS).cast("int")
    )
    return {
        f"_word_{offset}": F.when(
            bit_index.between(offset, offset + WORD_BITS - 1), bit_mask
        ).otherwise(0)
        for offset in range(0, num_bits, WORD_BITS)
    }
