"""Bloom filtering to drop non-matching rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the broadcast size regardless of the number of keys. Each word holds 64 bits.
_BITMAP_WORDS = 1 << 18


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Each key in ``keys_df`` sets one bit of a broadcast bitmap. Key types must match on both sides.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_index = pmod(xxhash64(key), lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "_word")
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(df.columns)
