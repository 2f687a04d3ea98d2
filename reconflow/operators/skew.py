"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` so that adaptive execution can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    grouped by the join key, such as a lookup table with one row per key, needs no further shuffle
    and so pins each hot key to a single task. Adding a redundant join key forces that shuffle. It
    adds no cost when the side is small enough to be broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(col(join_keys[0]).cast("string")).alias("_echo")
    return (
        left.select("*", key_hash)
        .join(right.select("*", key_hash), [*join_keys, "_echo"], how)
        .drop("_echo")
    )
