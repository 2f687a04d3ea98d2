"""Salting helpers that split skewed join groups into tiles small enough for a single task.

A group within the size limit is a single tile. A larger group is hash-partitioned into salt
buckets, and each tile covers a pair of buckets. No rows are dropped, and each required pair of rows
is compared in exactly one tile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform_values,
    when,
    xxhash64,
    zeroifnull,
)

from reconflow.functions.columns import ColumnOrName, column
from reconflow.llm.frames import materialize_to_parquet

TILE_KEYS = ["tile_row", "tile_column"]


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], limit: int, **weights: Column
) -> DataFrame:
    """Return groups where any total weight exceeds ``limit``, with a salt count per weight."""
    salt_counts = [
        ceil(F.sum(w) / limit).cast("int").alias(name) for name, w in weights.items()
    ]
    sizes_df = df.groupBy(*keys).agg(*salt_counts)
    return materialize_to_parquet(
        sizes_df.filter(greatest(lit(1), *weights) > 1), "oversized-groups"
    )


def with_salt_counts(
    df: DataFrame, oversized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the salt counts from ``find_oversized_groups``, defaulting to 1 for other groups."""
    count_cols = [name for name in oversized_df.columns if name not in keys]
    return df.join(oversized_df, list(keys), "left").fillna(1, count_cols)


def assign_self_join_tiles(
    df: DataFrame, keys: Sequence[str], row_id: Column, limit: int, crowd: Column
) -> DataFrame:
    """Assign tiles for a self-join within each group, adding ``part`` and the ``TILE_KEYS`` columns.

    Diagonal tiles cover pairs within one bucket; other tiles cover pairs across their two buckets.
    ``crowd`` is a low-cardinality label, and rows that share a positive value need not be compared.
    In an oversized group, each label gets its own buckets, and those of a positive label are paired
    only with buckets of other labels.
    """
    crowd = crowd.cast("long")
    grouped_counts = df.groupBy(*keys, crowd.alias("kind")).count().groupBy(*keys)
    salt_counts = collect_list(struct("kind", ceil(col("count") / limit)))
    sizes_df = grouped_counts.agg(
        F.sum("count").alias("rows"), map_from_entries(salt_counts).alias("parts")
    )
    oversized_df = materialize_to_parquet(
        sizes_df.filter(col("rows") > limit).drop("rows"), "oversized-groups"
    )

    def list_bucket_ids(label: Column, count: Column) -> Column:
        return sequence(shiftleft(label, 32), shiftleft(label, 32) + count - 1)

    bucket_id = shiftleft(crowd, 32) + compute_salt(row_id, col("parts")[crowd])
    paired_counts = map_filter(
        "parts", lambda label, _: (label == 0) | (label != crowd)
    )
    paired_buckets = flatten(
        map_values(transform_values(paired_counts, list_bucket_ids))
    )
    replicated_df = df.join(oversized_df, list(keys), "left").select(
        "*",
        zeroifnull(bucket_id).alias("part"),
        explode(coalesce(paired_buckets, lit([0]))).alias("other"),
    )
    tile_coords = least("part", "other"), greatest("part", "other")
    return replicated_df.withColumns(dict(zip(TILE_KEYS, tile_coords))).drop(
        "parts", "other"
    )


def assign_cross_join_tiles(
    df: DataFrame,
    keys: Sequence[str],
    is_left: Column,
    row_id: Column,
    weight: Column,
    limit: int,
) -> DataFrame:
    """Add ``TILE_KEYS`` columns for cross joining each group's ``is_left`` rows with the rest."""
    oversized_df = find_oversized_groups(
        df,
        keys,
        limit,
        left_parts=when(is_left, weight),
        right_parts=when(~is_left, weight),
    )
    opposite_salts = when(is_left, all_salts("right_parts")).otherwise(
        all_salts("left_parts")
    )
    replicated_df = with_salt_counts(df, oversized_df, keys).withColumn(
        "other", explode(opposite_salts)
    )
    tile_coords = (
        when(is_left, compute_salt(row_id, "left_parts")).otherwise(col("other")),
        when(is_left, col("other")).otherwise(compute_salt(row_id, "right_parts")),
    )
    return replicated_df.withColumns(dict(zip(TILE_KEYS, tile_coords))).drop(
        "left_parts", "right_parts", "other"
    )


def compute_salt(row_id: Column, num_salts: ColumnOrName) -> Column:
    return pmod(xxhash64(row_id, lit("part")), column(num_salts)).cast("int")


def all_salts(num_salts_col: str) -> Column:
    return sequence(lit(0), col(num_salts_col) - 1)
