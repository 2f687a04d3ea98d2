"""Top-N per group, global row numbering and pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reconflow.functions.columns import ColumnOrName
from reconflow.session import materialize

# Pages that end within this many rows use a top-k query; deeper pages number every row.
TOP_K_ROWS = 100_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    count: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per group, optionally numbered in the ``position`` column.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so each task shuffles at
    most ``count`` rows per group, regardless of group size.
    """
    rank_col = position or "_rank"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_rows = ranked.filter(col(rank_col) <= count)
    return top_rows if position else top_rows.drop(rank_col)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``position``, without moving all rows to a single partition.

    Rows are numbered within the partitions of a range sort, and each partition's offset is
    computed from the per-partition counts alone. Numbering restarts for each value of the
    ``within`` columns, which must have low cardinality.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_cols = [*within, "_part"]
    counts = sorted_df.groupBy(group_cols).agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*within).orderBy("_part")
    ) - col("n")
    offsets = counts.select(
        *group_cols, (preceding_count - col("first") + 1).alias("_shift")
    )
    return sorted_df.join(broadcast(offsets), group_cols).select(
        (col("_serial") + col("_shift")).alias("position"), *df.columns
    )


def page(
    df: DataFrame,
    where: Column | str | None = None,
    order: Sequence[ColumnOrName] | None = None,
    offset: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of a DataFrame, with each row's global row number in ``position``.

    Zero or empty arguments are treated as unset. Without ``order``, rows are sorted by all columns
    so that consecutive pages neither overlap nor leave gaps.
    """
    offset, limit = offset or 0, limit or 0
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    if isinstance(where, Column) or where:
        df = df.filter(where)
    order = order or df.columns
    if limit and offset + limit <= TOP_K_ROWS:
        position = row_number().over(Window.orderBy(*order)).cast("bigint")
        top_rows = df.orderBy(*order).limit(offset + limit)
        numbered = top_rows.select(position.alias("position"), "*")
    else:
        numbered = with_global_row_number(df, order)
    numbered = numbered.filter(col("position") > offset)
    return numbered.filter(col("position") <= offset + limit) if limit else numbered
