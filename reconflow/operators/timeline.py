"""Operators on time-ordered rows per key.

Keys may be heavily skewed, so these operators never sort all of a key's rows in one task. They
split time into buckets, summarize each bucket with a map-side partial aggregate, and run the
per-key window over the summaries, whose count is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from reconflow.functions.columns import is_true
from reconflow.functions.times import to_date, days_apart, time_bucket
from reconflow.operators.reshape import union_all

TIME_BUCKET_SIZE = timedelta(hours=1)


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row numbers and neighboring values per key, like row_number, lag and lead.

    ``order_by`` lists a non-null timestamp followed by tie-breakers. ``position`` names a new
    one-based row number column. ``previous`` and ``following`` map output columns to source
    columns; each output gets the nearest non-null value before or after the row.
    """
    lookups = [
        (output_col, source_col, max_by, asc)
        for output_col, source_col in (previous or {}).items()
    ]
    lookups += [
        (output_col, source_col, min_by, desc)
        for output_col, source_col in (following or {}).items()
    ]
    bucketed = df.withColumns(
        {"_key": struct(*keys), "_slot": time_bucket(order_by[0], TIME_BUCKET_SIZE)}
    )
    key_window = Window.partitionBy("_key")
    bucket_window = Window.partitionBy("_key", "_slot")

    bucket_aggs = []
    carryover_exprs = []
    output_exprs = {}
    if position:
        bucket_aggs.append(count("*").alias(position))
        carryover_exprs.append(
            F.sum(position)
            .over(_preceding_rows_frame(key_window.orderBy("_slot")))
            .alias(position)
        )
        output_exprs[position] = zeroifnull(position) + row_number().over(
            bucket_window.orderBy(*order_by)
        )
    for output_col, source_col, agg_func, direction in lookups:
        bucket_aggs.append(
            agg_func(source_col, when(isnotnull(source_col), struct(*order_by))).alias(
                output_col
            )
        )
        preceding_buckets = _preceding_rows_frame(
            key_window.orderBy(direction("_slot"))
        )
        carryover_exprs.append(
            last(output_col, ignorenulls=True).over(preceding_buckets).alias(output_col)
        )
        preceding_rows = _preceding_rows_frame(
            bucket_window.orderBy(*map(direction, order_by))
        )
        output_exprs[output_col] = coalesce(
            last(source_col, ignorenulls=True).over(preceding_rows), output_col
        )

    buckets = (
        bucketed.groupBy("_key", "_slot")
        .agg(*bucket_aggs)
        .select("_key", "_slot", *carryover_exprs)
    )
    return (
        bucketed.join(buckets, ["_key", "_slot"])
        .withColumns(output_exprs)
        .drop("_key", "_slot")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    ``right`` must have one row per key and timestamp. Null keys and timestamps never match.
    """
    value_cols = [name for name in right.columns if name not in by]
    right_events = right.dropna(subset=[*by, right_on]).select(
        *by, col(right_on).alias("_time"), struct(*value_cols).alias("_change")
    )
    left_events = left.select(
        *by, col(left_on).alias("_time"), struct("*").alias("_reading")
    )
    events = union_all(right_events, left_events.dropna(subset="_time"))
    forward_filled = with_sequence_columns(
        events.withColumn("_is_reading", isnotnull("_reading")),
        by,
        ["_time", "_is_reading"],
        previous={"_in_force": "_change"},
    )
    joined = forward_filled.filter("_is_reading").select("_reading.*", "_in_force.*")
    return union_all(joined, left.filter(isnull(left_on)))


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    tolerance_days: int | None = None,
) -> DataFrame:
    """Join each left row to the right row with the same keys that is nearest in calendar days.

    Adds the right columns and ``days_apart``, all null if no candidate is within the tolerance.
    Ties are broken by the earlier timestamp, then by the other right columns in ascending order.
    """
    candidate = struct(
        right_on, *(c for c in right.columns if c not in (*by, right_on))
    )
    left_with_day = left.withColumn("_day", to_date(left_on))
    candidates = right.select(
        *by, to_date(right_on).alias("_day"), candidate.alias("_offer")
    )
    daily_candidates = (
        union_all(candidates, left_with_day.select(*by, "_day"))
        .dropna(subset=[*by, "_day"])
        .groupBy(*by, "_day")
        .agg(F.min("_offer").alias("_offer"))
    )

    def find_nearest(sort_order: Column) -> Column:
        neighbor = last("_offer", ignorenulls=True).over(
            Window.partitionBy(*by).orderBy(sort_order)
        )
        distance = days_apart("_day", neighbor[right_on])
        within_tolerance = (
            distance.isNotNull()
            if tolerance_days is None
            else distance <= tolerance_days
        )
        return when(
            within_tolerance,
            struct(distance.alias("days_apart"), neighbor.alias("offer")),
        )

    nearest = least(find_nearest(asc("_day")), find_nearest(desc("_day")))
    nearest_by_day = daily_candidates.select(*by, "_day", nearest.alias("_nearest"))
    return left_with_day.join(nearest_by_day, [*by, "_day"], "left").select(
        *left.columns, "_nearest.offer.*", "_nearest.days_apart"
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most ``gap`` apart.

    Adds ``burst_start``, a struct of the first row's ``order_by`` columns, and ``burst_size``.
    Null keys are treated as equal. Buckets are one gap wide, so a bucket never spans two sessions.
    """
    time_col = order_by[0]
    bucketed = df.withColumns(
        {"_key": struct(*keys), "_slot": time_bucket(time_col, gap)}
    )
    buckets = bucketed.groupBy("_key", "_slot").agg(
        F.min(struct(*order_by)).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("n"),
    )
    key_window = Window.partitionBy("_key").orderBy("_slot")
    continues_session = is_true(
        col("first")[time_col] <= lag("last").over(key_window) + lit(gap)
    )
    session_start = last(when(~col("continues"), col("first")), ignorenulls=True).over(
        key_window
    )
    session_buckets = (
        buckets.withColumn("continues", continues_session)
        .withColumn("burst_start", session_start)
        .withColumn(
            "burst_size", F.sum("n").over(Window.partitionBy("_key", "burst_start"))
        )
    )
    return bucketed.join(session_buckets, ["_key", "_slot"]).select(
        *df.columns, "burst_start", "burst_size"
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
