"""One-to-one matching of two DataFrames by nearest date."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    inline,
    least,
    lit,
    pandas_udf,
    sequence,
    struct,
    unix_date,
)

from reconflow.functions.times import to_date
from reconflow.operators.reshape import union_all
from reconflow.operators.timeline import with_sequence_columns
from reconflow.session import (
    materialize,
    pickle_module_by_value,
    get_num_compute_partitions,
)

pickle_module_by_value(__name__)

# Each key's blocks are split into ranges of this many pairs, which are exploded in parallel.
PAIRS_PER_RANGE = 10_000
_BLOCKS_TYPE = "array<struct<left_day int, left_used bigint, right_day int, right_used bigint, size bigint>>"


def match_one_to_one(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_order: Sequence[str],
    right_order: Sequence[str],
    tolerance_days: int,
) -> DataFrame:
    """Match each left row to a distinct right row with the same key, nearest dates first.

    Each ordering is a non-null timestamp followed by tie-breakers. The result is equivalent to
    ranking all pairs within the tolerance by ``days_apart``, ``left_order`` and ``right_order``,
    then greedily accepting each pair whose rows are both unmatched. Unmatched left rows get nulls.

    Candidate pairs are never enumerated. Greedy matching consumes each day's rows in order, so the
    allocation depends only on daily row counts, of which a key has at most one per calendar day
    and side. Rows are then joined on their rank within the day.
    """
    left_ranked = _rank_within_day(left, by, left_order, "left")
    right_ranked = _rank_within_day(right, by, right_order, "right")
    days = union_all(
        left_ranked.select(
            by, col("left_day").alias("day"), lit(True).alias("is_left")
        ),
        right_ranked.select(
            by, col("right_day").alias("day"), lit(False).alias("is_left")
        ),
    )
    counts_by_key = (
        days.groupBy(by, "day")
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
        .groupBy(by)
        .agg(collect_list(struct("day", "lefts", "rights")).alias("days"))
    )

    @pandas_udf(_BLOCKS_TYPE)
    def allocate_blocks_udf(daily_counts: pd.Series) -> pd.Series:
        return daily_counts.map(lambda counts: _allocate_blocks(counts, tolerance_days))

    step, start = col("step"), col("first_step")
    rank_pairs = (
        counts_by_key.select(by, inline(allocate_blocks_udf("days")))
        .withColumn(
            "first_step", explode(sequence(lit(1), "size", lit(PAIRS_PER_RANGE)))
        )
        .repartition(
            get_num_compute_partitions(left.sparkSession),
            by,
            "left_day",
            "right_day",
            start,
        )
        .withColumn(
            "step", explode(sequence(start, least("size", start + PAIRS_PER_RANGE - 1)))
        )
        .select(
            by,
            "left_day",
            "right_day",
            (col("left_used") + step).alias("left_place"),
            (col("right_used") + step).alias("right_place"),
            F.abs(col("left_day") - col("right_day")).alias("days_apart"),
        )
    )
    right_matches = rank_pairs.join(right_ranked, [by, "right_day", "right_place"])
    joined = left_ranked.join(right_matches, [by, "left_day", "left_place"], "left")
    return joined.select(
        *left.columns, *(c for c in right.columns if c != by), "days_apart"
    )


def _rank_within_day(
    df: DataFrame, by: str, order: Sequence[str], side: str
) -> DataFrame:
    dated = df.withColumn(f"{side}_day", unix_date(to_date(order[0])))
    return materialize(
        with_sequence_columns(
            dated, [by, f"{side}_day"], order, position=f"{side}_place"
        )
    )


def _allocate_blocks(
    daily_counts: Sequence[dict], tolerance_days: int
) -> list[tuple[int, ...]]:
    """Greedily allocate blocks of consecutive rows between one key's left and right days."""
    left_counts = {
        entry["day"]: entry["lefts"] for entry in daily_counts if entry["lefts"]
    }
    right_counts = {
        entry["day"]: entry["rights"] for entry in daily_counts if entry["rights"]
    }
    left_used = dict.fromkeys(left_counts, 0)
    right_used = dict.fromkeys(right_counts, 0)
    offsets = range(-tolerance_days, tolerance_days + 1)
    day_pairs = [
        (abs(n), day, day + n)
        for day in left_counts
        for n in offsets
        if day + n in right_counts
    ]
    blocks = []
    for _, left, right in sorted(day_pairs):
        size = min(
            left_counts[left] - left_used[left], right_counts[right] - right_used[right]
        )
        if size:
            blocks.append((left, left_used[left], right, right_used[right], size))
            left_used[left] += size
            right_used[right] += size
    return blocks
