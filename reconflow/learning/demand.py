"""Forecast weekly orders per account and product.

Most series are too sparse to fit individually, so the trend is fitted to total demand and
allocated top-down by each series' recent share of that total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reconflow.functions.times import days_between
from reconflow.session import materialize

SERIES_KEYS = ["account_id", "sku"]


def forecast(
    outcomes: DataFrame,
    first_week: date,
    weeks: int = 4,
    half_life_weeks: float = 8.0,
    trend_weeks: int = 12,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` per series and ``week_start``, starting at ``first_week``.

    The model is fitted only to orders confirmed before ``first_week``, which must be a Monday. The
    forecast is the median order count, which minimizes the expected absolute error.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on Monday, and {first_week} is not one.")
    week, demand = col("week"), col("demand")
    weekly_demand = materialize(
        outcomes.dropna(subset=[*SERIES_KEYS, "confirmed_at"])
        .groupBy(
            *SERIES_KEYS,
            floor(days_between(lit(first_week), "confirmed_at") / 7).alias("week"),
        )
        .agg(count("*").alias("demand"))
    )
    history = weekly_demand.filter(week < 0)
    weighted_demand = F.sum(demand * F.pow(2.0, week / half_life_weeks))
    global_stats = history.agg(
        struct(weighted_demand.alias("recent"), *_linear_trend_aggs(trend_weeks))
    ).scalar()
    stats = col("overall")
    total_forecast = greatest(stats.level + stats.slope * week, lit(0.0))
    expected_demand = zeroifnull(try_divide("recent", stats.recent)) * total_forecast
    return (
        history.groupBy(SERIES_KEYS)
        .agg(weighted_demand.alias("recent"))
        .withColumn("overall", global_stats)
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .join(weekly_demand, [*SERIES_KEYS, "week"], "left")
        .select(
            *SERIES_KEYS,
            date_add(lit(first_week), 7 * week).alias("week_start"),
            zeroifnull(demand).alias("actual"),
            _poisson_median(expected_demand).alias("forecast"),
        )
    )


def _linear_trend_aggs(weeks: int) -> list[Column]:
    """Return the least-squares ``level`` (intercept at week 0) and ``slope`` of recent weekly totals.

    Both are expressed as sums over rows so that weeks without orders count as zero.
    """
    mean_week = -(weeks + 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(-weeks, 0))
    demand = when(col("week") >= -weeks, col("demand")).otherwise(0)
    slope = zeroifnull(
        try_divide(F.sum((col("week") - mean_week) * demand), lit(sum_of_squares))
    )
    return [
        (F.sum(demand) / weeks - slope * mean_week).alias("level"),
        slope.alias("slope"),
    ]


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median as ``floor(mean + 1/3 - 0.02 / mean)``, clipped at zero."""
    median = floor(mean + 1 / 3 - try_divide(lit(0.02), mean))
    return greatest(median, lit(0)).cast("double")
