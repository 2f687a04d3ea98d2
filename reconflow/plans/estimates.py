"""Volume and latency metrics that use partial aggregation to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from reconflow.functions.json_text import serialize
from reconflow.functions.times import format_month, seconds_between
from reconflow.operators.totals import rollup_with_subtotals
from reconflow.plans.submissions import join_by_request
from reconflow.session import materialize

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches stay small and exact.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def build_patient_sketches(submissions: DataFrame) -> DataFrame:
    """Count submissions and build a HyperLogLog sketch of patients per clinic name and month."""
    patient_key = serialize(array("first_name", "last_name", "dob"))
    grouped = submissions.dropna(subset="account_name").groupBy(
        "account_name", format_month("submitted_at").alias("submission_month")
    )
    return grouped.agg(
        F.count("*").alias("submissions"),
        hll_sketch_agg(patient_key, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_patient_counts(sketches: DataFrame) -> DataFrame:
    """Merge any set of sketches to estimate distinct patients per month, per clinic and overall."""
    return rollup_with_subtotals(
        sketches,
        {"account_name": "account", "submission_month": "month"},
        submissions=F.sum("submissions"),
        patients=hll_sketch_estimate(hll_union_agg("sketch")),
    )


def estimate_order_lag_quantiles(
    submissions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Estimate quantiles of submission-to-order lag, in seconds, per product and month."""
    confirmations = outcomes.select("request_key", "confirmed_at").dropna()
    lag = seconds_between("submitted_at", "confirmed_at")
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        join_by_request(submissions, confirmations)
        .groupBy(
            "product_short_name", format_month("submitted_at").alias("submission_month")
        )
        .agg(
            F.count("*").alias("confirmed"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_shared_emails(
    submissions: DataFrame, min_count: int = 10, share_divisor: int = 10_000
) -> DataFrame:
    """Find emails with at least ``min_count`` submissions and ``1 / share_divisor`` of the total.

    The counts are exact: after deduplication, counting emails takes one shuffle of narrow rows and
    avoids the second pass that a frequent-items sketch needs to confirm its candidates.
    """
    counts = materialize(
        submissions.groupBy("email").agg(F.count("*").alias("estimated_submissions"))
    )
    count = col("estimated_submissions")
    total = col("total_submissions")
    frequent = counts.filter(count >= min_count)
    with_total = frequent.withColumn(
        "total_submissions", counts.select(F.sum(count)).scalar()
    )
    return with_total.filter(count * share_divisor >= total)
