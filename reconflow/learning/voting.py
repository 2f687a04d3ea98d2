"""Weighted feature voting for selecting the best match from a large candidate set.

A *feature* is a ``kind`` and a ``value`` derived from a record, such as one token of a name. A
feature index maps each feature to its most likely candidate (``answer``), with a ``strength`` from
0 to 1. A record's features are looked up by equi-join, and a logistic model learns the vote weight
of each kind. Records are never compared with every candidate that shares a feature, so frequent
features add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    log2,
    when,
    zeroifnull,
)

from reconflow.functions.json_text import record
from reconflow.learning import logistic
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.skew import skew_join

FEATURE_KEYS = ["kind", "value"]
SMOOTHING_VOTES = 0.25


def explode_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Return one row per record and non-null feature. ``features`` maps kinds to value arrays."""
    structs = array(
        *(record(kind=kind, values=values) for kind, values in features.items())
    )
    exploded = df.select("*", inline(structs)).withColumn("value", explode("values"))
    return exploded.drop("values").filter(isnotnull("value"))


def aggregate_votes(
    features_df: DataFrame,
    keys: Sequence[str],
    feature_index: DataFrame,
    kinds: Iterable[str],
) -> DataFrame:
    """Aggregate votes by record and candidate into a vote ``share`` and a total per feature kind.

    Totals are log-scaled to dampen repeated votes of one kind. All values are rounded to keep
    their cardinality low for fitting.
    """
    strength = col("strength").cast("decimal(7,6)")
    sums = {
        kind: zeroifnull(F.sum(when(col("kind") == kind, strength))) for kind in kinds
    }
    by_candidate = skew_join(features_df, feature_index, FEATURE_KEYS).groupBy(
        *keys, "answer"
    )
    votes = by_candidate.agg(
        F.sum(strength).alias("share"),
        *(F.round(log2(1 + total), 1).alias(kind) for kind, total in sums.items()),
    )
    # Smooth the denominator so that shares stay low when a record has only weak votes.
    smoothed_total = F.sum("share").over(Window.partitionBy(*keys)) + SMOOTHING_VOTES
    return votes.withColumn("share", F.round(col("share") / smoothed_total, 1))


def fit_vote_weights(
    votes: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Fit weights on aggregated votes. ``keys`` must include the ground truth, ``label_col``."""
    feature_cols = [name for name in votes.columns if name not in (*keys, "answer")]
    training_df = votes.withColumn("is_right", col("answer") == col(label_col))
    return logistic.fit(training_df, feature_cols, "is_right")


def select_top_candidate(
    votes: DataFrame, keys: Sequence[str], weights: DataFrame, min_confidence: float
) -> DataFrame:
    """Return each record's top ``answer`` if its ``confidence`` is at least ``min_confidence``."""
    scored = votes.select(
        *keys, "answer", logistic.probability(weights).alias("confidence")
    )
    top_candidates = top_n_per_group(scored, keys, [desc("confidence"), "answer"])
    return top_candidates.filter(col("confidence") >= min_confidence)
