"""Fuzzy best-match join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
)

from reconflow.functions.columns import int_divide
from reconflow.functions.similarity import edit_score
from reconflow.functions.text import fold, fold_sorted, word_bigrams
from reconflow.functions.weighted import weighted_score
from reconflow.operators.edit_join import (
    EditTolerance,
    bigrams,
    find_pairs_within_tolerance,
)
from reconflow.operators.reshape import with_pushdown_barrier, union_all
from reconflow.operators.signatures import (
    find_seed_candidates,
    materialize_with_features,
)
from reconflow.operators.weighted_join import best_weighted_pairs
from reconflow.session import materialize

# Below this length, only an exact match scores 100, regardless of the scorer.
_MIN_INEXACT_LENGTH_FOR_MAX_SCORE = 100


@dataclass(frozen=True)
class Scorer:
    """Functions to normalize, tokenize and score join keys, and to search for the best matches."""

    prepare: Callable[[Column], Column]
    tokenize: Callable[[Column], Column]
    score: Callable[[Column, Column], Column]
    search: Callable[[DataFrame, DataFrame, int, Sequence[str]], DataFrame]


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    threshold: int = 90,
    scorer: str = "levenshtein",
    exact_on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the right rows with the most similar join key.

    Adds the right columns and ``score``. The best key must score at least ``threshold``; ties go
    to the smallest key. ``how='left'`` keeps unmatched rows, and ``exact_on`` lists equi-join
    keys. Null keys and keys without a letter or digit never match.

    The scorers are 'levenshtein', 'sorted_levenshtein' (ignores word order) and the more lenient
    'weighted'. All are guaranteed to find the best key. Keys are deduplicated, and exact matches
    skip the search. For other keys, a seed candidate's score is a lower bound that prunes the
    search. ``left`` is read twice, so materialize it first if it is expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    strategy = _get_scorer(scorer)
    right = materialize(right)
    targets = (
        right.groupBy(*exact_on, strategy.prepare(col(right_on)).alias("target"))
        .agg(F.min(right_on).alias("_choice"))
        .filter(col("target") != "")
    )
    keyed_left = left.withColumn("_probe", strategy.prepare(col(left_on)))
    distinct_keys = keyed_left.select(
        *exact_on, col("_probe").alias("probe")
    ).distinct()
    exact_lookup = targets.withColumnRenamed("target", "probe")
    probes = distinct_keys.join(exact_lookup, [*exact_on, "probe"], "left")
    probes, targets = materialize_with_features(
        probes, targets, strategy.tokenize, target_order="_choice"
    )

    is_resolved = isnotnull("_choice") & (
        length("probe") < _MIN_INEXACT_LENGTH_FOR_MAX_SCORE
    )
    unresolved = probes.filter(~is_resolved & (col("probe") != "")).drop("_choice")
    seed_scores = find_seed_candidates(unresolved, targets, exact_on).select(
        "probe_id", strategy.score(col("probe"), col("target")).alias("bar")
    )
    min_score = greatest("bar", lit(threshold))
    unresolved = materialize(
        unresolved.join(seed_scores, "probe_id", "left").withColumn("bar", min_score)
    )
    scored = union_all(
        probes.dropna(subset="_choice").withColumn("score", lit(100)),
        strategy.search(unresolved, targets, threshold, exact_on),
    )
    best_keys = scored.groupBy(*exact_on, col("probe").alias("_probe")).agg(
        min_by("_choice", struct(-col("score"), "_choice")).alias("_choice"),
        F.max("score").alias("score"),
    )
    matches = best_keys.join(
        right.withColumn("_choice", col(right_on)), [*exact_on, "_choice"]
    )
    right_cols = [name for name in right.columns if name not in exact_on]
    return keyed_left.join(matches, [*exact_on, "_probe"], how).select(
        *left.columns, *right_cols, "score"
    )


def find_best_match(
    df: DataFrame, on: str, key: str, threshold: int = 90, scorer: str = "levenshtein"
) -> DataFrame:
    """Return the best-matching row for a single key, if any, using one scan and no index."""
    strategy = _get_scorer(scorer)
    score = strategy.score(strategy.prepare(lit(key)), strategy.prepare(col(on)))
    scored = with_pushdown_barrier(df, score=score).filter(col("score") >= threshold)
    return scored.orderBy(desc("score"), on).limit(1)


def _search_by_edits(
    probes: DataFrame, targets: DataFrame, threshold: int, exact_on: Sequence[str]
) -> DataFrame:
    edits_per_200 = 201 - 2 * col("bar")
    max_edits = int_divide(col("probe_length") * edits_per_200, 200 - edits_per_200)
    tolerance = EditTolerance.of_score(threshold)
    pairs = find_pairs_within_tolerance(
        probes, targets, tolerance, exact_on, most_edits=max_edits, only_best=True
    )
    return pairs.withColumn("score", edit_score("probe", "target", col("distance")))


SCORERS = {
    "levenshtein": Scorer(fold, bigrams, edit_score, _search_by_edits),
    "sorted_levenshtein": Scorer(fold_sorted, bigrams, edit_score, _search_by_edits),
    "weighted": Scorer(fold, word_bigrams, weighted_score, best_weighted_pairs),
}


def _get_scorer(name: str) -> Scorer:
    if name not in SCORERS:
        raise ValueError(f"scorer must be one of {sorted(SCORERS)}, not {name!r}")
    return SCORERS[name]
