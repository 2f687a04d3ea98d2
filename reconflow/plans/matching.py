"""Fuzzy matching of manually entered account names to catalog variants, and match evaluation.

``variants`` are a store's latest variants, and ``outcomes`` the results of past order requests.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from reconflow.functions.columns import is_true
from reconflow.functions.similarity import edit_score
from reconflow.functions.text import composite_key, fold, grams
from reconflow.functions.weighted import weighted_score
from reconflow.operators.edit_join import EditTolerance, edit_distance_self_join
from reconflow.operators.fuzzy import fuzzy_join
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import create_literal_df, add_columns, union_all
from reconflow.operators.set_join import jaccard_join
from reconflow.operators.signatures import sharded_join, with_posting_counts
from reconflow.plans.submissions import join_by_request
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings

MATCH_COLUMNS = (
    "matched_key",
    "score",
    "variant_id",
    "product_id",
    "account_id",
    "price",
)
_NARROW_PERCENT = 62


def match_key() -> Column:
    """Build the fuzzy join key from the account name and product."""
    return composite_key("account_name", "product_short_name")


def catalog_keys(variants: DataFrame) -> DataFrame:
    """Return the latest variant per ``matched_key``, so that a match never yields two orders."""
    keyed = variants.withColumn("matched_key", match_key()).dropna(subset="matched_key")
    latest = top_n_per_group(keyed, ["matched_key"], _newest_first())
    return latest.select(
        "matched_key", "variant_id", "product_id", "account_id", "price"
    )


def match_variants(
    submissions: DataFrame, variants: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``typed_key`` and the ``MATCH_COLUMNS``, which are null if no match meets the threshold.

    ``submissions`` is read twice.
    """
    return fuzzy_join(
        submissions.withColumn("typed_key", match_key()),
        catalog_keys(variants),
        "typed_key",
        "matched_key",
        threshold=settings.match_threshold,
        scorer=settings.match_scorer,
        how="left",
    )


def match_within_product(
    submissions: DataFrame, variants: DataFrame, threshold: int = 90
) -> DataFrame:
    """Fuzzy match account names to variants of the same product, ignoring word order."""
    candidates = variants.withColumnRenamed("account_name", "matched_name")
    latest = top_n_per_group(
        candidates, ["product_short_name", "matched_name"], _newest_first()
    )
    probes = materialize(
        submissions.select("submission_id", "account_name", "product_short_name")
    )
    matched = fuzzy_join(
        probes,
        latest.select("product_short_name", "matched_name", "variant_id", "account_id"),
        "account_name",
        "matched_name",
        threshold=threshold,
        scorer="sorted_levenshtein",
        exact_on=["product_short_name"],
    )
    return matched.select(
        *probes.columns, "matched_name", "score", "variant_id", "account_id"
    )


def match_keys_by_weighted_score(
    submissions: DataFrame, variants: DataFrame, threshold: int = 90
) -> DataFrame:
    """Match each distinct ``typed_key`` to the catalog key with the highest weighted score."""
    key_counts = submissions.groupBy(match_key().alias("typed_key")).agg(
        F.count("*").alias("submissions")
    )
    return fuzzy_join(
        materialize(key_counts.dropna()),
        variants.select(match_key().alias("matched_key")).distinct(),
        "typed_key",
        "matched_key",
        threshold=threshold,
        scorer="weighted",
        how="left",
    )


def with_booked_accounts(
    submissions: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``booked_id`` and ``booked_name``: the account that each order was booked to."""
    booked = outcomes.filter(isnotnull("account_id")).select(
        "request_key",
        col("account_id").alias("booked_id"),
        col("account_name").alias("booked_name"),
    )
    return join_by_request(submissions, booked, how)


def count_booked_name_pairs(submissions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count ``submissions`` per pair of ``typed_name`` and ``booked_name``."""
    booked = with_booked_accounts(submissions, outcomes).dropna(
        subset=["account_name", "booked_name"]
    )
    pairs = booked.groupBy(col("account_name").alias("typed_name"), "booked_name")
    return pairs.agg(F.count("*").alias("submissions"))


def score_bookings(submissions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the weighted score of each entered and booked name pair; low scores are suspect."""
    score = weighted_score(fold("typed_name"), fold("booked_name"))
    return count_booked_name_pairs(submissions, outcomes).withColumn("score", score)


def sweep_thresholds(
    submissions: DataFrame,
    variants: DataFrame,
    outcomes: DataFrame,
    min_threshold: int = 85,
) -> DataFrame:
    """Compute match precision and recall against bookings at each threshold up to 100.

    The best variant does not depend on the threshold, so one join at ``min_threshold`` is enough.
    """
    labelled = with_booked_accounts(submissions, outcomes).groupBy(
        match_key().alias("typed_key"), "booked_id"
    )
    matched = fuzzy_join(
        materialize(labelled.agg(F.count("*").alias("n"))),
        catalog_keys(variants),
        "typed_key",
        "matched_key",
        threshold=min_threshold,
        how="left",
    )
    is_correct = is_true(col("account_id") == col("booked_id")).alias("is_correct")
    histogram = matched.groupBy("score", is_correct).agg(F.sum("n").alias("n"))
    padded = union_all(histogram, create_literal_df(variants.sparkSession, [{"n": 0}]))
    accepted = col("score") >= col("threshold")
    totals = (
        padded.withColumn("threshold", explode(sequence(lit(min_threshold), lit(100))))
        .groupBy("threshold")
        .agg(
            F.sum("n").alias("labelled"),
            F.sum(when(accepted, col("n")).otherwise(0)).alias("accepted"),
            F.sum(when(accepted & col("is_correct"), col("n")).otherwise(0)).alias(
                "correct"
            ),
        )
    )
    return totals.withColumns(
        {
            "match_precision": try_divide("correct", "accepted"),
            "match_recall": try_divide("correct", "labelled"),
        }
    )


def get_account_names(latest_prices: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``folded_name`` values of each priced account."""
    names = latest_prices.select(
        "account_id", fold("account_name").alias("folded_name")
    )
    return names.distinct().filter(col("folded_name") != "")


def suggest_accounts(
    submissions: DataFrame,
    variants: DataFrame,
    latest_prices: DataFrame,
    count: int = 3,
    min_percent: int = 50,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Suggest priced accounts by trigram similarity for entered names that match no variant."""
    key_counts = submissions.groupBy("account_name", "product_short_name").agg(
        F.count("*").alias("n")
    )
    unmatched = materialize(
        match_variants(materialize(key_counts.dropna()), variants, settings)
        .filter(isnull("variant_id"))
        .groupBy(col("account_name").alias("typed_name"))
        .agg(F.sum("n").alias("submissions"))
        .withColumn("probe", fold("typed_name"))
    )
    suggestions = find_similar_accounts(
        unmatched.select("probe").distinct(), latest_prices, count, min_percent
    )
    return unmatched.join(suggestions, "probe").select(
        "typed_name", "position", "account_id", "similarity", "submissions"
    )


def find_similar_accounts(
    names: DataFrame, latest_prices: DataFrame, count: int, min_percent: int
) -> DataFrame:
    """Return the top ``count`` accounts by trigram similarity for each normalised name ``probe``.

    With a large account table, a cheap high-threshold search finds enough matches for most names.
    Only the remaining names are searched again at ``min_percent``.
    """
    # Accounts with the same name tie, so only the lowest ``count`` ids per name can be selected.
    accounts = get_account_names(latest_prices).withColumnRenamed(
        "folded_name", "target"
    )
    accounts = materialize(top_n_per_group(accounts, ["target"], ["account_id"], count))

    def find_top_matches(probes: DataFrame, percent: int) -> DataFrame:
        trigrams = partial(grams, width=3)
        pairs = jaccard_join(
            probes, accounts, trigrams, percent, best=count, per="account_id"
        )
        scores = pairs.groupBy("probe", "account_id").agg(
            F.max("similarity").alias("similarity")
        )
        order_by = [desc("similarity"), "account_id"]
        return top_n_per_group(scores, ["probe"], order_by, count, position="position")

    if min_percent >= _NARROW_PERCENT:
        return find_top_matches(names, min_percent)
    strict_matches = materialize(find_top_matches(names, _NARROW_PERCENT))
    resolved = strict_matches.filter(col("position") == count).select("probe")
    fallback_matches = find_top_matches(
        names.join(resolved, "probe", "left_anti"), min_percent
    )
    return strict_matches.join(resolved, "probe", "left_semi").unionByName(
        fallback_matches
    )


def find_confusable_accounts(
    latest_prices: DataFrame, threshold: int = 90
) -> DataFrame:
    """Find pairs of priced accounts whose name similarity is at least ``threshold``."""
    accounts = materialize(get_account_names(latest_prices))
    names = materialize(
        accounts.groupBy("folded_name").agg(F.count("*").alias("accounts"))
    )
    fuzzy_pairs = edit_distance_self_join(
        names, "folded_name", EditTolerance.of_score(threshold)
    ).select(
        col("probe").alias("folded_name"),
        col("target").alias("signature"),
        edit_score("probe", "target", col("distance")).alias("score"),
    )
    exact_pairs = names.filter("accounts > 1").select(
        "folded_name", col("folded_name").alias("signature")
    )
    pairs = materialize(
        union_all(fuzzy_pairs, add_columns(exact_pairs, score=100)).join(
            accounts, "folded_name"
        )
    )
    other_accounts = accounts.toDF("other_id", "signature")
    id_cols = ("account_id", "other_id")
    return (
        sharded_join(
            with_posting_counts(pairs, other_accounts), other_accounts, *id_cols
        )
        .filter(col("account_id") != col("other_id"))
        .groupBy(
            least(*id_cols).alias("account_id_a"),
            greatest(*id_cols).alias("account_id_b"),
        )
        .agg(
            F.max("score").alias("score"),
            bool_or(col("folded_name") == col("signature")).alias("same_name"),
        )
    )


def _newest_first() -> list[Column]:
    return [desc("update_ts"), desc("variant_id")]
