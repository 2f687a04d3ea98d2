"""Match free-text clinic names to accounts using a model trained on booked orders.

Bookings provide abbreviations, former names and nicknames that a fixed similarity score would miss.
Catalog names are also used as training examples, to avoid a cold start for new accounts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    lit,
    min_by,
    replace,
    struct,
    when,
)

from reconflow.functions.text import (
    composite_key,
    fold,
    fold_sorted,
    grams,
    split_words,
)
from reconflow.learning import voting
from reconflow.operators.reshape import add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.session import materialize
from reconflow.sinks.stored import read_table, replace_table

# The latest bookings are initially held out to measure how the features perform on future input.
CALIBRATION_PERIOD = timedelta(days=30)
# Sample weight of a catalog name, relative to a single booking.
CATALOG_WEIGHT = 2
_INPUT_COLUMNS = ["folded_name", "product_short_name"]


def train(labelled: DataFrame, variants: DataFrame, model_dir: str) -> None:
    """Train on valid submissions labelled with ``booked_id`` and save the model."""
    labelled = materialize(
        _with_normalized_name(labelled).select(
            *_INPUT_COLUMNS, "booked_id", "submitted_at"
        )
    )
    cutoff = labelled.select(F.max("submitted_at") - lit(CALIBRATION_PERIOD)).scalar()
    booking_counts = (
        labelled.withColumn("held_back", col("submitted_at") > cutoff)
        .groupBy(*_INPUT_COLUMNS, "booked_id", "held_back")
        .agg(count("*").alias("votes"))
    )
    catalog_names = (
        _with_normalized_name(variants)
        .select(*_INPUT_COLUMNS, col("account_id").alias("booked_id"))
        .distinct()
    )
    examples = union_all(
        booking_counts,
        add_columns(catalog_names, held_back=False, votes=CATALOG_WEIGHT),
    )
    features = _build_features()
    votes = materialize(
        voting.explode_features(examples, features)
        .groupBy(*voting.FEATURE_KEYS, "booked_id")
        .agg(
            F.sum("votes").alias("votes"),
            F.sum(when(~col("held_back"), col("votes"))).alias("early_votes"),
        )
    )
    holdout_features = voting.explode_features(
        booking_counts.filter("held_back"), features
    )
    keys = [*_INPUT_COLUMNS, "booked_id"]
    vote_totals = voting.aggregate_votes(
        holdout_features, keys, _build_feature_index(votes, "early_votes"), features
    )
    replace_table(
        voting.fit_vote_weights(vote_totals, keys, "booked_id"), f"{model_dir}/weights"
    )
    replace_table(_build_feature_index(votes, "votes"), f"{model_dir}/cues")


def predict(
    submissions: DataFrame, model_dir: str, min_confidence: float = 0.2
) -> DataFrame:
    """Add ``predicted_account_id`` and ``confidence``, both null where the model abstains.

    ``submissions`` is read twice.
    """
    spark = submissions.sparkSession
    features = _build_features()
    input_features = voting.explode_features(
        _with_normalized_name(submissions).select(_INPUT_COLUMNS).distinct(), features
    )
    vote_totals = voting.aggregate_votes(
        input_features, _INPUT_COLUMNS, read_table(spark, f"{model_dir}/cues"), features
    )
    predictions = voting.select_top_candidate(
        vote_totals,
        _INPUT_COLUMNS,
        read_table(spark, f"{model_dir}/weights"),
        min_confidence,
    )
    return (
        submissions.withColumn("folded_name", fold("account_name"))
        .transform(skew_join, predictions, _INPUT_COLUMNS, "left")
        .select(
            *submissions.columns,
            col("answer").alias("predicted_account_id"),
            "confidence",
        )
    )


def _with_normalized_name(df: DataFrame) -> DataFrame:
    return df.withColumn("folded_name", fold("account_name")).filter(
        col("folded_name") != ""
    )


def _build_features() -> dict[str, Column]:
    sorted_name = fold_sorted("folded_name")
    return {
        "by_offer": array(composite_key(sorted_name, "product_short_name")),
        "by_name": array(sorted_name),
        "by_word": array_distinct(split_words("folded_name")),
        "by_fragment": grams(replace("folded_name", lit(" ")), 6),
    }


def _build_feature_index(votes: DataFrame, count_column: str) -> DataFrame:
    """Return each feature's top account. Rare features and those many accounts share score low."""
    by_feature = votes.filter(col(count_column) > 0).groupBy(voting.FEATURE_KEYS)
    return by_feature.agg(
        min_by("booked_id", struct(-col(count_column), "booked_id")).alias("answer"),
        F.pow(F.max(count_column) / (F.sum(count_column) + 1), 2).alias("strength"),
    )
