"""Record linkage from submissions to portal users, tolerant of mistyped or different emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lit, substring_index

from reconflow.functions.text import (
    DIGITS,
    LETTERS,
    mailbox,
    normalize_email,
    normalize_key,
)
from reconflow.learning import voting
from reconflow.operators.skew import skew_join
from reconflow.plans import portal as portal_orders
from reconflow.plans.submissions import join_by_request
from reconflow.session import materialize
from reconflow.sinks.stored import read_table, replace_table
from reconflow.sources.tables import Portal


def with_user_ids(
    submissions: DataFrame, outcomes: DataFrame, portal: Portal
) -> DataFrame:
    """Add ``user_id``, keeping only submissions whose order maps to exactly one portal user."""
    order_users = (
        portal_orders.get_store_order_names(portal)
        .join(portal_orders.get_all_orders(portal), "order_id")
        .groupBy(col("store_order_name").alias("order_name"))
        .agg(
            F.min("customer_id").alias("user_id"), F.max("customer_id").alias("highest")
        )
        .filter(col("user_id") == col("highest"))
    )
    labels = skew_join(outcomes, order_users, "order_name").select(
        "request_key", "user_id"
    )
    return join_by_request(submissions, labels)


def build_user_index(users: DataFrame) -> DataFrame:
    """Build the feature index of portal users.

    A feature shared by several users cannot distinguish them, so it maps to the oldest user
    (lowest id) with a strength of 1 / the number of users.
    """
    normalized = users.select(
        "id",
        normalize_email("email").alias("email"),
        *(normalize_key(name).alias(name) for name in ("first_name", "last_name")),
    )
    by_feature = voting.explode_features(normalized, _build_features()).groupBy(
        voting.FEATURE_KEYS
    )
    return materialize(
        by_feature.agg(F.min("id").alias("answer"), (1 / count("*")).alias("strength"))
    )


def train(labelled: DataFrame, user_index: DataFrame, model_dir: str) -> None:
    """Fit the feature weights on submissions labelled with ``user_id`` and save them."""
    features = _build_features()
    keys = ["submission_id", "user_id"]
    votes = voting.aggregate_votes(
        voting.explode_features(labelled, features), keys, user_index, features
    )
    replace_table(
        voting.fit_vote_weights(votes, keys, "user_id"), f"{model_dir}/weights"
    )


def predict(
    submissions: DataFrame,
    user_index: DataFrame,
    model_dir: str,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Add ``predicted_user_id`` and ``confidence`` to each submission.

    Both are null if no candidate reaches ``min_confidence``. ``submissions`` is read twice.
    """
    features = _build_features()
    keys = ["submission_id"]
    weights = read_table(submissions.sparkSession, f"{model_dir}/weights")
    votes = voting.aggregate_votes(
        voting.explode_features(submissions, features), keys, user_index, features
    )
    matches = voting.select_top_candidate(votes, keys, weights, min_confidence)
    return submissions.join(
        matches.withColumnRenamed("answer", "predicted_user_id"), keys, "left"
    )


def _build_features() -> dict[str, Column]:
    email = col("email")
    first_name = col("first_name")
    last_name = col("last_name")
    # A single typo in an email affects its letters or its digits, but not both.
    match_keys = {
        "by_email_and_name": (email, first_name, last_name),
        "by_email": (email,),
        "by_mailbox": (mailbox(email),),
        "by_name": (first_name, last_name),
        "by_name_and_letters": (
            first_name,
            last_name,
            mailbox(email, LETTERS),
            substring_index(email, "@", -1),
        ),
        "by_first_name_and_digits": (first_name, mailbox(email, DIGITS)),
        "by_last_name_and_digits": (last_name, mailbox(email, DIGITS)),
    }
    separator = lit("\n")
    return {
        kind: array(concat(*(expr for part in parts for expr in (part, separator))))
        for kind, parts in match_keys.items()
    }
