"""Track order fulfilment and detect changes to submissions after ordering."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    equal_null,
    inline,
    isnull,
    max_by,
    size,
    struct,
    when,
)

from reconflow.functions import json_text
from reconflow.functions.columns import is_true
from reconflow.operators.reshape import is_allowed
from reconflow.operators.skew import skew_join
from reconflow.plans import portal as portal_orders
from reconflow.plans import submissions
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import Portal


def get_order_stages(
    requests: DataFrame, outcomes: DataFrame, portal: Portal
) -> DataFrame:
    """Return the fulfilment ``stage`` of each ``request_key``.

    Portal orders are first aggregated to one row per storefront order name to avoid join fan-out.
    """
    order_names = portal_orders.get_store_order_names(portal).dropna()
    orders = portal_orders.get_all_orders(portal).join(order_names, "order_id")
    is_live = ~is_true(col("cancelled"))
    arrivals = orders.groupBy(col("store_order_name").alias("order_name")).agg(
        F.min("ordered_at").alias("arrived_at"), bool_or(is_live).alias("is_live")
    )
    live = orders.filter(is_live).select(
        "order_id", col("store_order_name").alias("order_name")
    )
    kits_by_order = portal_orders.with_kits(live.distinct(), portal).groupBy(
        "order_name"
    )
    portal_summary = arrivals.join(
        kits_by_order.agg(count_distinct("kit_code").alias("kits")),
        "order_name",
        "left",
    )
    stage = (
        when(col("attempts") == 0, "no_reply")
        .when(isnull("confirmed_at"), "unconfirmed")
        .when(isnull("is_live"), "in_store")
        .when(~col("is_live"), "cancelled")
        .when(col("kits") == 0, "in_portal")
        .otherwise("fulfilled")
    )
    with_outcomes = requests.join(outcomes, "request_key", "left")
    joined = skew_join(with_outcomes, portal_summary, "order_name", "left").fillna(
        0, ["attempts", "kits"]
    )
    return joined.withColumn("stage", stage).select(
        "request_key",
        "stage",
        "attempts",
        "confirmed_at",
        "order_name",
        "arrived_at",
        "kits",
    )


def detect_changes_after_order(
    polls: DataFrame, outcomes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per submission ``field`` that has changed since its order was confirmed.

    Answers are compared only if both versions have them. A status change is reported only if the
    submission was live and no longer is.
    """
    has_answers = size(json_text.parse_strict("answers", "map<string,string>")) > 0
    order_form_polls = polls.filter(is_allowed("form_id", settings.form_ids))
    flagged = order_form_polls.withColumn("has_answers", is_true(has_answers))
    versions = submissions.parse_answers(flagged, replace(settings, live_statuses=()))
    confirmed = outcomes.dropna(subset="confirmed_at")
    orders = confirmed.select("request_key", "confirmed_at", "order_name")
    version = struct("has_answers", "status", *submissions.ORDER_COLUMNS)
    fetched_at = col("fetched_at")
    version_pairs = (
        submissions.join_by_request(submissions.normalize(versions), orders)
        .groupBy("submission_id", "order_name")
        .agg(
            max_by(version, when(fetched_at <= col("confirmed_at"), fetched_at)).alias(
                "ordered"
            ),
            max_by(version, fetched_at).alias("current"),
        )
    )
    both_have_answers = col("ordered.has_answers") & col("current.has_answers")
    was_live, is_live = (
        is_allowed(f"{side}.status", settings.live_statuses)
        for side in ("ordered", "current")
    )
    conditions = dict.fromkeys(submissions.ORDER_COLUMNS, both_have_answers) | {
        "status": was_live & ~is_live
    }
    fields = (
        json_text.record(
            field=name,
            counts=condition,
            ordered_value=col(f"ordered.{name}"),
            current_value=col(f"current.{name}"),
        )
        for name, condition in conditions.items()
    )
    return (
        version_pairs.select("submission_id", "order_name", inline(array(*fields)))
        .filter(col("counts") & ~equal_null("ordered_value", "current_value"))
        .select(
            "submission_id", "field", "order_name", "ordered_value", "current_value"
        )
    )
