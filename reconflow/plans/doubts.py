"""Resolve in-doubt requests: the storefront returned a success code but no order.

If the order was created, it soon syncs to the portal with a storefront order name that appears in
no parsed response. Requests are matched to those orders by kit code, falling back to email.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from reconflow.functions.text import normalize_email
from reconflow.operators.reshape import add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.operators.timeline import with_sequence_columns
from reconflow.plans import portal as portal_orders
from reconflow.plans import submissions
from reconflow.plans.replies import has_success_code
from reconflow.session import materialize, run_concurrently
from reconflow.sources.tables import Portal

MAX_ARRIVAL_DELAY = timedelta(hours=168)
STATES = ("settled", "ambiguous", "not_found")

# Tie-break order for events with equal timestamps, so both window bounds are inclusive.
_OPENS, _ORDER, _CLOSES = range(3)


def resolve_in_doubt_requests(
    responses: DataFrame,
    clean_submissions: DataFrame,
    buyers: DataFrame,
    portal: Portal,
) -> DataFrame:
    """Return each in-doubt request with its ``state``, ``candidates`` count and match ``evidence``.

    A request is 'settled' if it has exactly one candidate, shared with no other request. Only then
    are ``portal_order_id`` and ``store_order_name`` populated. ``responses`` is read twice.
    """
    requests, orders = run_concurrently(
        lambda: materialize(
            _get_in_doubt_requests(responses, clean_submissions, buyers)
        ),
        lambda: materialize(_find_unmatched_orders(responses, portal)),
    )
    kit_matches, kit_counts = _candidates(
        requests, portal_orders.with_kits(orders, portal), "kit_code"
    )
    emails = portal.users.select(
        col("id").alias("customer_id"), normalize_email("email").alias("email")
    )
    unmatched = requests.join(kit_matches, "request_key", "left_anti")
    email_matches, email_counts = _candidates(
        unmatched, orders.join(emails, "customer_id"), "email"
    )

    request_counts = (
        kit_counts.union(email_counts)
        .groupBy("order_id")
        .agg(F.sum("claims").alias("claims"))
    )
    order_names = orders.select("order_id", "store_order_name")
    uniquely_matched = order_names.join(
        request_counts.filter("claims = 1"), "order_id", "left_semi"
    )
    matches = union_all(
        add_columns(kit_matches, evidence="kit"),
        add_columns(email_matches, evidence="email"),
    )
    matches = skew_join(matches, uniquely_matched, "order_id", "left")
    is_settled = (col("candidates") == 1) & isnotnull("store_order_name")
    state = when(is_settled, "settled").when(col("candidates") > 0, "ambiguous")
    return requests.join(matches, "request_key", "left").select(
        "request_key",
        "doubted_at",
        state.otherwise("not_found").alias("state"),
        "evidence",
        zeroifnull("candidates").alias("candidates"),
        when(is_settled, col("order_id")).alias("portal_order_id"),
        when(is_settled, col("store_order_name")).alias("store_order_name"),
    )


def _get_in_doubt_requests(
    responses: DataFrame, clean_submissions: DataFrame, buyers: DataFrame
) -> DataFrame:
    successful = responses.filter(has_success_code() & isnotnull("request_key"))
    requests = successful.groupBy("request_key").agg(
        F.min("received_at").alias("doubted_at"), bool_or("created").alias("created")
    )
    contacts = union_all(
        clean_submissions.select(submissions.request_key(), "email", "kit_code"),
        buyers.select("request_key", normalize_email("email").alias("email")),
    )
    return (
        requests.filter(~col("created"))
        .drop("created")
        .join(contacts, "request_key", "left")
    )


def _find_unmatched_orders(responses: DataFrame, portal: Portal) -> DataFrame:
    """Find timestamped orders synced from the storefront whose order names match no response."""
    confirmed = responses.filter("created").select(
        col("order_name").alias("store_order_name")
    )
    order_names = portal_orders.get_store_order_names(portal).dropna()
    flagged = skew_join(
        order_names,
        add_columns(confirmed.distinct(), explained=True),
        "store_order_name",
        "left",
    )
    match_counts = flagged.groupBy("order_id").agg(
        F.min("store_order_name").alias("store_order_name"),
        count("explained").alias("explained"),
    )
    dated_orders = portal_orders.get_all_orders(portal).dropna(subset="ordered_at")
    return dated_orders.join(match_counts.filter("explained = 0"), "order_id")


def _candidates(
    requests: DataFrame, orders: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate count and latest candidate per request, and the request count per order.

    Both counts (``candidates`` and ``claims``) come from running totals over each key's events.
    This avoids a many-to-many join on hot keys, such as a shared front desk email.
    """
    request_events = requests.dropna(subset=join_key).select(
        join_key, "request_key", col("doubted_at").alias("at")
    )
    order_events = orders.dropna(subset=join_key).select(
        join_key, "order_id", col("ordered_at").alias("at")
    )
    order_events = skew_join(
        order_events, request_events.select(join_key).distinct(), join_key, "left_semi"
    )
    events = union_all(
        add_columns(request_events, kind=_OPENS),
        add_columns(order_events.distinct(), kind=_ORDER),
        add_columns(
            request_events, kind=_CLOSES, at=col("at") + lit(MAX_ARRIVAL_DELAY)
        ),
    )
    order_by = ["at", "kind", "request_key", "order_id"]
    kind = col("kind")
    counters = {"opened": _OPENS, "ordered": _ORDER, "closed": _CLOSES}
    numbered = with_sequence_columns(
        materialize(events), [join_key, "kind"], order_by, position="nth"
    ).withColumns(
        {
            f"nth_{name}": when(kind == event_kind, col("nth"))
            for name, event_kind in counters.items()
        }
    )
    previous_columns = {"last_order": "order_id"} | {
        name: f"nth_{name}" for name in counters
    }
    running_counts = with_sequence_columns(
        materialize(numbered), [join_key], order_by, previous=previous_columns
    )
    running_counts = materialize(running_counts.fillna(0, list(counters)))
    windows = (
        running_counts.filter(kind != _ORDER)
        .groupBy("request_key")
        .agg(
            (F.max("ordered") - F.min("ordered")).alias("candidates"),
            max_by("last_order", "kind").alias("order_id"),
        )
    )
    request_count = (col("opened") - col("closed")).alias("claims")
    return windows.filter("candidates > 0"), running_counts.filter(
        kind == _ORDER
    ).select("order_id", request_count)
