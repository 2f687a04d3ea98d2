"""Reconciliation of clean submissions against portal orders.

An order *matches* an email in two ways: it has the kit code of a submission with that email, or
it belongs to that email and came from the storefront. Orders without a portal number are excluded.
Join inputs are first deduplicated on their keys, so a hot key such as a front-desk email or a
placeholder code does not cause a many-to-many fan-out of submissions and orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    datediff,
    desc,
    explode,
    get,
    isnotnull,
    lead,
    lit,
    log2,
    sequence,
    when,
)

from reconflow.functions.columns import is_true
from reconflow.functions.times import to_date, moment, is_newer_than
from reconflow.operators.assignment import match_one_to_one
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.operators.timeline import with_sequence_columns, nearest_join
from reconflow.plans import portal as portal_orders
from reconflow.plans import submissions as forms
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import Portal

_ORDER_COLUMNS = ("ordered_at", "order_number", "order_id", "cancelled")


class OrderIndex(NamedTuple):
    """Recent portal orders that have an order number, keyed by kit code and by email."""

    by_kit: DataFrame
    by_email: DataFrame


def index_orders(
    portal: Portal, run_at: datetime, settings: Settings = DEFAULTS
) -> OrderIndex:
    """Index the orders in the run's lookback window, each with its minimum ``store_order_name``."""
    names = portal_orders.get_store_order_names(portal).groupBy("order_id")
    orders = materialize(
        portal_orders.get_recent_orders(portal, run_at, settings)
        .dropna(subset="order_number")
        .join(
            names.agg(F.min("store_order_name").alias("store_order_name")),
            "order_id",
            "left",
        )
    )
    return OrderIndex(
        by_kit=materialize(
            portal_orders.with_kits(orders.drop("email"), portal).distinct()
        ),
        by_email=orders.dropna(subset=["email", "store_order_name"]),
    )


def index_order_keys(
    portal: Portal, run_at: datetime, settings: Settings = DEFAULTS
) -> OrderIndex:
    """Like :func:`index_orders`, with only the join keys :func:`find_pending_submissions` needs."""
    orders = portal_orders.get_recent_orders(portal, run_at, settings).dropna(
        subset="order_number"
    )
    email = when(isnotnull("store_order_name"), col("email")).alias("email")
    keys = materialize(
        portal_orders.with_details(orders, portal).select("kit_code", email)
    )
    return OrderIndex(
        by_kit=keys.select("kit_code").dropna(), by_email=keys.select("email").dropna()
    )


def match_orders_by_kit(submissions: DataFrame, orders: OrderIndex) -> DataFrame:
    """Match submission emails to orders by kit code, regardless of who placed the order."""
    email_kits = submissions.select("email", "kit_code").distinct()
    return email_kits.join(orders.by_kit, "kit_code").drop("kit_code")


def match_orders_by_email(submissions: DataFrame, orders: OrderIndex) -> DataFrame:
    """Return the storefront orders whose email appears in ``submissions``."""
    return skew_join(
        orders.by_email, submissions.select("email").distinct(), "email", "left_semi"
    )


def match_orders(submissions: DataFrame, orders: OrderIndex) -> DataFrame:
    """Return one row per email and order, with ``by_kit`` and ``by_email`` match flags."""
    submissions = materialize(submissions.select("email", "kit_code"))
    matches = union_all(
        add_columns(
            match_orders_by_kit(submissions, orders), by_kit=True, by_email=False
        ),
        add_columns(
            match_orders_by_email(submissions, orders), by_kit=False, by_email=True
        ),
    )
    return matches.groupBy(
        "email", "order_id", "order_number", "ordered_at", "store_order_name"
    ).agg(bool_or("by_kit").alias("by_kit"), bool_or("by_email").alias("by_email"))


def get_matched_emails(submissions: DataFrame, orders: OrderIndex) -> DataFrame:
    """Return distinct emails that have a matching order, without building email-order pairs."""
    ordered_kits = orders.by_kit.select("kit_code").distinct()
    by_kit = skew_join(submissions, ordered_kits, "kit_code", "left_semi")
    return by_kit.select("email").union(orders.by_email.select("email")).distinct()


def is_recent(run_at: datetime, settings: Settings = DEFAULTS) -> Column:
    return is_newer_than("submitted_at", run_at, settings.submission_lookback_days)


def find_pending_submissions(
    submissions: DataFrame,
    orders: OrderIndex,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return recent submissions whose email has no matching order. ``submissions`` is read twice.

    Matching uses submissions of any age, so a kit match on an old one still excludes its email.
    """
    recent = submissions.filter(is_recent(run_at, settings))
    pending = skew_join(
        recent, get_matched_emails(submissions, orders), "email", "left_anti"
    )
    return pending.select(submissions.columns)


def match_nearest_orders(
    submissions: DataFrame, orders: OrderIndex, tolerance_days: int | None = None
) -> DataFrame:
    """Join each submission to the matching order nearest in date.

    Only a kit's first order of each day can be nearest, so the rest are pruned before the join.
    ``submissions`` is read repeatedly.
    """
    daily_first = top_n_per_group(
        orders.by_kit, ["kit_code", to_date("ordered_at")], _ORDER_COLUMNS
    )
    candidates = union_all(
        match_orders_by_kit(submissions, orders._replace(by_kit=daily_first)),
        orders.by_email,
    )
    return nearest_join(
        submissions,
        candidates.select("email", *_ORDER_COLUMNS),
        by=["email"],
        left_on="submitted_at",
        right_on="ordered_at",
        tolerance_days=tolerance_days,
    )


def find_suppressed_repeats(
    submissions: DataFrame,
    orders: OrderIndex,
    run_at: datetime,
    tolerance_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find recent submissions whose nearest matching order is more than ``tolerance_days`` away."""
    submissions = materialize(
        submissions.select(
            "submission_id", "submitted_at", "email", "kit_code", "product_short_name"
        )
    )
    ordered_kits = add_columns(
        orders.by_kit.select("kit_code").distinct(), own_kit_ordered=True
    )
    suppressed = match_nearest_orders(submissions, orders).filter(
        is_recent(run_at, settings) & (col("days_apart") > tolerance_days)
    )
    return skew_join(suppressed, ordered_kits, "kit_code", "left").select(
        "submission_id",
        "email",
        "product_short_name",
        "order_id",
        "days_apart",
        isnotnull("own_kit_ordered").alias("own_kit_ordered"),
        col("cancelled").alias("order_cancelled"),
    )


def one_to_one(
    submissions: DataFrame,
    orders: OrderIndex,
    run_at: datetime,
    tolerance_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pair recent submissions with matching orders, using each order at most once per email."""
    submissions = materialize(
        submissions.select("submission_id", "submitted_at", "email", "kit_code")
    )
    recent = submissions.filter(is_recent(run_at, settings)).drop("kit_code")
    start_date = run_at.date() - timedelta(
        settings.submission_lookback_days + tolerance_days
    )
    by_kit, by_email = (df.filter(to_date("ordered_at") >= start_date) for df in orders)
    candidates = union_all(
        _get_candidate_kit_matches(submissions, recent, by_kit), by_email
    )
    paired = match_one_to_one(
        recent,
        candidates.select("email", "ordered_at", "order_id").distinct(),
        by="email",
        left_order=["submitted_at", "submission_id"],
        right_order=["ordered_at", "order_id"],
        tolerance_days=tolerance_days,
    )
    return paired.select("submission_id", "email", "order_id", "days_apart")


def backfill_pending_by_run(
    polls: DataFrame,
    portal: Portal,
    run_times: Sequence[datetime],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the point-in-time result of :func:`find_pending_submissions` for each ``run_at``.

    All runs share one pass. Each submission version and each order has an array of the runs it was
    visible to, and matching intersects those arrays, so no table is replicated per run.
    """
    runs = array(*map(moment, sorted(run_times)))
    first_run = get(F.filter(runs, lambda run: run >= col("fetched_at")), 0)
    snapshots = forms.validate_polls(
        polls.filter(col("fetched_at") <= moment(max(run_times))), settings
    )
    versions = top_n_per_group(
        snapshots.withColumn("since", first_run),
        ["submission_id", "since"],
        [desc("fetched_at")],
    )
    superseded_at = lead("since").over(
        Window.partitionBy("submission_id").orderBy("since")
    )
    active_runs = F.filter(
        runs, lambda run: (run >= col("since")) & ~is_true(run >= col("until"))
    )
    submissions = materialize(
        forms.filter_valid(versions.withColumn("until", superseded_at)).select(
            *forms.CLEAN_COLUMNS, active_runs.alias("runs")
        )
    )

    def is_order_visible(run: Column) -> Column:
        age_days = datediff(to_date(run), to_date("ordered_at"))
        return (col("ordered_at") <= run) & (age_days <= settings.order_lookback_days)

    def collect_runs_by(key: str, df: DataFrame) -> DataFrame:
        exploded = df.select(key, explode("ordered").alias("run"))
        return exploded.groupBy(key).agg(collect_set("run").alias("ordered"))

    orders = index_orders(portal, min(run_times), settings)
    by_kit, by_email = (
        df.withColumn("ordered", F.filter(runs, is_order_visible)) for df in orders
    )
    kit_matches = skew_join(
        submissions, collect_runs_by("kit_code", by_kit), "kit_code"
    ).select("email", array_intersect("runs", "ordered").alias("ordered"))
    matched_emails = collect_runs_by(
        "email", kit_matches.union(by_email.select("email", "ordered"))
    )
    pending_runs = array_except("runs", coalesce("ordered", array()))
    lookback = lit(timedelta(days=settings.submission_lookback_days))
    return (
        submissions.filter(is_recent(min(run_times), settings))
        .transform(skew_join, matched_emails, "email", "left")
        .select(explode(pending_runs).alias("run_at"), *forms.CLEAN_COLUMNS)
        .filter(col("submitted_at") > col("run_at") - lookback)
    )


def _get_candidate_kit_matches(
    submissions: DataFrame, recent: DataFrame, by_kit: DataFrame
) -> DataFrame:
    """Return the kit matches that are candidates for one-to-one pairing.

    An email with n recent submissions uses at most the first n orders of any day. Orders are
    bucketed into tiers by rank within kit and day (1, 2, 3-4, 5-8, ...), and an email joins only
    the tiers up to rank n. This avoids a Cartesian product when many emails and orders share a code.
    """

    def get_tier(count: Column) -> Column:
        return ceil(log2(count))

    max_tiers = recent.groupBy("email").agg(get_tier(F.count("*")).alias("deepest"))
    email_kits = skew_join(
        submissions.select("email", "kit_code").distinct(), max_tiers, "email"
    )
    email_kits = email_kits.withColumn("tier", explode(sequence(lit(0), "deepest")))
    daily = by_kit.withColumn("day", to_date("ordered_at"))
    ranked = with_sequence_columns(
        daily, ["kit_code", "day"], ["ordered_at", "order_id"], position="place"
    )
    return email_kits.join(
        ranked.withColumn("tier", get_tier(col("place"))), ["kit_code", "tier"]
    )
