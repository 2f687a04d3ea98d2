"""Dispositions, reports and summary counts for an order run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from reconflow.operators.reshape import fill_nulls_as_strings, add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.plans import kits, matching, reconcile, submissions
from reconflow.plans.reconcile import OrderIndex
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings

ORDER_COLUMNS = ("order_id", "order_name", "order_created_at")
# Columns of the two staff reports, in display order.
FORM_REPORT_COLUMNS = (
    "order_name",
    "account_name",
    "first_name",
    "last_name",
    "email",
    "dob",
    "lmp",
    "kit_code",
    "sample_number",
    "return_tracking_number",
    "expiration_date",
    "order_submitted_at",
)
MARKET_REPORT_COLUMNS = (
    "order_name",
    "first_name",
    "last_name",
    "email",
    "order_created_at",
)


def due_submissions(
    valid_submissions: DataFrame,
    orders: OrderIndex,
    variants: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return pending submissions with their matching product variant, if any.

    ``valid_submissions`` is read twice.
    """
    pending = materialize(
        reconcile.find_pending_submissions(valid_submissions, orders, run_at, settings)
    )
    return matching.match_variants(pending, variants, settings)


def assign_dispositions(
    screened_submissions: DataFrame,
    orders: OrderIndex,
    variants: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each submission a ``disposition``: 'requested', or the first applicable skip reason.

    ``screened_submissions`` is read twice.
    """
    synced_emails = add_columns(
        reconcile.get_matched_emails(
            submissions.filter_valid(screened_submissions), orders
        ),
        synced="synced",
    )
    too_old = when(~reconcile.is_recent(run_at, settings), "too_old")
    classified = materialize(
        skew_join(screened_submissions, synced_emails, "email", "left").select(
            "submission_id",
            "form_id",
            "account_name",
            "product_short_name",
            coalesce("exclusion", "synced", too_old).alias("disposition"),
        )
    )
    pending = matching.match_variants(
        classified.filter(isnull("disposition")), variants, settings
    )
    disposition = when(isnull("variant_id"), "no_variant").otherwise("requested")
    all_submissions = union_all(
        classified.dropna(subset="disposition"),
        add_columns(pending, disposition=disposition),
    )
    return all_submissions.select("submission_id", "form_id", "disposition")


def attach_outcomes(
    requests: DataFrame,
    outcomes: DataFrame,
    how: str = "left",
    also: Sequence[str] = (),
) -> DataFrame:
    """Join requests to their orders on ``request_key``, by default keeping those with no outcome."""
    orders = outcomes.select("request_key", *ORDER_COLUMNS, *also)
    return requests.join(orders, "request_key", how)


def with_kit_details(
    requested_submissions: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Enrich requested submissions to cover ``FORM_REPORT_COLUMNS``, one row per inventory match."""
    enriched = kits.with_inventory(requested_submissions, inventory)
    return enriched.withColumnRenamed("created_at", "order_submitted_at")


def build_form_report(df: DataFrame) -> DataFrame:
    """Return ``submission_id`` and the ``FORM_REPORT_COLUMNS`` for requested submissions."""
    return fill_nulls_as_strings(df, FORM_REPORT_COLUMNS).select(
        "submission_id", *FORM_REPORT_COLUMNS
    )


def build_market_report(df: DataFrame) -> DataFrame:
    """Return the user number, variant id and ``MARKET_REPORT_COLUMNS`` for buyers' order requests."""
    return fill_nulls_as_strings(df, MARKET_REPORT_COLUMNS).select(
        "user_number", "variant_id", *MARKET_REPORT_COLUMNS
    )


def summary(
    channel: str, source: DataFrame, due: DataFrame, was_sent: Column | None = None
) -> DataFrame:
    """Return a single row with the run's counts and a ``notice`` message.

    ``due`` must have nullable ``variant_id`` and ``order_id`` columns. Every row with a variant
    counts as attempted, unless ``was_sent`` is given to identify the attempted rows.
    """
    sent = isnotnull("variant_id") if was_sent is None else was_sent
    combined = union_all(
        source.select(lit(False).alias("is_due")),
        due.select(
            lit(True).alias("is_due"), "variant_id", "order_id", sent.alias("sent")
        ),
    )
    attempted = col("sent")
    counts = combined.agg(
        lit(channel).alias("channel"),
        count_if(~col("is_due")).alias("rows_read"),
        count_if("is_due").alias("due"),
        count_if(col("is_due") & isnull("variant_id")).alias("unmatched"),
        count_if(attempted).alias("attempted"),
        count_if(attempted & isnotnull("order_id")).alias("created"),
        count_if(attempted & isnull("order_id")).alias("failed"),
    )
    notice_template = "The %s job attempted %d orders: %d were created and %d failed."
    return add_columns(
        counts,
        notice=format_string(
            notice_template, "channel", "attempted", "created", "failed"
        ),
    )
