"""Queries that reconcile submissions with portal orders and the kit inventory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reconflow.jobs import form_orders
from reconflow.plans import identity, kits, portal, reconcile
from reconflow.queries.snapshot import RUN_AT, RUN_DATE, Snapshot, create_scratch_run


def portal_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent real portal orders with their storefront name, email, product and kit."""
    return portal.get_order_details(Snapshot(spark, data_dir).portal, RUN_AT)


def top_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recent rows of the portal order details."""
    return portal.get_latest_order_details(portal_order_details(spark, data_dir))


def match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing portal orders for each submission email, matched by kit code or email."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.match_orders(snapshot.clean, snapshot.order_index)


def nearest_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submission to the existing order that is closest in date."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.match_nearest_orders(
        snapshot.reconcilable(), snapshot.order_index
    ).select(
        "submission_id",
        "email",
        "submitted_at",
        "order_id",
        "order_number",
        "ordered_at",
        "days_apart",
    )


def pending_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent submissions that have no portal order yet."""
    snapshot = Snapshot(spark, data_dir)
    name_columns = ("first_name", "last_name", "account_name")
    clean_df = snapshot.reconcilable(*name_columns, "product_short_name")
    return reconcile.find_pending_submissions(
        clean_df, snapshot.order_index, RUN_AT
    ).select(
        "submission_id",
        "submitted_at",
        "email",
        *name_columns,
        "kit_code",
        "product_short_name",
    )


def suppressed_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely repeat purchases: recent submissions matched only to orders over a week away."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.find_suppressed_repeats(
        snapshot.clean, snapshot.order_index, RUN_AT
    )


def one_to_one_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match recent submissions to orders one-to-one within each email."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.one_to_one(snapshot.clean, snapshot.order_index, RUN_AT)


def form_sync_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions pending in each of the last seven runs, with their wait times."""
    return form_orders.backfill(
        create_scratch_run(spark, data_dir), RUN_DATE - timedelta(6), RUN_DATE
    )


def submission_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the run orders each submission, with the reason if it is skipped."""
    return form_orders.review_submissions(create_scratch_run(spark, data_dir))


def portal_update_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List synced portal orders that still need staff to enter the form's kit and dates."""
    snapshot = Snapshot(spark, data_dir)
    return kits.build_portal_worklist(
        snapshot.clean, snapshot.outcomes, snapshot.portal, snapshot.inventory
    )


def kit_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find kit codes shared by multiple patients, orders or inventory rows."""
    snapshot = Snapshot(spark, data_dir)
    return kits.find_conflicts(
        snapshot.clean, snapshot.portal, snapshot.inventory, RUN_AT
    )


def kit_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission's kit against the inventory and its expiry date."""
    snapshot = Snapshot(spark, data_dir)
    return kits.check_inventory(snapshot.clean, snapshot.inventory)


def kit_code_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory kit codes one edit away from a submitted code that is not in inventory."""
    snapshot = Snapshot(spark, data_dir)
    return kits.find_typo_candidates(snapshot.clean, snapshot.inventory)


def email_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending submissions whose email is a fuzzy match for a recent portal customer's."""
    snapshot = Snapshot(spark, data_dir)
    pending_df = reconcile.find_pending_submissions(
        snapshot.reconcilable(), snapshot.order_index, RUN_AT
    )
    return identity.find_email_typos(pending_df, snapshot.order_index)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails by shared kits to detect alternate addresses and misassigned kits."""
    snapshot = Snapshot(spark, data_dir)
    return identity.cluster_emails(snapshot.clean, snapshot.portal, RUN_AT)
