"""Queries for creating, tracking and auditing storefront orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reconflow.jobs import daily, form_orders, intake, marketplace_orders, settlement
from reconflow.jobs.ordering import send_queued_requests, get_order_outbox
from reconflow.jobs.run import Run
from reconflow.operators.reshape import fill_nulls_as_strings, union_all
from reconflow.plans import (
    accounting,
    documents,
    marketplace,
    portal,
    replies,
    store_orders,
    submissions,
    tracking,
)
from reconflow.queries.snapshot import RUN_AT, STORE, Snapshot, create_scratch_run
from reconflow.session import materialize, new_scratch_path
from reconflow.sinks import dry_run
from reconflow.sinks.outbox import Sender


def form_order_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the form job and report the order and kit for each recent submission without an order."""
    run = create_scratch_run(spark, data_dir)
    return form_orders.sync_form_orders(run, _create_replay_sender(run)).report


def marketplace_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marketplace job and report the order for each registered buyer on the sheet."""
    run = create_scratch_run(spark, data_dir)
    return marketplace_orders.order_marketplace_batch(
        run, _create_replay_sender(run)
    ).report


def marketplace_batch_resume(
    spark: SparkSession, data_dir: str, start: int = 5, batch_size: int = 25
) -> DataFrame:
    """Run one batch, resume from its cursor, and return the buyers processed by both runs."""
    run = create_scratch_run(spark, data_dir)
    marketplace_orders.order_marketplace_batch(
        run, _create_replay_sender(run), start, batch_size
    )
    marketplace_orders.order_marketplace_batch(
        run, _create_replay_sender(run), resume=True
    )
    outbox = marketplace_orders.get_marketplace_outbox(run)
    orders = accounting.attach_outcomes(
        outbox.requests(), replies.parse_orders(outbox.outcomes())
    )
    filled_orders = fill_nulls_as_strings(orders, ["order_name"])
    return filled_orders.select("user_number", "run_number", "sheet_row", "order_name")


def daily_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions ordered after the daily catalog refresh, with their variants."""
    run = create_scratch_run(spark, data_dir)
    catalog_sender = dry_run.create_mock_catalog_sender(run.variant_history())
    return daily.run_daily_jobs(run, catalog_sender, _create_replay_sender(run))


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows and due, attempted, created and failed orders for both order jobs."""
    snapshot = Snapshot(spark, data_dir)
    due_submissions = snapshot.due_submissions().select("*", submissions.request_key())
    channels = (
        (submissions.FORM_CHANNEL, snapshot.read("form_submissions"), due_submissions),
        (marketplace.MARKET_CHANNEL, snapshot.registrations, snapshot.due_buyers()),
    )
    outcomes = materialize(
        snapshot.outcomes.select("request_key", *accounting.ORDER_COLUMNS)
    )
    summaries = [
        accounting.summary(
            channel, source_df, accounting.attach_outcomes(due_df, outcomes)
        )
        for channel, source_df, due_df in channels
    ]
    return union_all(*summaries)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order payload for every request from the form and marketplace jobs."""
    return _build_all_requests(Snapshot(spark, data_dir)).select(
        *documents.REQUEST_COLUMNS
    )


def order_outbox_delivery(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Return each queued order request's status after several deliveries that retry failures."""
    snapshot = Snapshot(spark, data_dir)
    outbox_dir = new_scratch_path(spark, "deliveries")
    sender = dry_run.create_attempt_replay_sender(
        snapshot.read("store_responses"), STORE
    )
    get_order_outbox(spark, outbox_dir).enqueue(_build_all_requests(snapshot))
    for _ in range(num_deliveries):
        outcomes = send_queued_requests(spark, outbox_dir, sender)
    last_status = col("status_code").alias("last_status_code")
    return outcomes.select(
        "request_key", "attempts", "created", "in_doubt", "order_name", last_status
    )


def in_doubt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request with an unparseable success response has a portal order."""
    return settlement.settle_in_doubt_requests(
        create_scratch_run(spark, data_dir)
    ).requests


def order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order stage, from request to kit, for each submission and buyer."""
    snapshot = Snapshot(spark, data_dir)
    requests = snapshot.clean.select(submissions.request_key()).union(
        snapshot.buyers.select("request_key")
    )
    return tracking.get_order_stages(requests, snapshot.outcomes, snapshot.portal)


def forms_changed_after_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions corrected or withdrawn after ordering, since orders are never updated."""
    snapshot = Snapshot(spark, data_dir)
    return tracking.detect_changes_after_order(snapshot.polls, snapshot.outcomes)


def parse_order_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the storefront's raw order responses into typed rows."""
    responses = Snapshot(spark, data_dir).responses
    return intake.parse_replies(responses, new_scratch_path(spark, "replies"), STORE)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all attempts into one outcome per order request."""
    return Snapshot(spark, data_dir).outcomes.drop("email")


def daily_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery metrics by channel to detect outages, throttling and bad input."""
    return replies.compute_delivery_health(Snapshot(spark, data_dir).replies)


def lookup_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up storefront orders, in any status, by the order names cancelled in the portal."""
    snapshot = Snapshot(spark, data_dir)
    return store_orders.lookup(
        snapshot.replies, store_orders.get_cancelled_order_names(snapshot.portal)
    )


def duplicate_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders created by requests that succeeded more than once."""
    snapshot = Snapshot(spark, data_dir)
    return store_orders.find_duplicate_orders(snapshot.replies, snapshot.portal)


def store_portal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with the storefront to find missing, duplicate and orphaned portal orders."""
    snapshot = Snapshot(spark, data_dir)
    return store_orders.reconcile_with_portal(snapshot.replies, snapshot.portal)


def marketplace_existing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered buyers who already have an order in the storefront or the portal."""
    snapshot = Snapshot(spark, data_dir)
    recent_orders = portal.get_recent_orders(snapshot.portal, RUN_AT)
    return marketplace.find_existing_orders(
        snapshot.buyers, snapshot.replies, recent_orders
    )


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's charged price with the account's agreed price at order time."""
    snapshot = Snapshot(spark, data_dir)
    return store_orders.audit_prices(snapshot.outcomes, snapshot.price_history)


def account_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by account, month and product, with subtotals, for billing statements."""
    return store_orders.aggregate_monthly_billing(Snapshot(spark, data_dir).outcomes)


def _create_replay_sender(run: Run) -> Sender:
    return dry_run.create_outcome_replay_sender(
        run.tables.read("store_responses"), run.store
    )


def _build_all_requests(snapshot: Snapshot) -> DataFrame:
    matched = snapshot.due_submissions("first_name", "last_name").dropna(
        subset="variant_id"
    )
    return union_all(
        documents.build_form_requests(matched, STORE),
        marketplace.requests(snapshot.due_buyers(), STORE),
    )
