"""Individual steps of the marketplace job, for debugging how a sheet row was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconflow.jobs.ordering import get_order_outbox, get_order_report, place_orders
from reconflow.operators.reshape import fill_nulls_as_strings
from reconflow.plans import accounting, marketplace, store_orders
from reconflow.queries.snapshot import STORE, Snapshot
from reconflow.session import materialize, new_scratch_path
from reconflow.sinks import dry_run


def filter_resume_cursor(
    spark: SparkSession, data_dir: str, start: int = 5
) -> DataFrame:
    """Return sheet rows with a valid user number of at least ``start``."""
    return marketplace.filter_valid_user_numbers(
        Snapshot(spark, data_dir).registrations, start
    )


def take_batch(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Return the next batch of rows, regardless of status."""
    return marketplace.take_batch(filter_resume_cursor(spark, data_dir), size)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet rows whose status exactly matches the registered status."""
    return marketplace.filter_registered(Snapshot(spark, data_dir).registrations)


def sink_order_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one outbox delivery and return the stored outcome of each buyer's request."""
    snapshot = Snapshot(spark, data_dir)
    outbox = get_order_outbox(spark, new_scratch_path(spark, "marketplace"))
    sender = dry_run.create_outcome_replay_sender(
        snapshot.read("store_responses"), STORE
    )
    outcomes = place_orders(
        outbox, marketplace.requests(snapshot.due_buyers(), STORE), sender
    )
    return outcomes.select("request_key", "attempts", "created", "order_id")


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each registered buyer by request key to their order in the response log, if any."""
    snapshot = Snapshot(spark, data_dir)
    return accounting.attach_outcomes(snapshot.buyers, snapshot.outcomes).drop(
        "sheet_row", "status"
    )


def fill_report_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert buyer and order columns to non-null strings for the report."""
    buyer_orders = attach_outcomes(spark, data_dir)
    return fill_nulls_as_strings(buyer_orders, buyer_orders.columns)


def sink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyers and their orders to the CSV report and read it back."""
    report = get_order_report(
        spark, new_scratch_path(spark, "marketplace"), accounting.MARKET_REPORT_COLUMNS
    )
    report.append(attach_outcomes(spark, data_dir))
    return report.read()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary counts and notification for a run over the whole sheet."""
    snapshot = Snapshot(spark, data_dir)
    buyer_orders = accounting.attach_outcomes(snapshot.due_buyers(), snapshot.outcomes)
    return accounting.summary(
        marketplace.MARKET_CHANNEL, snapshot.registrations, buyer_orders
    )


def lookup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest known state of orders created for registered buyers, by order id."""
    snapshot = Snapshot(spark, data_dir)
    created_orders = materialize(snapshot.replies.filter("created").drop("body"))
    order_ids = created_orders.join(snapshot.buyers, "request_key", "left_semi").select(
        "order_id"
    )
    return store_orders.lookup(created_orders, order_ids)
