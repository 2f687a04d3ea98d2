"""Ordering steps shared by the form and marketplace jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from reconflow.plans import replies
from reconflow.sinks.outbox import Outbox, Sender
from reconflow.sinks.reports import Report
from reconflow.sinks.stored import commits, replace_table

# The storefront does not forward these fields to the portal, so they must be entered manually.
PORTAL_FOLLOW_UP_MESSAGE = (
    "For each form order, please enter the kit code, the tracking number, the birth date, "
    "the date of the last period and the chart in the portal."
)


def get_order_outbox(
    spark: SparkSession, job_dir: str, details_schema: str = ""
) -> Outbox:
    """Return an outbox that never retries after a success response, even an unparseable one."""
    return Outbox(
        spark, f"{job_dir}/outbox", replies.has_success_code(), details_schema
    )


def place_orders(
    outbox: Outbox,
    requests: DataFrame,
    sender: Sender,
    settlements: DataFrame | None = None,
    backlog: DataFrame | None = None,
) -> DataFrame:
    """Enqueue the requests, send those that have not yet succeeded, and return all stored outcomes.

    ``backlog`` holds previously queued requests to send as well. A request with an unparseable
    success response counts as failed until ``settlements`` identifies its order.
    """
    outbox.enqueue(requests)
    if backlog is not None:
        requests = requests.unionByName(backlog, allowMissingColumns=True)
    if settlements is not None:
        requests = requests.join(settlements, "request_key", "left_anti")
    outbox.deliver(sender, requests)
    outcomes = replies.parse_orders(outbox.outcomes(with_delivery=True))
    if settlements is None:
        return outcomes
    settled_outcomes = settlements.selectExpr(
        "request_key", "true AS created", "store_order_name AS order_name"
    )
    remaining_outcomes = outcomes.join(settlements, "request_key", "left_anti")
    return remaining_outcomes.unionByName(settled_outcomes, allowMissingColumns=True)


def send_queued_requests(
    spark: SparkSession, job_dir: str, sender: Sender
) -> DataFrame:
    """Send pending requests from the outbox in ``job_dir`` and return all outcomes.

    In-doubt requests are written to the ``in_doubt`` table with their responses.
    """
    outbox = get_order_outbox(spark, job_dir)
    outbox.deliver(sender)
    outcomes = replies.parse_orders(outbox.outcomes()).withColumn(
        "in_doubt", replies.is_in_doubt()
    )
    in_doubt = outcomes.filter("in_doubt").select(
        "request_key", "attempts", "status_code", "body"
    )
    replace_table(in_doubt, f"{job_dir}/in_doubt")
    return outcomes


def is_pending_notification(spark: SparkSession, job_dir: str) -> Column:
    """True for outcomes not yet counted in a notice, from this run or an interrupted one."""
    return col("delivery") > max(commits(spark, f"{job_dir}/notice"), default=-1)


def get_order_report(
    spark: SparkSession, job_dir: str, columns: Sequence[str]
) -> Report:
    """Return a report with one row per request, plus another if a failed request later succeeds."""
    return Report(
        spark, f"{job_dir}/report", columns, identity=["request_key", "order_id"]
    )


def publish_results(
    job_dir: str,
    report_rows: DataFrame,
    columns: Sequence[str],
    summary: DataFrame,
    follow_up: str = "",
) -> DataFrame:
    """Append to the report before writing the notice that refers staff to it.

    The notice's commit number is the number of the last delivery it covers.
    """
    spark = report_rows.sparkSession
    report = get_order_report(spark, job_dir, columns)
    report.append(report_rows)
    notice = concat(
        "notice", lit(f" The details are in {report.path}. {follow_up}".rstrip())
    )
    last_delivery = get_order_outbox(spark, job_dir).last_delivery()
    return replace_table(
        summary.withColumn("notice", notice), f"{job_dir}/notice", commit=last_delivery
    )
