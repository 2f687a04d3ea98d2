"""Job that reconciles in-doubt requests against the portal without sending any requests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, format_string, lit, when

from reconflow.jobs.ordering import PORTAL_FOLLOW_UP_MESSAGE
from reconflow.jobs.run import Run
from reconflow.operators.reshape import add_columns
from reconflow.plans import doubts, marketplace, replies, submissions
from reconflow.session import materialize, run_concurrently
from reconflow.sinks.reports import Report
from reconflow.sinks.stored import replace_table

REPORT_COLUMNS = (
    "request_key",
    "store_order_name",
    "portal_order_id",
    "evidence",
    "doubted_at",
)


class SettlementResult(NamedTuple):
    """All in-doubt requests with their state, and summary counts."""

    requests: DataFrame
    summary: DataFrame


def settle_in_doubt_requests(run: Run) -> SettlementResult:
    """Match requests with an unparseable success response to portal orders.

    Settlements are permanent, and the order jobs count settled requests as created. Unresolved
    requests are written to ``review`` with their raw responses and rechecked on the next run.
    Writes ``review``, ``report`` and ``notice`` to the run's ``doubts`` folder.
    """
    job_dir = run.folder("doubts")
    tables = run.tables
    is_settled = col("state") == "settled"
    parsed = replies.get_parsed_order_responses(tables.responses, run.store).filter(
        replies.has_success_code()
    )
    raw_columns = ("request_key", "response_id", "received_at", "status_code")
    unparseable_body = when(replies.is_in_doubt(), col("body")).alias("body")
    parsed = materialize(
        parsed.select(*raw_columns, "created", "order_name", unparseable_body)
    )
    valid_submissions = submissions.clean(tables.polls, run.settings)
    buyers = marketplace.buyers(
        marketplace.filter_valid_user_numbers(tables.registrations)
    )

    results = doubts.resolve_in_doubt_requests(
        parsed, valid_submissions, buyers, tables.portal
    )
    new_results = materialize(
        results.join(run.settlements.read(), "request_key", "left_anti")
    )
    run.settlements.append(new_results.filter(is_settled))
    settled = add_columns(run.settlements.read(), state="settled")
    unresolved = new_results.filter(~is_settled)
    report = Report(
        run.spark, f"{job_dir}/report", REPORT_COLUMNS, identity=["request_key"]
    )
    review_rows = unresolved.join(parsed.select(*raw_columns, "body"), "request_key")
    run_concurrently(
        lambda: report.append(settled),
        lambda: replace_table(review_rows, f"{job_dir}/review"),
    )

    requests = unresolved.unionByName(settled)
    counts = requests.agg(
        *(count_if(col("state") == s).alias(s) for s in doubts.STATES)
    )
    template = (
        "Of the requests in doubt, %d are settled, %d ambiguous and %d not found."
    )
    follow_up = f" The settled orders are in {report.path}. {PORTAL_FOLLOW_UP_MESSAGE}"
    notice = concat(format_string(template, *doubts.STATES), lit(follow_up))
    summary = replace_table(add_columns(counts, notice=notice), f"{job_dir}/notice")
    return SettlementResult(requests, summary)
