"""Daily job that creates storefront orders from form submissions."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from reconflow.jobs.ordering import (
    PORTAL_FOLLOW_UP_MESSAGE,
    is_pending_notification,
    get_order_outbox,
    place_orders,
    publish_results,
)
from reconflow.jobs.run import FORM_RUN_TIME, Run
from reconflow.operators.reshape import is_allowed, add_columns, union_all
from reconflow.plans import accounting, documents, reconcile, submissions
from reconflow.session import materialize, run_concurrently
from reconflow.sinks.outbox import Sender
from reconflow.sinks.stored import replace_partitions, replace_table

# The submission fields needed for the report are stored with each outbox request.
_REPORT_FIELDS = ("created_at", *submissions.ORDER_COLUMNS)
_DETAILS_SCHEMA = "submission struct<{}>".format(
    ", ".join(f"{name} string" for name in _REPORT_FIELDS)
)


class FormOrdersResult(NamedTuple):
    """Pending submissions with their matched variant and order, report rows, and summary counts."""

    due: DataFrame
    report: DataFrame
    summary: DataFrame


def sync_form_orders(run: Run, sender: Sender) -> FormOrdersResult:
    """Create and report an order for each recent submission that does not have one.

    Writes ``rejected``, ``outbox``, ``report`` and ``notice`` to the run's ``form_orders`` folder.
    Reruns retry failed requests without duplicating created orders or report rows.
    """
    job_dir = run.folder("form_orders")
    has_variant = isnotnull("variant_id")
    outbox = get_order_outbox(run.spark, job_dir, _DETAILS_SCHEMA)
    previously_queued = outbox.requests().select("request_key", "submission.*")
    pending, rejected = _select_submissions(run)

    matched = pending.filter(has_variant).withColumn(
        "submission", struct(*_REPORT_FIELDS)
    )
    requests = documents.build_form_requests(matched, run.store, run.settings)
    outcomes, _ = run_concurrently(
        lambda: place_orders(outbox, requests, sender, run.settlements.read()),
        lambda: replace_table(rejected, f"{job_dir}/rejected"),
    )
    pending = materialize(
        accounting.attach_outcomes(pending, outcomes, also=["delivery"])
    )

    # If a run was interrupted before reporting, its submissions may already have portal orders.
    needs_notification = is_pending_notification(run.spark, job_dir)
    no_longer_pending = previously_queued.join(matched, "request_key", "left_anti")
    recovered = accounting.attach_outcomes(
        no_longer_pending, outcomes.filter(needs_notification), "inner"
    )
    sent = union_all(pending.filter(has_variant), recovered)
    report_rows = accounting.with_kit_details(sent, run.tables.inventory)
    polls = run.tables.read("form_submissions")
    summary = accounting.summary(
        submissions.FORM_CHANNEL, polls, pending, needs_notification
    )
    notice = publish_results(
        job_dir,
        report_rows,
        accounting.FORM_REPORT_COLUMNS,
        summary,
        PORTAL_FOLLOW_UP_MESSAGE,
    )
    return FormOrdersResult(
        pending, accounting.build_form_report(report_rows.filter(has_variant)), notice
    )


def review_submissions(run: Run) -> DataFrame:
    """Return each submission's disposition: whether the run would order it and, if not, why.

    Submissions needing manual review are written to the run's ``review`` table with their raw
    answers. No requests are sent.
    """
    settings = run.settings
    # Raw answers dominate the input size, so keep them only for rows that may need review.
    is_rejected = is_allowed("exclusion", submissions.REJECTION_REASONS)
    may_need_review = is_rejected | reconcile.is_recent(run.at, settings)
    validated_polls = (
        submissions.validate_polls(run.tables.polls, settings)
        .withColumn("answers", when(may_need_review, col("answers")))
        .drop("first_name", "last_name", "dob", "lmp")
    )
    deduplicated, order_index = run_concurrently(
        lambda: materialize(
            submissions.deduplicate_polls(validated_polls, "submission_id")
        ),
        run.index_orders,
    )
    variants = run.latest_variants()
    dispositions = materialize(
        accounting.assign_dispositions(
            deduplicated, order_index, variants, run.at, settings
        )
    )
    flagged = dispositions.filter(
        is_allowed("disposition", [*submissions.REJECTION_REASONS, "no_variant"])
    )
    raw_answers = deduplicated.filter(may_need_review).select(
        "submission_id", "created_at", "answers"
    )
    replace_table(flagged.join(raw_answers, "submission_id"), run.folder("review"))
    return dispositions


def backfill(run: Run, start_date: date, end_date: date) -> DataFrame:
    """Replay the daily selection over a date range and return how long each submission was pending.

    Overwrites ``pending/run_date=<date>`` with each date's pending submissions. Sends no requests.
    """
    if end_date < start_date:
        raise ValueError(
            f"The last run, {end_date}, lies before the first, {start_date}."
        )
    run_dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    run_times = [datetime.combine(run_date, FORM_RUN_TIME) for run_date in run_dates]
    pending = reconcile.backfill_pending_by_run(
        run.tables.polls, run.tables.portal, run_times, run.settings
    )
    pending = materialize(pending.withColumn("run_date", col("run_at").cast("date")))
    replace_partitions(pending, run.folder("pending"), "run_date", run_dates)
    return pending.groupBy("submission_id").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        count("*").cast("int").alias("runs_pending"),
    )


def _select_submissions(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return pending submissions with their variant, if any, and rejected ones with a reason."""
    validated, order_keys = run_concurrently(
        lambda: materialize(_screen_and_prune(run)),
        lambda: reconcile.index_order_keys(run.tables.portal, run.at, run.settings),
    )
    valid = submissions.filter_valid(validated)
    pending = accounting.due_submissions(
        valid, order_keys, run.latest_variants(), run.at, run.settings
    )
    pending = materialize(pending.select("*", submissions.request_key()))
    unmatched = pending.filter(isnull("variant_id")).select("submission_id")
    return pending, union_all(
        submissions.get_rejected(validated), add_columns(unmatched, reason="no_variant")
    )


def _screen_and_prune(run: Run) -> DataFrame:
    """Validate submissions and prune unneeded rows and columns before materialization.

    Old submissions are only needed to link a kit code to an email. Intentionally excluded
    submissions are dropped.
    """
    is_recent = reconcile.is_recent(run.at, run.settings)
    detail_columns = [
        name for name in _REPORT_FIELDS if name not in ("email", "kit_code")
    ]
    is_relevant = isnull("exclusion") & (is_recent | isnotnull("kit_code"))
    return (
        submissions.validate_latest_submissions(run.tables.polls, run.settings)
        .filter(is_relevant | is_allowed("exclusion", submissions.REJECTION_REASONS))
        .withColumns({name: when(is_recent, col(name)) for name in detail_columns})
        .select(*submissions.CLEAN_COLUMNS, "created_at", "exclusion")
    )
