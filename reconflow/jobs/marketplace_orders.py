"""Job that creates storefront orders for registered marketplace buyers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from reconflow.jobs.ordering import (
    is_pending_notification,
    get_order_outbox,
    place_orders,
    publish_results,
)
from reconflow.jobs.run import Run
from reconflow.operators.reshape import add_columns, union_all
from reconflow.plans import accounting, marketplace
from reconflow.session import materialize, run_concurrently
from reconflow.sinks.outbox import Outbox, Sender
from reconflow.sinks.stored import commits, read_table, replace_table

_DETAILS_SCHEMA = (
    "user_number bigint, sheet_row bigint, first_name string, last_name string, email string, "
    "variant_id bigint, run_number int"
)
_MIN_CURSOR_VALUE = -(2**63)


class MarketplaceOrdersResult(NamedTuple):
    """Report rows and summary counts for a run."""

    report: DataFrame
    summary: DataFrame


class _Cursor:
    """Checkpoint of the last processed (user_number, sheet_row), so every batch makes progress."""

    def __init__(self, run: Run, start: int | None, resume: bool) -> None:
        self._path = run.folder("marketplace/cursor")
        self.run_number = len(commits(run.spark, self._path)) + 1
        position = (start or 0, _MIN_CURSOR_VALUE)
        if resume and self.run_number > 1:
            position = read_table(run.spark, self._path).first()
        self._place = struct(*map(lit, position)).cast(
            "struct<user_number long, sheet_row long>"
        )

    def lies_before_row(self) -> Column:
        return self._place < struct(*marketplace.SHEET_SORT_COLUMNS)

    def rests_on_number(self) -> Column:
        return ~self.lies_before_row() & (
            col("user_number") == self._place["user_number"]
        )

    def move_past(self, batch: DataFrame) -> None:
        last_position = coalesce(
            F.max(struct(*marketplace.SHEET_SORT_COLUMNS)), self._place
        )
        replace_table(
            batch.agg(last_position.alias("place")).select("place.*"), self._path
        )


def get_marketplace_outbox(run: Run) -> Outbox:
    """Return the outbox of all buyer requests, each with its sheet row and original run number."""
    return get_order_outbox(run.spark, run.folder("marketplace"), _DETAILS_SCHEMA)


def order_marketplace_batch(
    run: Run,
    sender: Sender,
    start: int | None = None,
    batch_size: int | None = None,
    resume: bool = False,
) -> MarketplaceOrdersResult:
    """Create orders for registered buyers in ``batch_size`` sheet rows from user number ``start``.

    With ``resume``, the batch starts at the last user number processed by the last completed run.
    That number is reread because its status may have changed, and does not count toward the batch
    size. Unsent and failed outbox requests are also sent, under their original ``run_number``,
    unless the sheet no longer lists the buyer as registered.

    Writes ``rejected``, ``outbox``, ``report``, ``notice`` and ``cursor`` to the run's
    ``marketplace`` folder. The cursor is committed last, so an interrupted run can be retried
    without duplicating created orders or report rows.
    """
    job_dir = run.folder("marketplace")
    registrations = run.tables.registrations
    outbox = get_marketplace_outbox(run)
    cursor = _Cursor(run, start, resume)
    variant, _ = run_concurrently(
        lambda: marketplace.match_channel_variant(run.latest_variants(), run.settings),
        lambda: replace_table(
            marketplace.filter_invalid_user_numbers(registrations),
            f"{job_dir}/rejected",
        ),
    )

    valid = marketplace.filter_valid_user_numbers(registrations)
    batch = marketplace.take_batch(valid.filter(cursor.lies_before_row()), batch_size)
    pending = marketplace.buyers(
        batch.unionByName(valid.filter(cursor.rests_on_number()))
    )
    if resume:
        previously_queued = outbox.requests().filter(
            col("run_number") < cursor.run_number
        )
        pending = pending.join(previously_queued, "request_key", "left_anti")
    pending = materialize(
        add_columns(pending, run_number=cursor.run_number, **variant.columns())
    )
    backlog = outbox.requests().join(pending, "request_key", "left_anti")

    requests = marketplace.requests(pending, run.store, run.settings)
    active_backlog = backlog.join(
        marketplace.find_withdrawn_users(valid), "user_number", "left_anti"
    )
    outcomes = place_orders(
        outbox, requests, sender, run.settlements.read(), active_backlog
    )
    needs_notification = is_pending_notification(run.spark, job_dir)
    all_buyers = union_all(
        add_columns(pending, in_batch=True), backlog.drop("document")
    )
    buyer_outcomes = accounting.attach_outcomes(all_buyers, outcomes, also=["delivery"])
    pending = materialize(buyer_outcomes.filter(col("in_batch") | needs_notification))
    report_rows = pending.filter(isnotnull("variant_id") | needs_notification)
    summary = accounting.summary(
        marketplace.MARKET_CHANNEL, registrations, pending, needs_notification
    )
    notice = publish_results(
        job_dir, report_rows, accounting.MARKET_REPORT_COLUMNS, summary
    )

    # Without a variant the batch creates no orders, so keep the cursor in place to reprocess it.
    cursor.move_past(batch if variant.variant_id is not None else batch.limit(0))
    return MarketplaceOrdersResult(accounting.build_market_report(report_rows), notice)
