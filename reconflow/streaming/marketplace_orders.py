"""Enqueue marketplace orders as rows are added to the registration sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reconflow.jobs.marketplace_orders import get_marketplace_outbox
from reconflow.jobs.run import Run
from reconflow.operators.reshape import add_columns
from reconflow.plans import marketplace
from reconflow.sinks.outbox import Outbox
from reconflow.sinks.stored import AppendOnlyTable
from reconflow.sources.tables import SCHEMAS
from reconflow.streaming.runner import process_available_batches


def process_registration_stream(
    stream: DataFrame, variant: marketplace.ChannelVariant, run: Run
) -> Outbox:
    """Process a stream of registrations, enqueue one order per buyer, and return the outbox.

    The outbox is shared with the batch job, which delivers it, so the two never create duplicate
    orders. If the channel has no variant yet, the stream is left unconsumed for a later run.
    """
    state_dir = run.folder("streams/buyers")
    outbox = get_marketplace_outbox(run)
    rejected_schema = f"{SCHEMAS['market_registrations']}, reason string"
    rejected = AppendOnlyTable(run.spark, f"{state_dir}/rejected", rejected_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected.append(marketplace.filter_invalid_user_numbers(batch_df), batch_id)
        buyers = marketplace.buyers(marketplace.filter_valid_user_numbers(batch_df))
        buyers = add_columns(buyers, run_number=None, **variant.columns())
        outbox.enqueue(marketplace.requests(buyers, run.store, run.settings))

    if variant.variant_id is not None:
        process_available_batches(stream, state_dir, process_batch)
    return outbox
