"""Streaming entry points that use a run's input table directories as file sources.

Each function processes the new files and returns the stream's persisted result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reconflow.jobs.run import Run
from reconflow.plans import catalog, marketplace
from reconflow.sources.tables import read_table_stream
from reconflow.streaming import marketplace_orders, monitoring, price_changes
from reconflow.streaming.pending_orders import PendingQueue


def pending(run: Run) -> DataFrame:
    state_dir = run.folder("streams/pending")
    queue = PendingQueue(run.spark, state_dir, run.index_orders(), run.at, run.settings)
    queue.refresh()
    queue.follow(_read_input_stream(run, "form_submissions"))
    return queue.read()


def prices(run: Run) -> DataFrame:
    state_dir = run.folder("streams/prices")
    history = run.variant_history()
    price_changes.process_price_stream(
        _read_input_stream(run, "price_history"), state_dir, run.settings
    )
    listings = catalog.listings(
        run.tables.read("store_responses"), settings=run.settings
    )
    return price_changes.get_unpublished_prices(
        state_dir, history, listings, run.store, run.settings
    )


def buyers(run: Run) -> DataFrame:
    variant = marketplace.match_channel_variant(run.latest_variants(), run.settings)
    registrations = _read_input_stream(run, "market_registrations")
    return marketplace_orders.process_registration_stream(
        registrations, variant, run
    ).requests()


def volume(run: Run) -> DataFrame:
    return monitoring.monitor_volume(
        _read_input_stream(run, "form_submissions"), run.folder("streams/volume")
    )


def confirmations(run: Run) -> DataFrame:
    streams = _read_input_stream(run, "form_submissions"), _read_input_stream(
        run, "store_responses"
    )
    state_dir = run.folder("streams/confirmations")
    return monitoring.monitor_confirmations(
        *streams, state_dir, run.store, settings=run.settings
    )


def failures(run: Run) -> DataFrame:
    responses = _read_input_stream(run, "store_responses")
    return monitoring.monitor_failures(
        responses, run.folder("streams/failures"), run.store
    )


STREAMS = {
    f.__name__: f for f in (pending, prices, buyers, volume, confirmations, failures)
}


def _read_input_stream(run: Run, name: str) -> DataFrame:
    return read_table_stream(run.spark, name, run.tables.path(name))
