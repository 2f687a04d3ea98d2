"""Run the order and catalog jobs, load their inputs, or export a predefined query."""

from __future__ import annotations

import argparse
import json
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reconflow import files
from reconflow.jobs import (
    catalog_sync,
    daily,
    form_orders,
    intake,
    marketplace_orders,
    settlement,
    warehouse_catalog,
)
from reconflow.jobs.run import Run
from reconflow.session import build_session
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks import dry_run, senders, warehouse
from reconflow.sinks.outbox import Sender
from reconflow.sinks.stored import replace_table
from reconflow.sources import database, sheets
from reconflow.sources.tables import InputTables
from reconflow.streaming import feeds

Arguments = argparse.Namespace


def run_daily(spark: SparkSession, args: Arguments) -> str:
    """Refresh the catalog, then create orders for pending submissions."""
    run = _build_run_context(spark, args)
    requested = daily.run_daily_jobs(
        run, _build_catalog_sender(run, args), _build_order_sender(run, args)
    )
    return _format_row_count(requested, "submissions requested")


def run_form_orders(spark: SparkSession, args: Arguments) -> str:
    """Create an order for each recent submission that does not have one."""
    run = _build_run_context(spark, args)
    return (
        form_orders.sync_form_orders(run, _build_order_sender(run, args))
        .summary.first()
        .notice
    )


def run_catalog(spark: SparkSession, args: Arguments) -> str:
    """Republish the products if prices have changed."""
    run = _build_run_context(spark, args)
    variants = catalog_sync.sync_catalog(run, _build_catalog_sender(run, args))
    return _format_row_count(variants, "variants published")


def run_new_products(spark: SparkSession, args: Arguments) -> str:
    """Publish products missing from a store, reading and writing the named warehouse tables."""
    run = _build_run_context(spark, args)
    history = warehouse_catalog.create_missing_products(
        run,
        _build_live_sender(run, args),
        args.price_table,
        args.history_table,
        args.write_mode,
    )
    return _format_row_count(history, f"variants in {args.history_table}")


def run_settle(spark: SparkSession, args: Arguments) -> str:
    """Reconcile requests with unparseable success responses against the portal's orders."""
    return (
        settlement.settle_in_doubt_requests(_build_run_context(spark, args))
        .summary.first()
        .notice
    )


def run_marketplace(spark: SparkSession, args: Arguments) -> str:
    """Create an order for each registered marketplace buyer."""
    run = _build_run_context(spark, args)
    result = marketplace_orders.order_marketplace_batch(
        run, _build_order_sender(run, args), args.start, args.batch_size, args.resume
    )
    return result.summary.first().notice


def run_review(spark: SparkSession, args: Arguments) -> str:
    """Audit all submissions and list those that need manual review."""
    return _format_row_count(
        form_orders.review_submissions(_build_run_context(spark, args)),
        "submissions assessed",
    )


def run_backfill(spark: SparkSession, args: Arguments) -> str:
    """Recompute the pending submissions for each date in a range."""
    pending = form_orders.backfill(
        _build_run_context(spark, args), args.first_run, args.last_run
    )
    return _format_row_count(pending, "submissions were pending")


def run_load_pages(spark: SparkSession, args: Arguments) -> str:
    """Load landed response pages and upsert them into the current submissions table."""
    polls = intake.load_pages(spark, args.input, args.output, args.page_per_file)
    intake.upsert_polls(polls, args.output)
    return _format_row_count(polls, "poll rows loaded")


def run_load_inventory(spark: SparkSession, args: Arguments) -> str:
    """Load a CSV export of the kit inventory."""
    return _format_row_count(
        intake.load_inventory(spark, args.input, args.output), "kits loaded"
    )


def run_extract_orders(spark: SparkSession, args: Arguments) -> str:
    """Extract recent orders from the portal database."""
    orders = intake.extract_orders(
        spark, args.database, args.output, args.run_at, args.settings
    )
    return _format_row_count(orders, "orders extracted")


def run_check_prices(spark: SparkSession, args: Arguments) -> str:
    """Split the price history into valid and invalid rows."""
    history = InputTables(spark, args.input).price_history
    violations = intake.validate_prices(history, args.output, args.settings)
    return _format_row_count(violations, "distinct violations")


def run_follow(spark: SparkSession, args: Arguments) -> str:
    """Process a stream's new input files and update its output."""
    return _format_row_count(
        feeds.STREAMS[args.stream](_build_run_context(spark, args)),
        f"rows in {args.stream}",
    )


def run_query(spark: SparkSession, args: Arguments) -> str:
    """Run a predefined query and write its result."""
    query = pkgutil.resolve_name(f"reconflow.queries.{args.name}")
    return _format_row_count(
        replace_table(query(spark, args.input), args.output), "rows stored"
    )


_CLI_OPTIONS = {
    "input": {"help": "folder of the inputs"},
    "output": {"help": "folder of the outputs and the job's state"},
    "store": {"help": "the storefront to work on, such as prd"},
    "run-at": {
        "type": datetime.fromisoformat,
        "help": "the time of the run (default: now)",
    },
    "settings": {
        "type": lambda path: Settings.from_json(Path(path).read_text(encoding="utf-8")),
        "default": DEFAULTS,
        "help": "JSON file of business settings",
    },
    "sender": {
        "type": pkgutil.resolve_name,
        "help": "module:function that sends one request; without it, a dry run in OUTPUT/dry_run",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "requests in flight at once (default: 8)",
    },
    "price-table": {"help": "name of the warehouse table of prices"},
    "history-table": {"help": "name of the warehouse table of published variants"},
    "write-mode": {"choices": warehouse.WRITE_MODES, "default": "append"},
    "start": {"type": int, "help": "the lowest user number to take"},
    "batch-size": {"type": int, "help": "the number of sheet rows to take"},
    "resume": {"action": "store_true", "help": "go on from where the last run stopped"},
    "sheet-export": {"help": "CSV export to read instead of the registrations table"},
    "inventory-export": {"help": "CSV export to read instead of the inventory table"},
    "pages": {
        "help": "folder of JSON response pages to load instead of the submissions table"
    },
    "merged": {
        "help": "output folder of load-pages, to read its current submissions instead"
    },
    "first-run": {"type": date.fromisoformat},
    "last-run": {"type": date.fromisoformat},
    "page-per-file": {
        "action": "store_true",
        "help": "each file is one page, not one per line",
    },
    "database": {
        "type": lambda path: database.JdbcConnection(
            **json.loads(Path(path).read_bytes())
        ),
        "help": "JSON file with the portal database's JDBC url and properties",
    },
    "stream": {"choices": feeds.STREAMS},
    "name": {"help": "module and query, such as orders.request_outcomes"},
}
_JOB_OPTIONS = "input output store"
_SENDER_OPTIONS = "settings sender connections"
_FORM_SOURCE_OPTIONS = "pages page-per-file merged database"
# Maps each command to (handler, required options, optional options).
_COMMANDS = {
    "daily": (
        run_daily,
        _JOB_OPTIONS,
        f"run-at {_SENDER_OPTIONS} {_FORM_SOURCE_OPTIONS} inventory-export",
    ),
    "form-orders": (
        run_form_orders,
        _JOB_OPTIONS,
        f"run-at {_SENDER_OPTIONS} {_FORM_SOURCE_OPTIONS} inventory-export",
    ),
    "catalog": (run_catalog, _JOB_OPTIONS, f"run-at {_SENDER_OPTIONS}"),
    "new-products": (
        run_new_products,
        f"{_JOB_OPTIONS} sender price-table history-table",
        "run-at settings connections write-mode",
    ),
    "marketplace": (
        run_marketplace,
        _JOB_OPTIONS,
        f"{_SENDER_OPTIONS} start batch-size resume sheet-export",
    ),
    "settle": (run_settle, _JOB_OPTIONS, "settings"),
    "review": (run_review, _JOB_OPTIONS, f"run-at settings {_FORM_SOURCE_OPTIONS}"),
    "backfill": (run_backfill, f"{_JOB_OPTIONS} first-run last-run", "settings"),
    "follow": (run_follow, f"stream {_JOB_OPTIONS}", "run-at settings"),
    "load-pages": (run_load_pages, "input output", "page-per-file"),
    "load-inventory": (run_load_inventory, "input output", ""),
    "extract-orders": (run_extract_orders, "database output", "run-at settings"),
    "check-prices": (run_check_prices, "input output", "settings"),
    "query": (run_query, "name input output", ""),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(prog="reconflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (action, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_CLI_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
        subparser.set_defaults(action=action, run_at=datetime.now())
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    print(args.action(build_session(f"reconflow {args.command}"), args))


def _build_run_context(spark: SparkSession, args: Arguments) -> Run:
    # Isolate dry-run state so that a live run never treats simulated responses as real.
    is_dry_run = "sender" in args and args.sender is None
    output_dir = f"{args.output}/dry_run" if is_dry_run else args.output
    sources = _load_source_overrides(spark, args)
    return Run(
        spark, args.input, output_dir, args.store, args.run_at, args.settings, sources
    )


def _load_source_overrides(
    spark: SparkSession, args: Arguments
) -> dict[str, DataFrame]:
    """Load tables from sources given on the command line, overriding the input directory."""
    options, sources = vars(args), {}
    if options.get("pages"):
        polls = intake.load_pages(spark, args.pages, args.output, args.page_per_file)
        sources["form_submissions"] = polls
    if options.get("merged"):
        current = intake.get_submissions_table(spark, args.merged).read()
        sources["form_submissions"] = current.withColumnRenamed(
            "last_fetched_at", "fetched_at"
        )
    if options.get("inventory_export"):
        sources["kit_inventory"] = sheets.read_inventory(spark, args.inventory_export)
    if options.get("sheet_export"):
        sources["market_registrations"] = sheets.read_registrations(
            spark, args.sheet_export
        )
    if options.get("database"):
        sources |= database.read_portal(
            spark, args.database, args.run_at, args.settings
        )
    return sources


def _build_live_sender(run: Run, args: Arguments) -> Sender:
    receipts_dir = files.qualify_path(run.spark, run.folder("receipts"))
    return senders.LiveSender(args.sender, receipts_dir, args.connections)


def _build_order_sender(run: Run, args: Arguments) -> Sender:
    if args.sender:
        return _build_live_sender(run, args)
    return dry_run.create_outcome_replay_sender(
        run.tables.read("store_responses"), run.store
    )


def _build_catalog_sender(run: Run, args: Arguments) -> Sender:
    if args.sender:
        return _build_live_sender(run, args)
    return dry_run.create_mock_catalog_sender(run.variant_history())


def _format_row_count(df: DataFrame, label: str) -> str:
    return f"{df.count()} {label}."
