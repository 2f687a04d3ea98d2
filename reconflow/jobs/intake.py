"""Jobs that ingest and validate inputs, quarantining invalid records in separate tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, max_by, size, struct, when

from reconflow.functions.text import is_blank
from reconflow.operators.reshape import add_columns, union_all
from reconflow.plans import catalog, kits, prices, replies, submissions
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.history import VariantHistory
from reconflow.sinks.stored import KeyedTable, replace_table
from reconflow.sources import database, pages, sheets

_CURRENT_SUBMISSIONS_SCHEMA = (
    "id string, form_id string, status string, created_at string, answers string, "
    "first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz"
)


def load_pages(
    spark: SparkSession, pages_dir: str, output_dir: str, page_per_file: bool = False
) -> DataFrame:
    """Load response pages into ``polls``, partitioned by ``form``; quarantine malformed pages."""
    raw_pages = pages.read_pages(spark, pages_dir, page_per_file)
    replace_table(pages.unreadable(raw_pages), f"{output_dir}/quarantined_pages")
    # Partition paths cannot distinguish '' from null, so keep form_id in the data files.
    polls = pages.extract_submissions(raw_pages).withColumn("form", col("form_id"))
    return replace_table(polls, f"{output_dir}/polls", partition_by=["form"]).drop(
        "form"
    )


def get_submissions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/submissions", _CURRENT_SUBMISSIONS_SCHEMA, keys=["id"]
    )


def upsert_polls(polls: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of polls into ``submissions``, keeping the latest record for each id.

    The upsert is idempotent and accepts batches in any order. Only changed rows are written.
    """
    table = get_submissions_table(polls.sparkSession, output_dir)
    fetch_range = struct("first_fetched_at", "last_fetched_at")
    incoming = add_columns(
        polls, first_fetched_at=polls.fetched_at, last_fetched_at=polls.fetched_at
    )
    existing = table.read().join(polls.select("id").distinct(), "id", "left_semi")
    versions = union_all(incoming, existing.withColumn("stored", fetch_range))
    payload = struct("form_id", "status", "created_at", "answers")
    merged = versions.groupBy("id").agg(
        max_by(payload, "last_fetched_at").alias("copy"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("stored").alias("stored"),
    )
    table.upsert(
        merged.filter(~equal_null(fetch_range, "stored")).select("*", "copy.*")
    )
    return table.read()


def clean_polls(
    polls: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the clean submissions, and list the unusable ones in ``rejected_submissions``."""
    validated = submissions.validate_latest_submissions(polls, settings).select(
        *submissions.CLEAN_COLUMNS, "exclusion"
    )
    validated = materialize(validated)
    replace_table(
        submissions.get_rejected(validated), f"{output_dir}/rejected_submissions"
    )
    return submissions.filter_valid(validated)


def load_inventory(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """Load a CSV export into ``inventory``; rows without a kit code go to ``uncoded_inventory``."""
    sheet = materialize(sheets.read_inventory(spark, export_path))
    replace_table(sheet.filter(is_blank("kit_code")), f"{output_dir}/uncoded_inventory")
    return replace_table(kits.parse_inventory(sheet), f"{output_dir}/inventory")


def extract_orders(
    spark: SparkSession,
    connection: database.JdbcConnection,
    output_dir: str,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite ``recent_orders`` with portal database orders from the run's lookback window."""
    orders = database.read_recent_orders(spark, connection, run_at, settings)
    return replace_table(
        orders.withColumnRenamed("id", "order_id"), f"{output_dir}/recent_orders"
    )


def parse_replies(responses: DataFrame, output_dir: str, store: str) -> DataFrame:
    """Return a store's typed order replies; unreadable successes go to ``quarantined_orders``."""
    parsed = replies.get_parsed_order_responses(responses, store)
    parsed = materialize(
        parsed.withColumn("body", when(replies.is_in_doubt(), col("body")))
    )
    in_doubt = parsed.filter(replies.is_in_doubt())
    raw_columns = ("response_id", "request_key", "received_at", "status_code", "body")
    replace_table(
        in_doubt.select(*raw_columns), f"{output_dir}/{store}/quarantined_orders"
    )
    return parsed.drop("body")


def validate_prices(
    history: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the history into ``sound_prices`` and ``violating_prices``, and count violations."""
    validated = materialize(prices.check(history, settings))
    is_valid = size("violations") == 0
    replace_table(
        validated.filter(is_valid).drop("violations"), f"{output_dir}/sound_prices"
    )
    invalid = replace_table(
        validated.filter(~is_valid), f"{output_dir}/violating_prices"
    )
    return prices.count_violations(invalid)


def restore_variants(
    responses: DataFrame, history: DataFrame, output_dir: str
) -> DataFrame:
    """Backfill a copy of the history with storefront-confirmed variants that were never logged.

    Writes the copy to ``merged_variant_history`` and unparseable responses to
    ``quarantined_products``. Returns every confirmed variant with its ``action``.
    """
    merged_history = VariantHistory(
        responses.sparkSession, f"{output_dir}/merged_variant_history"
    )
    product_responses = catalog.get_product_responses(responses)
    unparseable = product_responses.filter(~col("readable")).select(responses.columns)
    replace_table(
        unparseable.dropDuplicates(["response_id"]),
        f"{output_dir}/quarantined_products",
    )

    merged_history.append(
        history.join(merged_history.read().select("id"), "id", "left_anti")
    )
    confirmed = materialize(
        catalog.get_confirmed_variants(product_responses, merged_history.read())
    )
    merged_history.append(confirmed.filter(col("action") == "inserted"))
    return confirmed
