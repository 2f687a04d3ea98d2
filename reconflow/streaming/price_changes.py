"""Incrementally track prices in the price feed that are newer than the published catalog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from reconflow.operators.reshape import is_allowed
from reconflow.plans import catalog, prices
from reconflow.session import materialize, run_concurrently
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.stored import KeyedTable, AppendOnlyTable
from reconflow.sources.tables import SCHEMAS
from reconflow.streaming.runner import process_available_batches

_PRICE_SCHEMA = (
    "account_id string, product_short_name string, account_name string, price decimal(12,2), "
    "update_ts timestamp_ntz"
)


def process_price_stream(
    stream: DataFrame, state_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Process a stream of price records into the price tables.

    ``accepted`` logs the valid rows, ``current`` holds the latest per account and product, and
    ``rejected`` logs rows with a missing key or an unknown product. None of these tables depends on
    what has been published, so they stay valid across publishes. Each micro-batch reads only the
    stored prices for the accounts it contains.
    """
    spark = stream.sparkSession
    accepted, current = _open_price_tables(spark, state_dir)
    rejected = AppendOnlyTable(
        spark, f"{state_dir}/rejected", f"{SCHEMAS['price_history']}, reason string"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = is_allowed("reason", ["no_key", "unknown_product"])
        incoming_df = prices.get_keyed_prices(batch_df.filter(~is_invalid))
        keys_df = incoming_df.select(current.keys).distinct()
        existing_df = current.lookup(incoming_df, before=batch_id).join(
            keys_df, current.keys, "left_semi"
        )
        run_concurrently(
            lambda: rejected.append(batch_df.filter(is_invalid), batch_id),
            lambda: accepted.append(incoming_df, batch_id),
            lambda: current.upsert(
                prices.deduplicate_prices(existing_df.unionByName(incoming_df)),
                commit=batch_id,
            ),
        )

    process_available_batches(
        stream.withColumn("reason", prices.unpublishable_reason(settings)),
        state_dir,
        process_batch,
    )


def get_unpublished_prices(
    state_dir: str,
    history: DataFrame,
    listings: DataFrame,
    store: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the current prices updated after the store's last publish.

    Each row includes the ``previous_price`` as of that publish and its product's ``action``.
    """
    accepted, current = _open_price_tables(history.sparkSession, state_dir)
    latest_prices = materialize(current.read())
    watermarks = catalog.get_publish_watermarks(history.filter(col("env") == store))
    watermark = watermarks.agg(F.max("update_ts").cast("string")).first()[0]
    watermark = lit(watermark).cast("timestamp_ntz")
    changed_prices = latest_prices.filter(
        watermark.isNull() | (col("update_ts") > watermark)
    )
    published_prices = accepted.read().filter(col("update_ts") <= watermark)
    previous_prices = prices.deduplicate_prices(published_prices).select(
        *current.keys, col("price").alias("previous_price")
    )
    plan = catalog.build_change_plan(
        latest_prices, listings, replace(settings, stores=(store,))
    )
    return (
        changed_prices.join(previous_prices, current.keys, "left")
        .join(
            broadcast(plan.select("product_short_name", "action")), "product_short_name"
        )
        .select(*prices.PRICE_COLUMNS, "previous_price", "action")
    )


def _open_price_tables(
    spark: SparkSession, state_dir: str
) -> tuple[AppendOnlyTable, KeyedTable]:
    return (
        AppendOnlyTable(spark, f"{state_dir}/accepted", _PRICE_SCHEMA),
        KeyedTable(
            spark,
            f"{state_dir}/current",
            _PRICE_SCHEMA,
            prices.PRICE_KEY,
            lookup_by="account_id",
        ),
    )
