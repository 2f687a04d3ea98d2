"""Daily job that republishes the catalog when prices have changed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from reconflow.functions.text import composite_key
from reconflow.jobs.catalog_outbox import CatalogOutbox
from reconflow.jobs.run import Run
from reconflow.operators.reshape import is_allowed
from reconflow.operators.totals import ALL
from reconflow.plans import catalog, prices
from reconflow.session import materialize, run_concurrently
from reconflow.sinks.outbox import Sender
from reconflow.sinks.stored import replace_table


def sync_catalog(run: Run, sender: Sender) -> DataFrame:
    """Republish all products if any price is newer than the store's catalog.

    Returns the variants appended to the history, each with its ``account_id``. Writes
    ``rejected_prices``, ``duplicate_listings``, ``unconfirmed_creates`` and ``outbox`` to the run's
    ``catalog`` directory. Products left incomplete or stale by an earlier run are replanned at
    current prices, even if the catalog as a whole appears up to date.
    """
    catalog_dir = run.folder("catalog")
    tables = run.tables
    settings = replace(run.settings, stores=(run.store,))
    history = run.variant_history()
    latest_prices = materialize(prices.get_latest_prices(tables.price_history))
    outbox = CatalogOutbox(run.spark, catalog_dir)
    outbox.recover(sender)

    stale = dict(
        catalog.check_staleness(latest_prices, history, settings)
        .select("scope", "stale")
        .collect()
    )
    products = settings.product_names
    if not stale[ALL]:
        accepted = outbox.last_creates(run.store)
        products = [
            p for p in products if p in accepted and (stale[p] or not accepted[p])
        ]
    if products:
        listings = catalog.listings(tables.read("store_responses"), settings=settings)
        plan = materialize(catalog.build_change_plan(latest_prices, listings, settings))
        selected_changes = plan.filter(is_allowed("product_short_name", products))
        duplicates = plan.filter(col("action") == "error")
        rejected = prices.get_rejected_prices(
            tables.price_history, latest_prices, settings
        )
        pending_keys, *_ = run_concurrently(
            lambda: outbox.enqueue(selected_changes, latest_prices, run.at, settings),
            lambda: replace_table(duplicates, f"{catalog_dir}/duplicate_listings"),
            lambda: replace_table(rejected, f"{catalog_dir}/rejected_prices"),
        )
        outbox.send_creates(sender, pending_keys)

    def append_new_variants(variants: DataFrame) -> DataFrame:
        return run.published.append(
            variants.join(history.select("id"), "id", "left_anti")
        )

    # Log new variants before deleting old ones, so the history never contains only deleted ids.
    appended = outbox.log_variants("variant_history", append_new_variants)
    outbox.send_deletes(sender)
    return _with_account_ids(catalog.parse_variant_timestamps(appended), latest_prices)


def _with_account_ids(variants: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Look up ``account_id``, since an id containing a pipe cannot be parsed from the title."""
    title_keys = ["product_short_name", "title"]

    def add_row_number(df: DataFrame, order_by: str) -> DataFrame:
        return df.withColumn(
            "nth", row_number().over(Window.partitionBy(title_keys).orderBy(order_by))
        )

    accounts = latest_prices.dropna(subset=["account_name", "price"]).select(
        *prices.PRICE_KEY, composite_key("account_id", "account_name").alias("title")
    )
    accounts = add_row_number(accounts, "account_id")
    joined = add_row_number(variants, "id").join(accounts, [*title_keys, "nth"], "left")
    variant_columns = variants.drop("product_short_name").columns
    return joined.select("product_short_name", "account_id", *variant_columns)
