"""Job that creates a store's missing products, reading and writing named warehouse tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lower,
    map_keys,
    map_values,
    regexp_replace,
    transform,
)

from reconflow.functions.text import MONEY_TYPE
from reconflow.functions.times import time_text
from reconflow.jobs.catalog_outbox import CatalogOutbox
from reconflow.jobs.run import Run
from reconflow.operators.reshape import create_empty_df
from reconflow.plans import catalog, prices
from reconflow.session import materialize
from reconflow.sinks import warehouse
from reconflow.sinks.outbox import Sender
from reconflow.sources.tables import SCHEMAS

# Each variant field becomes a column. Responses that exceed this limit are unsupported.
MAX_VARIANT_FIELDS = 1000
# Types of the non-string fields outside the standard history columns.
_VARIANT_FIELD_TYPES = {"compare_at_price": MONEY_TYPE, "taxable": "boolean"}
_HISTORY_COLUMNS = (
    "id",
    "product_id",
    "title",
    "sku",
    "price",
    "update_ts",
    *catalog.STORE_PRODUCT_KEY,
)


def get_variant_history(run: Run, table_name: str) -> DataFrame:
    """Read the variant history table, or return an empty DataFrame if it does not exist."""
    if run.spark.catalog.tableExists(table_name):
        return warehouse.read_table(run.spark, table_name)
    return create_empty_df(run.spark, SCHEMAS["variant_history"])


def create_missing_products(
    run: Run,
    sender: Sender,
    price_table: str,
    history_table: str,
    write_mode: str = "append",
) -> DataFrame:
    """Publish each priced product missing from the store and return the full variant history.

    The ``product_options`` setting controls whether products go on sale or are drafts. All fields
    of each returned variant are logged. 'overwrite' replaces the entire history with the new rows,
    which also removes other stores' rows. If there is nothing to publish, the history is unchanged.
    Reruns do not resend products. The outbox is stored in the run's ``new_products`` folder.
    """
    if write_mode not in warehouse.WRITE_MODES:
        raise ValueError(
            f"write_mode must be one of {warehouse.WRITE_MODES}, not {write_mode!r}"
        )
    job_dir = run.folder("new_products")
    settings = replace(run.settings, stores=(run.store,))
    latest_prices = materialize(
        prices.get_latest_prices(warehouse.read_table(run.spark, price_table))
    )
    listings = catalog.listings(run.tables.read("store_responses"), settings=settings)
    missing = catalog.build_change_plan(latest_prices, listings, settings).filter(
        col("action") == "create"
    )

    def write_new_variants(variants: DataFrame) -> None:
        new_variants = variants.join(
            get_variant_history(run, history_table).select("id"), "id", "left_anti"
        )
        new_variants = materialize(new_variants)
        if not new_variants.isEmpty():
            warehouse.write_table(
                _flatten_variant_fields(new_variants),
                history_table,
                f"{job_dir}/tables",
                write_mode,
            )

    outbox = CatalogOutbox(run.spark, job_dir)
    outbox.recover(sender)
    outbox.send_creates(
        sender, outbox.enqueue(materialize(missing), latest_prices, run.at, settings)
    )
    outbox.log_variants(history_table, write_new_variants)
    return get_variant_history(run, history_table)


def _flatten_variant_fields(variants: DataFrame) -> DataFrame:
    """Return history rows with one additional column per variant field.

    Column names are sanitized to letters, digits and underscores.
    """
    sanitized_keys = transform(
        map_keys("members"), lambda key: regexp_replace(lower(key), r"\W|^$", "_")
    )
    normalized = variants.withColumns(
        {"names": sanitized_keys, "update_ts": time_text("update_ts")}
    )
    field_names = {
        row[0]
        for row in normalized.select(explode("names"))
        .distinct()
        .take(MAX_VARIANT_FIELDS + 1)
    }
    if len(field_names) > MAX_VARIANT_FIELDS:
        raise ValueError(
            f"The returned variants have over {MAX_VARIANT_FIELDS} different members."
        )
    extra_columns = (
        get(map_values("members"), array_position("names", name).cast("int") - 1)
        .try_cast(_VARIANT_FIELD_TYPES.get(name, "string"))
        .alias(name)
        for name in sorted(field_names.difference(_HISTORY_COLUMNS))
    )
    return normalized.select(*_HISTORY_COLUMNS, *extra_columns)
