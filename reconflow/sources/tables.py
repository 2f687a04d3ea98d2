"""Read input tables from ``<folder>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reconflow import files
from reconflow.operators.reshape import create_empty_df

SCHEMAS = {
    "form_submissions": (
        "id string, form_id string, ip string, status string, created_at string, answers string, "
        "fetched_at timestamp_ntz"
    ),
    "portal_users": (
        "id bigint, email string, first_name string, last_name string, internal_test boolean"
    ),
    "portal_orders": (
        "id bigint, customer_id bigint, order_number string, ordered_at timestamp_ntz, "
        "cancelled boolean"
    ),
    "portal_order_sources": "order_id bigint, order_number string",
    "portal_line_items": "id bigint, order_id bigint, product string",
    "portal_fulfillments": "line_item bigint, kit_id bigint",
    "portal_kits": "id bigint, code string",
    "price_history": (
        "account_id string, account_name string, product_short_name string, price decimal(12,2), "
        "update_ts string"
    ),
    "variant_history": (
        "id bigint, product_id bigint, title string, sku string, price decimal(12,2), "
        "update_ts string, env string, product_short_name string"
    ),
    "kit_inventory": (
        "sheet_row bigint, kit_code string, device_id string, return_shipping string, "
        "exp_date string"
    ),
    "market_registrations": (
        "sheet_row bigint, user_number string, status string, first_name string, "
        "last_name string, email string"
    ),
    "store_responses": (
        "response_id bigint, env string, kind string, request_key string, "
        "received_at timestamp_ntz, status_code int, body string"
    ),
}


class Portal(NamedTuple):
    """The six tables of the lab portal."""

    users: DataFrame
    orders: DataFrame
    order_sources: DataFrame
    line_items: DataFrame
    fulfillments: DataFrame
    kits: DataFrame


class InputTables:
    """Input tables loaded lazily from a directory, unless overridden in ``sources``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._sources = sources or {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self._sources:
            return self._sources[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def polls(self) -> DataFrame:
        """Form submissions, with one row for each daily poll that returned a submission."""
        return self.read("form_submissions")

    @cached_property
    def responses(self) -> DataFrame:
        """Raw storefront API responses."""
        return self.read("store_responses")

    @cached_property
    def portal(self) -> Portal:
        return Portal(*(self.read(f"portal_{name}") for name in Portal._fields))

    @cached_property
    def price_history(self) -> DataFrame:
        return self.read("price_history")

    @cached_property
    def variant_history(self) -> DataFrame:
        """Published variants. A missing table means no catalog yet; a corrupt one is an error."""
        name = "variant_history"
        if name in self._sources or files.exists(self.spark, self.path(name)):
            return self.read(name)
        return create_empty_df(self.spark, SCHEMAS[name])

    @cached_property
    def inventory(self) -> DataFrame:
        return self.read("kit_inventory")

    @cached_property
    def registrations(self) -> DataFrame:
        return self.read("market_registrations")


def read_table_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)
