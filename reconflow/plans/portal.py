"""Orders in the lab portal, joined from its six tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, lower

from reconflow.functions.text import normalize_email, normalize_key
from reconflow.functions.times import is_within_calendar_days
from reconflow.operators.ranking import page
from reconflow.operators.skew import skew_join
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import Portal

DETAIL_COLUMNS = (
    "order_id",
    "ordered_at",
    "order_number",
    "store_order_name",
    "cancelled",
    "email",
    "product_sku",
    "kit_code",
)


def exclude_test_users(users: DataFrame) -> DataFrame:
    """Filter out test users. Users with a null test flag or name are also dropped."""
    has_test_name = (lower("first_name") == "test") | (lower("last_name") == "test")
    return users.filter(~col("internal_test") & ~has_test_name)


def get_all_orders(portal: Portal) -> DataFrame:
    return portal.orders.withColumnRenamed("id", "order_id")


def get_non_test_orders(portal: Portal) -> DataFrame:
    """Return non-test users' orders, including undated ones, with the user's normalised email."""
    customers = exclude_test_users(portal.users).select(
        col("id").alias("customer_id"), normalize_email("email").alias("email")
    )
    return get_all_orders(portal).join(customers, "customer_id").drop("customer_id")


def get_recent_orders(
    portal: Portal, run_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter :func:`get_non_test_orders` to the run's lookback window."""
    in_lookback = is_within_calendar_days(
        "ordered_at", run_at, settings.order_lookback_days
    )
    return get_non_test_orders(portal).filter(in_lookback)


def get_store_order_names(portal: Portal) -> DataFrame:
    """Return the storefront order name for each order source row."""
    return portal.order_sources.withColumnRenamed("order_number", "store_order_name")


def get_kit_codes(portal: Portal) -> DataFrame:
    return portal.kits.select(
        col("id").alias("kit_id"), normalize_key("code").alias("kit_code")
    )


def with_kits(orders: DataFrame, portal: Portal) -> DataFrame:
    """Join orders to kits, returning one row per fulfillment with a non-null ``kit_code``."""
    return (
        _join_kits(orders, portal, "inner")
        .dropna(subset="kit_code")
        .drop("product_sku")
    )


def with_details(orders: DataFrame, portal: Portal) -> DataFrame:
    """Left join order details, returning one row per order, source, line item and fulfillment."""
    with_store_names = orders.join(get_store_order_names(portal), "order_id", "left")
    return _join_kits(with_store_names, portal, "left").select(*DETAIL_COLUMNS)


def get_order_details(
    portal: Portal, run_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the details of the orders in the run's lookback window."""
    return with_details(get_recent_orders(portal, run_at, settings), portal)


def get_latest_order_details(details: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the latest ``limit`` rows of :func:`get_order_details`, with their ``position``."""
    tiebreakers = map(
        asc_nulls_last, ("order_id", "store_order_name", "product_sku", "kit_code")
    )
    latest = page(details, order=[desc("ordered_at"), *tiebreakers], limit=limit)
    return latest.withColumn("position", col("position").cast("int"))


def _join_kits(orders: DataFrame, portal: Portal, how: str) -> DataFrame:
    line_items = portal.line_items.withColumnsRenamed(
        {"id": "line_item", "product": "product_sku"}
    )
    return (
        skew_join(orders, line_items, "order_id", how)
        .join(portal.fulfillments, "line_item", how)
        .join(get_kit_codes(portal), "kit_id", how)
        .drop("line_item", "kit_id")
    )
