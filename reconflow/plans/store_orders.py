"""Lookups, audits and billing statements for storefront orders.

``responses`` are parsed order responses, and ``outcomes`` aggregates them to one row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    when,
    zeroifnull,
)

from reconflow.functions.times import days_between, format_month, seconds_between
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import add_columns
from reconflow.operators.skew import skew_join
from reconflow.operators.timeline import as_of_join
from reconflow.operators.totals import rollup_with_subtotals
from reconflow.plans import portal as portal_orders
from reconflow.plans import prices
from reconflow.plans.replies import RESPONSE_SORT_COLUMNS
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import Portal

ORDER_COLUMNS = (
    "order_id",
    "order_name",
    "order_created_at",
    "financial_status",
    "email",
    "account_id",
    "sku",
    "price",
)
_TOTAL_TYPE = "decimal(22,2)"


def lookup(responses: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest state of the orders in ``keys``, a table of order_id or of order_name."""
    if keys.columns not in (["order_id"], ["order_name"]):
        raise ValueError(
            f"Expected one column, order_id or order_name, not {keys.columns}."
        )
    newest_first = [desc(name) for name in RESPONSE_SORT_COLUMNS]
    orders = top_n_per_group(responses.filter("created"), ["order_id"], newest_first)
    return skew_join(orders, keys.distinct(), keys.columns, "left_semi").select(
        *ORDER_COLUMNS
    )


def get_cancelled_order_names(portal: Portal) -> DataFrame:
    """Return the storefront ``order_name`` of every order cancelled in the portal."""
    cancelled = portal_orders.get_all_orders(portal).filter("cancelled")
    names = portal_orders.get_store_order_names(portal).join(
        cancelled, "order_id", "left_semi"
    )
    return names.select(col("store_order_name").alias("order_name"))


def find_duplicate_orders(responses: DataFrame, portal: Portal) -> DataFrame:
    """Find orders after the first for each request, and flag whether they exist in the portal."""
    keyed = responses.filter(col("created") & isnotnull("request_key"))
    keyed = keyed.select(
        "request_key", "order_id", "order_name", "price", *RESPONSE_SORT_COLUMNS
    )
    orders = materialize(
        top_n_per_group(keyed, ["request_key", "order_id"], RESPONSE_SORT_COLUMNS)
    )
    originals = (
        orders.groupBy("request_key")
        .agg(
            F.min(struct(*RESPONSE_SORT_COLUMNS, "order_id")).alias("original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    portal_names = portal.order_sources.select(
        col("order_number").alias("order_name")
    ).distinct()
    original = col("original")
    return (
        skew_join(orders, originals, "request_key")
        .filter(col("order_id") != original.order_id)
        .transform(
            skew_join, add_columns(portal_names, in_portal=True), "order_name", "left"
        )
        .select(
            "request_key",
            "order_id",
            "order_name",
            "price",
            original.order_id.alias("original_order_id"),
            days_between(original.received_at, "received_at").alias("days_after"),
            isnotnull("in_portal").alias("in_portal"),
        )
    )


def reconcile_with_portal(responses: DataFrame, portal: Portal) -> DataFrame:
    """Compare storefront and portal counts and timestamps for each order name in either system."""
    in_store = (
        responses.filter(isnotnull("order_name"))
        .groupBy(col("order_name").alias("store_order_name"))
        .agg(
            count_distinct("order_id").alias("store_orders"),
            F.min("received_at").alias("confirmed_at"),
        )
    )
    in_portal = (
        portal_orders.get_store_order_names(portal)
        .dropna()
        .join(portal_orders.get_all_orders(portal), "order_id")
        .groupBy("store_order_name")
        .agg(
            count_distinct("order_id").alias("portal_order_count"),
            F.min("ordered_at").alias("arrived_at"),
        )
    )
    state = (
        when(isnull("portal_order_count"), "store_only")
        .when(isnull("store_orders"), "portal_only")
        .otherwise("both")
    )
    return in_store.join(in_portal, "store_order_name", "full").select(
        "store_order_name",
        state.alias("state"),
        zeroifnull("store_orders").alias("store_orders"),
        zeroifnull("portal_order_count").alias("portal_order_count"),
        "confirmed_at",
        "arrived_at",
        seconds_between("confirmed_at", "arrived_at").alias("lag_seconds"),
    )


def audit_prices(
    outcomes: DataFrame, price_history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each order's charged price with the account's agreed price as of ``confirmed_at``."""
    prefix = settings.sku_prefix
    product = when(col("sku").startswith(prefix), substr("sku", lit(len(prefix) + 1)))
    charges = outcomes.filter(isnotnull("order_id")).select(
        "request_key",
        "order_id",
        "account_id",
        product.alias("product_short_name"),
        col("price").alias("charged_price"),
        "confirmed_at",
    )
    agreed = prices.get_price_points(price_history).withColumnRenamed(
        "price", "agreed_price"
    )
    difference = col("charged_price") - col("agreed_price")
    verdict = (
        when(difference == 0, "ok")
        .when(difference > 0, "overcharged")
        .when(difference < 0, "undercharged")
        .otherwise("unknown")
    )
    return (
        as_of_join(
            materialize(charges), agreed, prices.PRICE_KEY, "confirmed_at", "valid_from"
        )
        .drop("confirmed_at", "valid_from")
        .withColumns({"difference": difference.cast(_TOTAL_TYPE), "verdict": verdict})
    )


def aggregate_monthly_billing(outcomes: DataFrame) -> DataFrame:
    """Roll up orders, amounts and emails by account, month and SKU, with subtotals and a total."""
    billed = outcomes.dropna(subset=["account_id", "sku"])
    return rollup_with_subtotals(
        billed.withColumn("order_month", format_month("confirmed_at")),
        {"account_id": "account", "order_month": "month", "sku": "sku"},
        order_count=count("*"),
        amount=zeroifnull(F.sum("price")).cast(_TOTAL_TYPE),
        emails=count_distinct("email"),
    )
