"""Validate buyers on the marketplace registration sheet and build their order requests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, greatest, lit, when

from reconflow.functions.text import KEY_SEPARATOR, normalize_email, whole_number
from reconflow.operators.fuzzy import find_best_match
from reconflow.operators.ranking import page, top_n_per_group
from reconflow.operators.reshape import add_columns
from reconflow.operators.skew import skew_join
from reconflow.plans import documents, matching
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings

MARKET_CHANNEL = "market"
REGISTERED = "REGISTERED"
SHEET_SORT_COLUMNS = ("user_number", "sheet_row")


class ChannelVariant(NamedTuple):
    """The variant used for all marketplace orders. Its IDs are None if no variant matched."""

    variant_id: int | None = None
    product_id: int | None = None

    def columns(self) -> dict[str, Column]:
        return {
            name: lit(value).cast("bigint") for name, value in self._asdict().items()
        }


def filter_valid_user_numbers(sheet: DataFrame, start: int | None = None) -> DataFrame:
    """Parse ``user_number`` as an integer and keep valid rows, at or above ``start`` if given."""
    parsed = sheet.withColumn("user_number", whole_number("user_number"))
    return parsed.filter(col("user_number") >= (start or 0))


def filter_invalid_user_numbers(sheet: DataFrame) -> DataFrame:
    """Return raw rows whose ``user_number`` cannot be parsed, with a rejection ``reason``."""
    return add_columns(
        sheet.filter(whole_number("user_number").isNull()), reason="invalid_user_number"
    )


def take_batch(df: DataFrame, size: int | None) -> DataFrame:
    """Return the first ``size`` rows by user number, regardless of status, or all rows if None."""
    if size is None:
        return df
    if size < 1:
        raise ValueError(f"A batch needs at least one row, not {size}.")
    return page(df, order=SHEET_SORT_COLUMNS, limit=size).drop("position")


def filter_registered(df: DataFrame) -> DataFrame:
    """Filter to registered rows. Statuses with case or padding errors are left for staff to fix."""
    return df.filter(col("status") == REGISTERED)


def find_withdrawn_users(df: DataFrame) -> DataFrame:
    """Find user numbers that appear on the sheet but have no registered row."""
    counts = df.groupBy("user_number").agg(
        count_if(col("status") == REGISTERED).alias("n")
    )
    return counts.filter(col("n") == 0).select("user_number")


def buyers(df: DataFrame) -> DataFrame:
    """Keep the first registered row per user number and add its order ``request_key``."""
    deduplicated = top_n_per_group(
        filter_registered(df), ["user_number"], ["sheet_row"]
    )
    request_key = concat(lit(f"{MARKET_CHANNEL}:"), col("user_number").cast("string"))
    return deduplicated.withColumn("request_key", request_key)


def match_channel_variant(
    variants: DataFrame, settings: Settings = DEFAULTS
) -> ChannelVariant:
    """Return the variant that best matches the configured marketplace account and product."""
    best = find_best_match(
        matching.catalog_keys(variants),
        "matched_key",
        f"{settings.marketplace_account}{KEY_SEPARATOR}{settings.marketplace_product}",
        settings.match_threshold,
        settings.match_scorer,
    ).first()
    return (
        ChannelVariant(best.variant_id, best.product_id) if best else ChannelVariant()
    )


def requests(
    pending: DataFrame, store: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build order requests for pending buyers with an assigned variant."""
    customers = add_columns(
        pending.dropna(subset="variant_id"), company=settings.marketplace_account
    )
    return documents.build_order_requests(customers, store, settings)


def find_existing_orders(
    pending: DataFrame, responses: DataFrame, recent_orders: DataFrame
) -> DataFrame:
    """Find buyers with an existing order, by request key or by email in the storefront or portal.

    Orders are pre-aggregated by email, then those linked only to the buyer's own request key are
    subtracted. This avoids join fan-out when several buyers share an email.
    """
    created = materialize(
        responses.filter("created")
        .select("request_key", "email", "order_id")
        .distinct()
    )
    key_counts = created.groupBy("request_key").agg(count("*").alias("own_orders"))
    exclusive_key = when(count("*") == 1, F.max("request_key")).alias("request_key")
    email_orders = (
        created.dropna(subset="email").groupBy("email", "order_id").agg(exclusive_key)
    )
    email_counts = email_orders.groupBy("email").agg(count("*").alias("with_email"))
    exclusive_counts = email_orders.groupBy("email", "request_key").agg(
        count("*").alias("only_own")
    )
    portal_counts = recent_orders.groupBy("email").agg(
        count("*").alias("recent_portal_orders")
    )
    with_counts = (
        pending.select(
            "user_number", "request_key", normalize_email("email").alias("email")
        )
        .join(key_counts, "request_key", "left")
        .join(exclusive_counts, ["email", "request_key"], "left")
        .transform(skew_join, email_counts, "email", "left")
        .transform(skew_join, portal_counts, "email", "left")
        .fillna(0)
        .withColumn("other_store_orders", col("with_email") - col("only_own"))
    )
    count_columns = ("own_orders", "other_store_orders", "recent_portal_orders")
    return with_counts.filter(greatest(*count_columns) > 0).select(
        "user_number", "email", *count_columns
    )
