"""Parsing of storefront responses to order requests, and aggregation of request outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from reconflow.functions import json_text
from reconflow.functions.columns import is_true
from reconflow.functions.text import money, normalize_email, parse_title_account
from reconflow.functions.times import to_date
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import is_allowed, with_pushdown_barrier
from reconflow.operators.skew import skew_join

SUCCESS_CODES = (200, 201)
THROTTLED_CODE = 429
CHANNELS = ("form", "market")
RESPONSE_SORT_COLUMNS = ("received_at", "response_id")
RESPONSE_COLUMNS = (
    "response_id",
    "request_key",
    "received_at",
    "status_code",
    "created",
    "order_id",
    "order_name",
    "order_created_at",
    "financial_status",
    "email",
    "variant_id",
    "sku",
    "price",
    "account_id",
    "account_name",
)

_ORDER_FIELDS = (
    "`order` struct<id bigint, name string, created_at string, financial_status string, "
    "email string, line_items string>"
)
_LINE_FIELDS = "variant_id string, variant_title string, sku string, price string"


def has_success_code() -> Column:
    return is_allowed("status_code", SUCCESS_CODES)


def response_order() -> Column:
    """Parse the order from ``body``; null for a non-success status or a malformed body."""
    return when(
        has_success_code(), json_text.parse_object("body", _ORDER_FIELDS)["order"]
    )


def is_created() -> Column:
    return response_order().id.isNotNull()


def parse_orders(responses: DataFrame) -> DataFrame:
    """Add ``created`` and the order's typed columns to rows with ``status_code`` and ``body``."""
    return _extract_order_columns(
        with_pushdown_barrier(responses, _order=response_order())
    )


def _extract_order_columns(df: DataFrame) -> DataFrame:
    created = col("_order.id").isNotNull()
    order = when(created, col("_order"))
    line_item = col("_line")
    order_cols = {
        "created": created,
        "order_id": order.id,
        "order_name": order["name"],
        "order_created_at": order.created_at,
        "financial_status": order.financial_status,
        "email": normalize_email(order.email),
        "variant_id": line_item.variant_id.try_cast("bigint"),
        "sku": line_item.sku,
        "price": money(line_item.price),
        **parse_title_account(line_item.variant_title),
    }
    return (
        df.withColumn(
            "_line", get(json_text.object_array(order.line_items, _LINE_FIELDS), 0)
        )
        .withColumns(order_cols)
        .drop("_order", "_line")
    )


def filter_order_responses(responses: DataFrame, store: str) -> DataFrame:
    return responses.filter((col("env") == store) & (col("kind") == "create_order"))


def get_parsed_order_responses(responses: DataFrame, store: str) -> DataFrame:
    """Parse and deduplicate a store's order responses, keeping the raw ``body``."""
    parsed = parse_orders(filter_order_responses(responses, store))
    return parsed.select(*RESPONSE_COLUMNS, "body").dropDuplicates(["response_id"])


def is_in_doubt() -> Column:
    """Flag success responses with an unparseable body, where the order may or may not exist."""
    return has_success_code() & ~col("created")


def get_request_outcomes(responses: DataFrame, store: str) -> DataFrame:
    """Return the attempt count, first created order and last status for each request key.

    Duplicate responses count once. Details are extracted only for the first order.
    """
    sort_key = struct(*RESPONSE_SORT_COLUMNS)
    order = struct(col("received_at").alias("confirmed_at"), "_order")
    keyed = filter_order_responses(responses, store).filter(isnotnull("request_key"))
    outcomes = (
        with_pushdown_barrier(keyed, _order=response_order())
        .groupBy("request_key")
        .agg(
            count_distinct("response_id").alias("attempts"),
            count_distinct("_order.id").alias("orders_created"),
            min_by(order, when(isnotnull("_order.id"), sort_key)).alias("first"),
            max_by("status_code", sort_key).alias("last_status_code"),
        )
    )
    return _extract_order_columns(outcomes.select("*", "first.*")).select(
        *("request_key", "attempts", "orders_created", "confirmed_at"),
        *("order_id", "order_name", "order_created_at", "account_id", "account_name"),
        *("sku", "price", "email", "last_status_code"),
    )


def build_failure_alerts(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return requests that failed at least ``min_failures`` times before any order was created.

    ``responses`` must already be parsed, and is read repeatedly.
    """
    sort_key = struct(*RESPONSE_SORT_COLUMNS)
    keyed = responses.filter(isnotnull("request_key"))
    successes = (
        keyed.filter("created")
        .groupBy("request_key")
        .agg(F.min(sort_key).alias("success"))
    )
    failed = (
        keyed.filter(~col("created"))
        .transform(skew_join, successes, "request_key", "left")
        .filter(~is_true(sort_key > col("success")))
    )
    totals = failed.groupBy("request_key").agg(
        count("*").alias("failures"),
        max_by("status_code", sort_key).alias("last_failure_status"),
        F.min("success.received_at").alias("resolved_at"),
    )
    earliest = top_n_per_group(
        failed, ["request_key"], RESPONSE_SORT_COLUMNS, min_failures, position="nth"
    )
    alerts = earliest.filter(col("nth") == min_failures).select(
        "request_key", col("received_at").alias("alerted_at")
    )
    return alerts.join(totals, "request_key").select(
        "request_key", "failures", "alerted_at", "last_failure_status", "resolved_at"
    )


def compute_delivery_health(responses: DataFrame) -> DataFrame:
    """Compute response counts by outcome and 1- and 7-day failure rates per channel and day."""
    key = col("request_key")
    status = col("status_code")
    channel_exprs = (
        when(key.startswith(f"{channel}:"), channel) for channel in CHANNELS
    )
    daily_counts = responses.groupBy(
        coalesce(*channel_exprs, lit("other")).alias("channel"),
        to_date("received_at").alias("reply_date"),
    ).agg(
        count("*").alias("attempts"),
        count_if("created").alias("created"),
        count_if(status == THROTTLED_CODE).alias("throttled"),
        count_if(status.between(400, 499) & (status != THROTTLED_CODE)).alias(
            "refused"
        ),
    )
    failed = col("attempts") - col("created")
    window_7d = (
        Window.partitionBy("channel")
        .orderBy(unix_date("reply_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "errors": failed - col("throttled") - col("refused"),
            "failure_rate": failed / col("attempts"),
            "failure_rate_7d": F.sum(failed).over(window_7d)
            / F.sum("attempts").over(window_7d),
        }
    )
