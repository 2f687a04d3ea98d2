"""Dry-run senders for previewing a run or auditing a past one without calling the storefront."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    from_json,
    struct,
    transform,
    when,
    zeroifnull,
)

from reconflow.functions.json_text import record, serialize
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import add_columns
from reconflow.operators.sieve import bloom_prefilter
from reconflow.operators.timeline import with_sequence_columns
from reconflow.plans import replies
from reconflow.plans.documents import VARIANTS_PER_PAGE
from reconflow.sinks.outbox import RESPONSE_COLUMNS, Sender

_SENT_VARIANTS_SCHEMA = (
    "array<struct<option1 string, title string, barcode string, sku string, "
    "compare_at_price decimal(12,2), price decimal(12,2), fulfillment_service string, "
    "taxable boolean>>"
)


def create_outcome_replay_sender(responses: DataFrame, store: str) -> Sender:
    """Create a sender that replays each request's first created order, or else its last failure.

    Request keys missing from the response log are treated as timeouts.
    """

    def sender(requests: DataFrame) -> DataFrame:
        logged_df = _get_logged_responses(responses, store, requests)
        created_sort_key = when(
            replies.is_created(), struct(*replies.RESPONSE_SORT_COLUMNS)
        )
        order_by = [
            created_sort_key.asc_nulls_last(),
            *map(desc, replies.RESPONSE_SORT_COLUMNS),
        ]
        outcomes_df = top_n_per_group(logged_df, ["request_key"], order_by)
        return requests.join(outcomes_df, "request_key", "left").select(
            *RESPONSE_COLUMNS
        )

    return sender


def create_attempt_replay_sender(responses: DataFrame, store: str) -> Sender:
    """Create a sender that replays the nth logged response for a request's nth attempt.

    Attempts beyond the last logged response are treated as timeouts.
    """

    def sender(requests: DataFrame) -> DataFrame:
        logged_df = _get_logged_responses(responses, store, requests).distinct()
        attempts_df = with_sequence_columns(
            logged_df,
            ["request_key"],
            replies.RESPONSE_SORT_COLUMNS,
            position="attempt",
        )
        return requests.join(attempts_df, ["request_key", "attempt"], "left").select(
            *RESPONSE_COLUMNS
        )

    return sender


def create_mock_catalog_sender(history: DataFrame) -> Sender:
    """Create a sender that accepts every catalog request and assigns product and variant IDs.

    New IDs exceed all those in ``history`` and increase in the order of each document's variants.
    As in the storefront, responses are paginated and each variant's title is its first option.
    """
    max_variant_id, max_product_id = (
        history.select(zeroifnull(F.max(name))).scalar()
        for name in ("id", "product_id")
    )

    def build_response_variant(variant: Column, index: Column) -> Column:
        offset = (col("page") - 1) * VARIANTS_PER_PAGE + index
        return (
            variant.withField("id", col("first_id") + offset * col("turns"))
            .withField("product_id", col("product_id"))
            .withField("title", variant.option1)
        )

    def sender(requests: DataFrame) -> DataFrame:
        if "page" not in requests.columns:
            return add_columns(requests, status_code=200, body="{}").select(
                *RESPONSE_COLUMNS
            )
        # Assign new IDs round-robin across products. The unpartitioned windows only process
        # one row per store and product.
        row_number = F.row_number().over(Window.orderBy("request_key"))
        id_allocations = requests.filter("page = 1").select(
            "request_key",
            (max_variant_id + row_number).alias("first_id"),
            (max_product_id + row_number).alias("product_id"),
            count("*").over(Window.partitionBy()).alias("turns"),
        )
        product = record(
            id=col("product_id"),
            product_type=col("product_short_name"),
            variants=transform(
                from_json("variants", _SENT_VARIANTS_SCHEMA), build_response_variant
            ),
        )
        pages = requests.join(broadcast(id_allocations), "request_key")
        body = serialize(record(product=product))
        return add_columns(pages, status_code=201, body=body).select(*RESPONSE_COLUMNS)

    return sender


def _get_logged_responses(
    responses: DataFrame, store: str, requests: DataFrame
) -> DataFrame:
    logged_df = replies.filter_order_responses(responses, store).drop("env", "kind")
    keys_df = requests.select("request_key")
    return bloom_prefilter(logged_df, keys_df, "request_key").join(
        keys_df, "request_key", "left_semi"
    )
