"""Build JSON request documents for the storefront API."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    left,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from reconflow.functions.columns import int_divide
from reconflow.functions.json_text import record, serialize
from reconflow.functions.text import MONEY_TYPE, composite_key, sentence_case
from reconflow.operators.ranking import with_global_row_number
from reconflow.operators.reshape import create_literal_df, add_columns
from reconflow.plans import prices, submissions
from reconflow.settings import DEFAULTS, Settings

# Constant fields included in every order document.
ORDER_DEFAULTS = {
    "tags": "Sync: Failed",
    "financial_status": "paid",
    "send_receipt": False,
    "send_fulfillment_receipt": False,
}
VARIANTS_PER_PAGE = 250
_DOCUMENT_SUFFIX = "]}}"

REQUEST_COLUMNS = (
    "request_key",
    "variant_id",
    "product_id",
    "first_name",
    "last_name",
    "email",
    "company",
    "document",
)


def build_order_requests(
    customers: DataFrame, store: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the order ``document`` and outbox columns to rows with a customer and a variant."""
    name_fields = {"first_name": col("first_name"), "last_name": col("last_name")}
    address = record(**name_fields, company=col("company"), **asdict(settings.address))
    line_item = record(
        variant_id=col("variant_id"), product_id=col("product_id"), quantity=1
    )
    order = record(
        email=col("email"),
        phone=settings.address.phone,
        customer=record(**name_fields, email=col("email")),
        line_items=array(line_item),
        billing_address=address,
        shipping_address=address,
        test=store == settings.test_store,
        **ORDER_DEFAULTS,
    )
    return add_columns(
        customers, env=store, operation="order", document=serialize(record(order=order))
    )


def build_form_requests(
    matched: DataFrame, store: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build order requests for clean submissions that matched a variant."""
    customer_columns = {
        "request_key": submissions.request_key(),
        "first_name": sentence_case("first_name"),
        "last_name": sentence_case("last_name"),
        "company": col("account_name"),
    }
    return build_order_requests(matched.withColumns(customer_columns), store, settings)


def with_product_details(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``title``, ``sku``, ``barcode`` and ``list_price``, dropping unknown products."""
    details = create_literal_df(df.sparkSession, map(asdict, settings.products))
    details = details.withColumn("list_price", col("list_price").cast(MONEY_TYPE))
    details = details.withColumnRenamed("name", "product_short_name")
    return df.join(broadcast(details), "product_short_name")


def build_variant_records(
    latest_prices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an account-specific ``variant`` struct for each publishable price."""
    variant = record(
        option1=composite_key("account_id", "account_name"),
        title=col("account_id"),
        barcode=col("barcode"),
        sku=col("sku"),
        compare_at_price=col("list_price"),
        price=col("price"),
        fulfillment_service=settings.product_options.fulfillment_service,
        taxable=settings.product_options.taxable,
    )
    enriched = with_product_details(
        prices.filter_publishable(latest_prices, settings), settings
    )
    return enriched.select("product_short_name", "account_id", variant.alias("variant"))


def paginate_variants(
    variants: DataFrame, page_size: int = VARIANTS_PER_PAGE
) -> DataFrame:
    """Split each product's variants into numbered pages, as arrays sorted by account ID.

    No step collects more than one page, so there is no limit to the size of a product.
    """
    numbered = with_global_row_number(
        variants, ["account_id"], within=["product_short_name"]
    )
    page = int_divide(col("position") - 1, page_size) + 1
    return numbered.groupBy("product_short_name", page.alias("page")).agg(
        count("*").alias("variant_count"),
        F.min("account_id").alias("first_account_id"),
        F.max("account_id").alias("last_account_id"),
        _collect_sorted(col("variant"), "account_id").alias("variants"),
    )


def product_header(settings: Settings = DEFAULTS) -> Column:
    """Serialize a product without its variants. Apply :func:`with_product_details` first."""
    product = col("product_short_name")
    options = settings.product_options
    header = record(
        title=col("title"),
        product_type=product,
        vendor=settings.vendor,
        tags=array(lit(settings.listing_tag), product, lit(settings.audience_tag)),
        body_html=options.body_html,
        status=options.status,
        published=options.published,
    )
    return serialize(record(product=header))


def product_chunk() -> Column:
    """Build one page's JSON chunk; concatenating chunks in page order gives the product document.

    Requires the header in ``document``, the product's ``variant_count``, the ``page`` number and
    the JSON array in ``variants``.
    """
    page = col("page")
    return concat(
        when(page == 1, _document_prefix(col("document"))).otherwise(","),
        col("variants").substr(lit(2), length("variants") - 2),
        when(
            page * VARIANTS_PER_PAGE >= col("variant_count"), _DOCUMENT_SUFFIX
        ).otherwise(""),
    )


def build_product_documents(
    latest_prices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a full ``document`` per product with publishable prices, with one variant per account.

    Sorting and serialization are range-partitioned by product and account, but each document is a
    single value, which Spark limits to 2 GB. The catalog jobs use pagination instead.
    """
    chunks = (
        build_variant_records(latest_prices, settings)
        .repartitionByRange("product_short_name", "account_id")
        .withColumn("range", spark_partition_id())
        .groupBy("product_short_name", "range")
        .agg(
            count("*").alias("variant_count"),
            F.sum("variant.price").alias("price_total"),
            array_join(_collect_sorted(serialize("variant"), "account_id"), ",").alias(
                "text"
            ),
        )
    )
    products = chunks.groupBy("product_short_name").agg(
        F.sum("variant_count").alias("variant_count"),
        F.sum("price_total").cast("decimal(22,2)").alias("price_total"),
        array_join(_collect_sorted(col("text"), "range"), ",").alias("text"),
    )
    document = concat(
        _document_prefix(product_header(settings)), "text", lit(_DOCUMENT_SUFFIX)
    )
    return with_product_details(products, settings).select(
        "product_short_name", "variant_count", "price_total", document.alias("document")
    )


def _document_prefix(header: Column) -> Column:
    """Strip the header's two closing braces and open the ``variants`` array."""
    return concat(left(header, length(header) - 2), lit(',"variants":['))


def _collect_sorted(value: Column, order_by: str) -> Column:
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]
