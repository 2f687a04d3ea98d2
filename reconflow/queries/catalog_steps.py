"""Individual steps of the catalog job, for debugging why a price was or was not published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconflow.functions.text import parse_title_account
from reconflow.functions.times import moment, read_time, time_text
from reconflow.jobs.catalog_outbox import CatalogOutbox
from reconflow.operators.reshape import recase_columns, add_columns, union_all
from reconflow.plans import catalog, documents, prices
from reconflow.queries.snapshot import CATALOG_RUN_AT, STORE, Snapshot
from reconflow.session import materialize, new_scratch_path
from reconflow.sinks.history import VariantHistory


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price rows that have an account and a product, with parsed timestamps."""
    return prices.get_keyed_prices(Snapshot(spark, data_dir).price_history)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price row's raw timestamp and its parsed value, or null if unparseable."""
    history = Snapshot(spark, data_dir).price_history
    return history.select(
        *prices.PRICE_KEY, "update_ts", read_time("update_ts").alias("read_as")
    )


def validate_product_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price rows for unknown products."""
    return Snapshot(spark, data_dir).price_history.filter(~prices.is_known_product())


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product high-water marks for each store's variants and for prices (null env)."""
    snapshot = Snapshot(spark, data_dir)
    prices_by_product = prices.get_keyed_prices(snapshot.price_history).groupBy(
        "product_short_name"
    )
    price_watermarks = prices_by_product.agg(F.max("update_ts").alias("update_ts"))
    return union_all(
        catalog.get_publish_watermarks(snapshot.variant_history), price_watermarks
    )


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products from all list pages, before deduplicating overlapping pages."""
    products = catalog.parse_listed_products(
        Snapshot(spark, data_dir).read("store_responses")
    )
    return products.select(
        "env", "response_id", "place", "product_id", "it.title", "it.product_type"
    )


def filter_tagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagged listings of known products, which publishing would replace."""
    managed = catalog.filter_managed_listings(Snapshot(spark, data_dir).listings)
    return managed.select("env", "product_short_name", "product_id", "title")


def find_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product types blocked from publishing by multiple tagged listings in one store."""
    return catalog.find_duplicate_listings(Snapshot(spark, data_dir).listings)


def join_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the current prices of known products with SKU, barcode and list price."""
    enriched = documents.with_product_details(Snapshot(spark, data_dir).prices)
    return enriched.select(*prices.PRICE_KEY, "price", "sku", "barcode", "list_price")


def variant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a variant record for each publishable price."""
    variants = documents.build_variant_records(Snapshot(spark, data_dir).prices)
    return variants.select("product_short_name", "variant.*")


def collect_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each product's variant records into arrays of up to 250, sorted by account."""
    return documents.paginate_variants(
        documents.build_variant_records(Snapshot(spark, data_dir).prices)
    )


def sink_catalog_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue and return the planned create and delete requests for all stores."""
    snapshot = Snapshot(spark, data_dir)
    latest_prices = materialize(snapshot.prices)
    outbox = CatalogOutbox(spark, new_scratch_path(spark, "catalog"))
    outbox.enqueue(
        materialize(catalog.build_change_plan(latest_prices, snapshot.listings)),
        latest_prices,
        CATALOG_RUN_AT,
    )
    return outbox.states().drop("state")


def flatten_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful storefront product responses into one row per variant."""
    responses = catalog.get_product_responses(
        Snapshot(spark, data_dir).read("store_responses")
    )
    return catalog.explode_variants(responses).select(
        "response_id", "id", "product_id", "title", "sku", "price"
    )


def split_variant_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the account id and name from each distinct title in the variant history."""
    titles = Snapshot(spark, data_dir).variant_history.select("title").distinct()
    return titles.withColumns(parse_title_account("title"))


def stamp_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's audit columns (store and formatted timestamp) to publishable prices."""
    publishable = prices.filter_publishable(Snapshot(spark, data_dir).prices)
    return add_columns(
        publishable, update_ts=time_text(moment(CATALOG_RUN_AT)), env=STORE
    )


def fold_column_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's latest variants with column names upper-cased for the warehouse."""
    return recase_columns(Snapshot(spark, data_dir).variants, str.upper)


def sink_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the variant history to a table partitioned by store and return the result."""
    history = VariantHistory(spark, new_scratch_path(spark, "history"))
    return history.append(Snapshot(spark, data_dir).variant_history)
