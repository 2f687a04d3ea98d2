"""Queries on prices and the storefront catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reconflow.functions.json_text import serialize
from reconflow.jobs import catalog_sync, intake
from reconflow.plans import catalog, documents, matching, prices, reconcile
from reconflow.queries.snapshot import (
    CATALOG_RUN_AT,
    RUN_AT,
    STORE,
    Snapshot,
    create_scratch_run,
)
from reconflow.session import materialize, new_scratch_path
from reconflow.sinks import dry_run


def catalog_price_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job and return the variants published because of newer prices."""
    run = create_scratch_run(spark, data_dir, CATALOG_RUN_AT)
    return catalog_sync.sync_catalog(
        run, dry_run.create_mock_catalog_sender(run.variant_history())
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price for each account and product."""
    return Snapshot(spark, data_dir).prices


def latest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's latest variant per title and SKU, with the account from its title."""
    return Snapshot(spark, data_dir).variants


def validate_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price rows that must not be published, with the validation rule each fails."""
    history = Snapshot(spark, data_dir).price_history
    return intake.validate_prices(history, new_scratch_path(spark, "prices"))


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price validity periods for each account and product."""
    return prices.build_validity_periods(Snapshot(spark, data_dir).price_history)


def detect_stale_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which stores and products have a price that is newer than their last publish."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.check_staleness(
        prices.get_keyed_prices(snapshot.price_history), snapshot.variant_history
    )


def store_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's listed products, flagging those tagged for business accounts."""
    return Snapshot(spark, data_dir).listings


def plan_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the publish action per store and product: create, replace, skip or flag duplicates."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.build_change_plan(snapshot.prices, snapshot.listings)


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's storefront payload, with one variant per priced account."""
    return documents.build_product_documents(Snapshot(spark, data_dir).prices)


def product_variant_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each product's variants into the JSON pages of 250 used by the catalog job."""
    pages = documents.paginate_variants(
        documents.build_variant_records(Snapshot(spark, data_dir).prices)
    )
    return pages.withColumn("variants", serialize("variants"))


def merge_variant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variants in storefront responses, appending any missing ones to the history."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "history")
    return intake.restore_variants(
        snapshot.read("store_responses"), snapshot.variant_history, output_dir
    )


def catalog_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between the published catalog and the price list."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.detect_price_drift(snapshot.prices, snapshot.variant_history, STORE)


def catalog_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and price changes in each catalog release."""
    return catalog.diff_releases(Snapshot(spark, data_dir).variant_history)


def orphaned_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants that are still match candidates although their product is no longer listed."""
    snapshot = Snapshot(spark, data_dir)
    variants = materialize(snapshot.variants)
    recent_submissions = snapshot.clean.filter(reconcile.is_recent(RUN_AT)).select(
        "account_name", "product_short_name"
    )
    matches = matching.match_variants(materialize(recent_submissions), variants)
    return catalog.find_orphaned_variants(
        variants, snapshot.listings.filter(col("env") == STORE), matches
    )
