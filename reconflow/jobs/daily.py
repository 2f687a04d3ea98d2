"""Daily pipeline that runs the catalog sync followed by the order sync."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from reconflow.functions.times import moment
from reconflow.jobs.catalog_sync import sync_catalog
from reconflow.jobs.form_orders import sync_form_orders
from reconflow.jobs.run import CATALOG_RUN_TIME, FORM_RUN_TIME, Run
from reconflow.plans import catalog
from reconflow.sinks.outbox import Sender


def run_daily_jobs(run: Run, catalog_sender: Sender, order_sender: Sender) -> DataFrame:
    """Refresh the catalog, then create orders for pending submissions using the new variants.

    Each job uses its scheduled time on the run date as its run timestamp. Both are idempotent, so
    an interrupted run can safely be retried. Returns the match for each requested submission and
    whether its variant was ``republished`` that day.
    """
    catalog_run_at = datetime.combine(run.at, CATALOG_RUN_TIME)
    sync_catalog(replace(run, at=catalog_run_at), catalog_sender)
    orders_run_at = datetime.combine(run.at, FORM_RUN_TIME)
    pending = sync_form_orders(replace(run, at=orders_run_at), order_sender).due

    published_today = (
        catalog.parse_variant_timestamps(run.published.read())
        .filter(
            (col("env") == run.store) & (col("update_ts") == moment(catalog_run_at))
        )
        .select(col("id").alias("variant_id"), "update_ts")
    )
    return (
        pending.dropna(subset="variant_id")
        .join(published_today, "variant_id", "left")
        .withColumn("republished", isnotnull("update_ts"))
        .select(
            "submission_id",
            "matched_key",
            "score",
            "account_id",
            "price",
            "republished",
        )
    )
