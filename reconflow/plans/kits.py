"""Parse the kit inventory sheet and validate submitted kit codes against it and the portal."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    nullif,
    when,
)

from reconflow.functions.columns import is_true
from reconflow.functions.text import is_blank, normalize_key, strip
from reconflow.functions.times import days_between, read_sheet_date
from reconflow.operators.edit_join import single_typo_join
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.plans import portal as portal_orders
from reconflow.plans.submissions import request_key
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import Portal


def filter_rows_with_kit_code(sheet: DataFrame) -> DataFrame:
    """Normalize ``kit_code`` and drop inventory rows without one."""
    return sheet.withColumn("kit_code", normalize_key("kit_code")).dropna(
        subset="kit_code"
    )


def parse_inventory(sheet: DataFrame) -> DataFrame:
    """Parse expiry dates for rows with a kit code. Other values are unchanged, or null if empty."""
    return filter_rows_with_kit_code(sheet).select(
        "sheet_row",
        "kit_code",
        nullif("device_id", lit("")).alias("sample_number"),
        nullif("return_shipping", lit("")).alias("return_tracking_number"),
        read_sheet_date(strip("exp_date")).alias("expires_on"),
    )


def deduplicate_inventory(inventory: DataFrame) -> DataFrame:
    """Keep the most recently entered row (highest ``sheet_row``) for each kit code."""
    return top_n_per_group(inventory, ["kit_code"], [desc("sheet_row")])


def with_inventory(df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Left join raw inventory values on ``kit_code``. Duplicate codes produce one row per match."""
    inventory = filter_rows_with_kit_code(sheet).select(
        "kit_code",
        col("device_id").alias("sample_number"),
        col("return_shipping").alias("return_tracking_number"),
        col("exp_date").alias("expiration_date"),
    )
    return df.join(inventory, "kit_code", "left")


def check_inventory(submissions: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return each submission with its kit's ``state`` as of the submission date."""
    inventory = deduplicate_inventory(parse_inventory(sheet))
    days_left = days_between("submitted_at", "expires_on")
    state = (
        when(isnull("kit_code"), "no_code")
        .when(isnull("sheet_row"), "unknown_kit")
        .when(isnull("expires_on"), "no_expiry")
        .when(days_left < 0, "expired")
        .otherwise("ok")
    )
    return skew_join(submissions, inventory, "kit_code", "left").select(
        "submission_id",
        "kit_code",
        "sample_number",
        "expires_on",
        days_left.alias("days_left"),
        state.alias("state"),
    )


def find_conflicts(
    submissions: DataFrame,
    portal: Portal,
    sheet: DataFrame,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find kit codes associated with multiple emails, recent orders or inventory rows."""
    orders = portal_orders.with_kits(
        portal_orders.get_recent_orders(portal, run_at, settings), portal
    )
    device_id = when(~is_blank("device_id"), col("device_id")).alias("device_id")
    references = union_all(
        submissions.select("kit_code", "email").dropna(),
        orders.select("kit_code", "order_id"),
        filter_rows_with_kit_code(sheet).select("kit_code", device_id, "sheet_row"),
    )
    distinct_references = references.groupBy(
        "kit_code", "email", "order_id", "device_id"
    ).agg(count("sheet_row").alias("sheet_rows"))
    counts = distinct_references.groupBy("kit_code").agg(
        count("email").alias("form_emails"),
        count("order_id").alias("portal_order_count"),
        F.sum("sheet_rows").alias("inventory_rows"),
        count("device_id").alias("inventory_devices"),
    )
    return counts.filter(
        greatest("form_emails", "portal_order_count", "inventory_rows") > 1
    )


def find_typo_candidates(submissions: DataFrame, sheet: DataFrame) -> DataFrame:
    """Find known codes one typo away from each submitted code missing from the inventory."""
    known_codes = materialize(
        filter_rows_with_kit_code(sheet)
        .select(col("kit_code").alias("target"))
        .distinct()
    )
    submitted = submissions.select(
        "submission_id", col("kit_code").alias("probe")
    ).dropna()
    unmatched = materialize(
        submitted.join(known_codes.toDF("probe"), "probe", "left_anti")
    )
    typo_matches = materialize(
        single_typo_join(unmatched.select("probe").distinct(), known_codes)
    )
    counts = typo_matches.groupBy("probe").agg(count("*").alias("candidates"))
    return skew_join(unmatched, typo_matches.join(counts, "probe"), "probe").select(
        "submission_id",
        col("target").alias("candidate_code"),
        col("probe").alias("typed_code"),
        "slip",
        "candidates",
    )


def build_portal_worklist(
    submissions: DataFrame, outcomes: DataFrame, portal: Portal, sheet: DataFrame
) -> DataFrame:
    """List synced portal orders missing their submitted kit, with the details staff must enter."""
    order_names = outcomes.select(
        "request_key", col("order_name").alias("store_order_name")
    )
    open_orders = portal_orders.get_all_orders(portal).filter(
        ~is_true(col("cancelled"))
    )
    synced = (
        submissions.dropna(subset="kit_code")
        .select("submission_id", "kit_code", "dob", "lmp", request_key())
        .join(order_names, "request_key")
        .join(
            portal_orders.get_store_order_names(portal).distinct(), "store_order_name"
        )
        .join(open_orders.select("order_id", "order_number"), "order_id")
    )
    order_kits = materialize(
        portal_orders.with_kits(open_orders.select("order_id"), portal).distinct()
    )
    orders_with_kits = add_columns(
        order_kits.select("order_id").distinct(), problem="other_kit"
    )
    tracking = deduplicate_inventory(filter_rows_with_kit_code(sheet)).select(
        "kit_code", "return_shipping"
    )
    return (
        synced.join(order_kits, ["order_id", "kit_code"], "left_anti")
        .transform(skew_join, orders_with_kits, "order_id", "left")
        .transform(skew_join, tracking, "kit_code", "left")
        .select(
            "submission_id",
            "order_id",
            "order_number",
            coalesce("problem", lit("no_kit")).alias("problem"),
            "kit_code",
            col("return_shipping").alias("return_tracking_number"),
            "dob",
            "lmp",
        )
    )
