"""Current prices, validity periods and data quality checks for the price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    when,
)

from reconflow.functions.columns import is_true
from reconflow.functions.text import KEY_SEPARATOR, is_blank
from reconflow.functions.times import read_time
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import is_allowed
from reconflow.operators.skew import skew_join
from reconflow.operators.timeline import with_sequence_columns
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings

PRICE_KEY = ("account_id", "product_short_name")
PRICE_COLUMNS = (*PRICE_KEY, "account_name", "price", "update_ts")


def is_known_product(settings: Settings = DEFAULTS) -> Column:
    return is_allowed("product_short_name", settings.product_names)


def has_price_key() -> Column:
    return isnotnull("account_id") & isnotnull("product_short_name")


def get_keyed_prices(history: DataFrame) -> DataFrame:
    """Return rows with a non-null account and product, parsing ``update_ts`` as a timestamp."""
    keyed = history.filter(has_price_key())
    return keyed.withColumn("update_ts", read_time("update_ts")).select(*PRICE_COLUMNS)


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the latest :func:`get_keyed_prices` row per ``PRICE_KEY``; ties go to the higher price."""
    order_by = [desc("update_ts"), desc("price"), asc_nulls_last("account_name")]
    return top_n_per_group(prices, PRICE_KEY, order_by)


def get_latest_prices(history: DataFrame) -> DataFrame:
    return deduplicate_prices(get_keyed_prices(history))


def unpublishable_reason(settings: Settings = DEFAULTS) -> Column:
    """Return the reason a price cannot be published as a variant, or null if it can."""
    return (
        when(~has_price_key(), "no_key")
        .when(~is_known_product(settings), "unknown_product")
        .when(isnull("account_name"), "no_name")
        .when(isnull("price"), "no_amount")
    )


def filter_publishable(
    latest_prices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    return latest_prices.filter(unpublishable_reason(settings).isNull())


def get_rejected_prices(
    history: DataFrame, latest_prices: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return history rows with a null key and unpublishable current prices, with a ``reason``."""
    unkeyed = history.filter(~has_price_key()).withColumn(
        "update_ts", read_time("update_ts")
    )
    flagged = latest_prices.unionByName(unkeyed).withColumn(
        "reason", unpublishable_reason(settings)
    )
    return flagged.dropna(subset="reason")


def get_price_points(history: DataFrame) -> DataFrame:
    """Return the highest price per account, product and ``valid_from`` timestamp."""
    updates = get_keyed_prices(history).dropna(subset=["price", "update_ts"])
    grouped = updates.groupBy(*PRICE_KEY, col("update_ts").alias("valid_from"))
    return grouped.agg(F.max("price").alias("price"))


def build_validity_periods(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods; an unchanged price does not start a new period."""
    points = with_sequence_columns(
        get_price_points(history),
        PRICE_KEY,
        ["valid_from"],
        previous={"price_before": "price"},
    )
    changes = points.filter(~col("price").eqNullSafe(col("price_before"))).drop(
        "price_before"
    )
    periods = with_sequence_columns(
        materialize(changes),
        PRICE_KEY,
        ["valid_from"],
        position="period_number",
        following={"valid_to": "valid_from"},
    )
    period_number = col("period_number").cast("int")
    return periods.select(*PRICE_KEY, "valid_from", "valid_to", "price", period_number)


def check(history: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``violations`` array listing the validation rules that each history row fails."""
    update_key = [*PRICE_KEY, "set_at"]
    parsed = history.withColumn("set_at", read_time("update_ts"))
    conflicts = (
        parsed.groupBy(*update_key)
        .agg((F.min("price") != F.max("price")).alias("conflict"))
        .filter("conflict")
    )
    account = (col("account_id"), col("account_name"))
    rules = {
        "unknown_product": ~is_known_product(settings),
        "no_account": is_blank(account[0]) | is_blank(account[1]),
        "pipe_in_account": account[0].contains(KEY_SEPARATOR)
        | account[1].contains(KEY_SEPARATOR),
        "bad_price": ~is_true(col("price") > 0),
        "bad_time": isnull("set_at"),
        "conflicting_price": col("conflict") & isnotnull("price"),
    }
    violations = array_compact(
        array(*(when(cond, name) for name, cond in rules.items()))
    )
    return skew_join(parsed, conflicts, update_key, "left").select(
        *history.columns, violations.alias("violations")
    )


def count_violations(checked: DataFrame) -> DataFrame:
    """Count occurrences of each distinct price row and violated rule as ``copies``."""
    exploded = checked.withColumn("violation", explode("violations")).drop("violations")
    return exploded.groupBy(exploded.columns).agg(count("*").alias("copies"))
