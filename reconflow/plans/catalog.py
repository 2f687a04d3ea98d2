"""Storefront catalog transformations: parse published products and compare them with prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    try_variant_get,
    upper,
    when,
    zeroifnull,
)

from reconflow.functions import json_text
from reconflow.functions.columns import is_true
from reconflow.functions.text import money, strip, strip_to_null, parse_title_account
from reconflow.functions.times import read_time
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import (
    with_pushdown_barrier,
    create_literal_df,
    add_columns,
)
from reconflow.operators.skew import skew_join
from reconflow.operators.timeline import with_sequence_columns
from reconflow.operators.totals import ALL
from reconflow.plans import prices
from reconflow.plans.replies import RESPONSE_SORT_COLUMNS, has_success_code
from reconflow.settings import DEFAULTS, Settings

STORE_PRODUCT_KEY = ["env", "product_short_name"]
_LISTING_FIELDS = "id string, title string, product_type string, tags variant"
_VARIANT_FIELDS = "id string, product_id string, title string, sku string, price string"


def parse_variant_timestamps(history: DataFrame) -> DataFrame:
    """Parse the variant history's ``update_ts`` column as a timestamp."""
    return history.withColumn("update_ts", read_time("update_ts"))


def latest_variants(history: DataFrame, store: str) -> DataFrame:
    """Return a store's latest variant per title and SKU, with the account parsed from the title."""
    valid = history.filter(
        (col("env") == store) & isnotnull("title") & isnotnull("sku")
    )
    latest = top_n_per_group(
        parse_variant_timestamps(valid),
        ["title", "sku"],
        [desc("update_ts"), desc("id")],
    )
    return latest.select(
        "title",
        "sku",
        col("id").alias("variant_id"),
        "product_id",
        "product_short_name",
        "price",
        "update_ts",
    ).withColumns(parse_title_account("title"))


def get_publish_watermarks(history: DataFrame) -> DataFrame:
    """Return the latest publish timestamp for each store and product."""
    # Rows from one publish share a timestamp string, so deduplicating before parsing is cheaper.
    publishes = parse_variant_timestamps(
        history.select(*STORE_PRODUCT_KEY, "update_ts").distinct()
    )
    return publishes.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max("update_ts").alias("update_ts")
    )


def check_staleness(
    keyed_prices: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each store for prices newer than its last publish, per product and overall ('all')."""
    known_product = when(prices.is_known_product(settings), col("product_short_name"))
    scope = explode(F.array(lit(ALL), known_product))
    price_watermarks = (
        keyed_prices.withColumn("scope", scope)
        .groupBy("scope")
        .agg(F.max("update_ts").alias("price_mark"))
    )
    variant_watermarks = (
        parse_variant_timestamps(history)
        .withColumn("scope", scope)
        .groupBy("env", "scope")
        .agg(F.max("update_ts").alias("variant_mark"))
    )
    store_scopes = create_literal_df(
        history.sparkSession,
        (
            {"env": env, "scope": s}
            for env in settings.stores
            for s in (*settings.product_names, ALL)
        ),
    )
    is_stale = isnull("variant_mark") | is_true(col("price_mark") > col("variant_mark"))
    return (
        store_scopes.join(price_watermarks, "scope", "left")
        .join(variant_watermarks, ["env", "scope"], "left")
        .select("env", "scope", "price_mark", "variant_mark", is_stale.alias("stale"))
    )


def parse_listed_products(responses: DataFrame) -> DataFrame:
    """Explode product list responses into one row per product per page, in column ``it``."""
    pages = responses.filter(
        (col("kind") == "list_products") & (col("status_code") == 200)
    )
    products = json_text.parse_object("body", "products string").products
    return _explode_elements(
        pages, json_text.object_array(products, _LISTING_FIELDS), "product_id"
    )


def listings(
    responses: DataFrame,
    product_ids: list[int] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest listing per store and product, optionally filtered by ``product_ids``."""
    products = parse_listed_products(responses)
    if product_ids:
        products = products.filter(col("product_id").isin(product_ids))
    latest = top_n_per_group(
        products, ["env", "product_id"], [*map(desc, RESPONSE_SORT_COLUMNS), "place"]
    )
    with_tags = latest.select(
        "env",
        "product_id",
        "it.title",
        "it.product_type",
        _parse_tags(col("it.tags")).alias("tags"),
    )
    return with_tags.withColumn(
        "is_b2b", is_true(array_contains("tags", settings.listing_tag))
    )


def filter_managed_listings(
    listings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to listings managed by the catalog job: known products with the listing tag."""
    renamed = listings_df.withColumnRenamed("product_type", "product_short_name")
    return renamed.filter(col("is_b2b") & prices.is_known_product(settings))


def find_duplicate_listings(listings_df: DataFrame) -> DataFrame:
    """Find product types with more than one tagged listing in the same store."""
    tagged = listings_df.filter(col("is_b2b") & isnotnull("product_type"))
    counts = tagged.groupBy("env", "product_type").agg(count("*").alias("listings"))
    return counts.filter("listings > 1")


def build_change_plan(
    latest_prices: DataFrame, listings_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Choose the publish action per store and product: 'create', 'replace', 'skip' or 'error'."""
    account_counts = (
        prices.filter_publishable(latest_prices, settings)
        .groupBy("product_short_name")
        .agg(count("*").alias("priced_accounts"))
    )
    managed_listings = (
        filter_managed_listings(listings_df, settings)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(sort_array(collect_list("product_id")).alias("listing_ids"))
    )
    store_products = create_literal_df(
        listings_df.sparkSession,
        (
            {"env": e, "product_short_name": p}
            for e in settings.stores
            for p in settings.product_names
        ),
    )
    joined = (
        store_products.join(account_counts, "product_short_name", "left")
        .join(managed_listings, STORE_PRODUCT_KEY, "left")
        .select(
            *STORE_PRODUCT_KEY,
            zeroifnull("priced_accounts").alias("priced_accounts"),
            coalesce("listing_ids", F.array()).alias("listing_ids"),
        )
    )
    action = (
        when(col("priced_accounts") == 0, "skip")
        .when(size("listing_ids") == 0, "create")
        .when(size("listing_ids") == 1, "replace")
        .otherwise("error")
    )
    old_product_id = when(action == "replace", get("listing_ids", 0))
    return joined.withColumns({"action": action, "old_product_id": old_product_id})


def parse_product_responses(responses: DataFrame) -> DataFrame:
    """Parse ``product`` from each raw ``body``; ``readable`` flags whether the body parsed."""
    parsed = with_pushdown_barrier(
        responses, _reply=json_text.parse_object("body", "product string")
    )
    product = json_text.parse_object(
        "_reply.product", "product_type string, variants string"
    )
    return add_columns(parsed, readable=isnotnull("_reply"), product=product).drop(
        "_reply"
    )


def get_product_responses(responses: DataFrame) -> DataFrame:
    """Return successful product creation responses, parsed by :func:`parse_product_responses`."""
    successful = responses.filter(
        (col("kind") == "create_product") & has_success_code()
    )
    return parse_product_responses(successful)


def explode_variants(responses: DataFrame) -> DataFrame:
    """Explode product responses into one row per variant, with its array index in ``place``."""
    variants = json_text.object_array("product.variants", _VARIANT_FIELDS)
    return _parse_variants(responses, variants).drop("it")


def explode_variants_with_fields(responses: DataFrame) -> DataFrame:
    """Like :func:`explode_variants`, but keep all variant fields as a string map in ``members``."""
    variants = json_text.parse_strict("product.variants", "array<map<string,string>>")
    return _parse_variants(responses, variants).withColumnRenamed("it", "members")


def _parse_variants(responses: DataFrame, variants: Column) -> DataFrame:
    variant_columns = {
        "product_id": col("it.product_id").try_cast("bigint"),
        "title": col("it.title"),
        "sku": col("it.sku"),
        "price": money("it.price"),
    }
    products = responses.withColumn("product_short_name", col("product.product_type"))
    return (
        _explode_elements(products, variants, "id")
        .withColumns(variant_columns)
        .drop("product", "body")
    )


def get_confirmed_variants(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate response variants by ID; mark each 'kept' if in the history, else 'inserted'."""
    earliest = top_n_per_group(
        explode_variants(responses), ["id"], [*RESPONSE_SORT_COLUMNS, "place"]
    )
    existing = add_columns(history.select("id").distinct(), action="kept")
    return earliest.join(existing, "id", "left").select(
        "id",
        "product_id",
        "title",
        "sku",
        "price",
        *STORE_PRODUCT_KEY,
        col("received_at").alias("update_ts"),
        coalesce("action", lit("inserted")).alias("action"),
    )


def detect_price_drift(
    latest_prices: DataFrame,
    history: DataFrame,
    store: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find differences between current prices and a store's last publish of each product."""
    is_known = prices.is_known_product(settings)
    store_history = history.filter((col("env") == store) & is_known)
    # Small enough to broadcast: at most one row per configured product.
    watermarks = get_publish_watermarks(store_history)
    last_publish = parse_variant_timestamps(store_history).join(
        broadcast(watermarks), watermarks.columns
    )
    with_accounts = last_publish.dropna(subset="title").withColumns(
        parse_title_account("title")
    )
    published = top_n_per_group(with_accounts, prices.PRICE_KEY, [desc("id")]).select(
        *prices.PRICE_KEY,
        col("id").alias("variant_id"),
        col("price").alias("published_price"),
        col("account_name").alias("published_name"),
    )
    expected = add_columns(
        latest_prices.filter(is_known), priced=True, wanted_price=col("price")
    )
    drift = (
        when(isnull("variant_id"), "unpublished")
        .when(isnull("priced"), "unpriced")
        .when(~equal_null("wanted_price", "published_price"), "price")
        .when(~equal_null(upper(strip("account_name")), "published_name"), "name")
    )
    return (
        expected.join(published, list(prices.PRICE_KEY), "full")
        .withColumn("drift", drift)
        .dropna(subset="drift")
        .select(
            "product_short_name",
            "account_id",
            "drift",
            "wanted_price",
            "published_price",
            "variant_id",
        )
    )


def diff_releases(history: DataFrame) -> DataFrame:
    """Return the variants added, removed or repriced between consecutive publishes.

    Each variant is exploded into a row for its own publish and a row for the next, so that a single
    aggregation compares the two.
    """
    parsed = parse_variant_timestamps(history).dropna(subset="update_ts")
    publish_key = [*STORE_PRODUCT_KEY, "update_ts"]
    publishes = with_sequence_columns(
        parsed.select(*publish_key).distinct(),
        STORE_PRODUCT_KEY,
        ["update_ts"],
        following={"next": "update_ts"},
    )
    exploded = (
        parsed.dropna(subset="title")
        .join(publishes, publish_key)
        .withColumn(
            "published_at", explode(array_compact(F.array("update_ts", "next")))
        )
    )
    is_current = col("published_at") == col("update_ts")
    compared = exploded.groupBy(*STORE_PRODUCT_KEY, "published_at", "title").agg(
        bool_or(~is_current).alias("was_listed"),
        bool_or(is_current).alias("is_listed"),
        max_by("price", when(~is_current, col("id"))).alias("old_price"),
        max_by("price", when(is_current, col("id"))).alias("new_price"),
    )
    change = (
        when(~col("was_listed"), "added")
        .when(~col("is_listed"), "removed")
        .when(~equal_null("old_price", "new_price"), "repriced")
    )
    return (
        compared.withColumn("change", change)
        .dropna(subset="change")
        .select(
            *STORE_PRODUCT_KEY,
            "published_at",
            "title",
            "change",
            "old_price",
            "new_price",
        )
    )


def find_orphaned_variants(
    variants: DataFrame, listings_df: DataFrame, recent_matches: DataFrame
) -> DataFrame:
    """Find a store's latest ``variants`` whose product is no longer in ``listings_df``.

    Each row includes the number of ``recent_matches`` that reference the variant, and a listed
    replacement variant for the same account and product, if one exists.
    """
    listed_ids = listings_df.select("product_id")
    replacements = (
        variants.join(listed_ids, "product_id", "left_semi")
        .groupBy(*prices.PRICE_KEY)
        .agg(F.max("variant_id").alias("replacement_variant_id"))
    )
    match_counts = recent_matches.groupBy("variant_id").agg(count("*").alias("chosen"))
    return (
        variants.join(listed_ids, "product_id", "left_anti")
        .join(match_counts, "variant_id", "left")
        .transform(skew_join, replacements, list(prices.PRICE_KEY), "left")
        .select(
            "variant_id",
            "product_id",
            "title",
            "sku",
            "update_ts",
            zeroifnull("chosen").alias("recent_submissions"),
            "replacement_variant_id",
        )
    )


def _explode_elements(df: DataFrame, array: Column, id_column: str) -> DataFrame:
    """Explode an array into index ``place`` and element ``it``; drop rows with no integer ID."""
    exploded = df.select("*", posexplode(array).alias("place", "it"))
    return exploded.withColumn(id_column, col("it.id").try_cast("bigint")).dropna(
        subset=id_column
    )


def _parse_tags(value: Column) -> Column:
    """Parse sorted, distinct tags from either storefront format: array or comma-separated text."""
    raw_tags = coalesce(
        try_variant_get(value, "$", "array<string>"),
        split(try_variant_get(value, "$", "string"), ","),
        F.array(),
    )
    return sort_array(array_distinct(array_compact(transform(raw_tags, strip_to_null))))
