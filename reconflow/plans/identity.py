"""Entity resolution for emails and clinic names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    left,
    lit,
    max_by,
    min_by,
    right,
    sequence,
    struct,
    xxhash64,
)

from reconflow.functions.columns import int_divide
from reconflow.functions.text import fold
from reconflow.operators.components import label_components
from reconflow.operators.edit_join import (
    EditTolerance,
    edit_distance_join,
    edit_distance_self_join,
)
from reconflow.operators.reshape import add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.plans import portal as portal_orders
from reconflow.plans.reconcile import OrderIndex
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import Portal

# Names are compared if they differ only within a substring of one to three times this length.
_GAP_STEP = 4


def find_email_typos(
    pending: DataFrame, orders: OrderIndex, max_edits: int = 2
) -> DataFrame:
    """Match possibly mistyped emails in pending submissions to the nearest customer email."""
    submitted = materialize(pending.select("submission_id", "email"))
    # Targets are indexed by all their substrings, so use the smaller side as the target.
    pairs = edit_distance_join(
        orders.by_email.select(col("email").alias("probe")).distinct(),
        submitted.select(col("email").alias("target")).distinct(),
        EditTolerance.of_distance(max_edits),
    ).filter("distance > 0")
    nearest = pairs.groupBy(col("target").alias("email")).agg(
        min_by("probe", struct("distance", "probe")).alias("portal_email"),
        F.min("distance").alias("distance"),
        count("*").alias("candidates"),
    )
    return skew_join(submitted, nearest, "email").select(
        "submission_id", *nearest.columns
    )


def cluster_emails(
    submissions: DataFrame,
    portal: Portal,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster emails connected by shared portal kits, labelling each cluster by its minimum email.

    Each email is linked to its kit's minimum email to avoid generating all pairwise edges.
    """
    orders = portal_orders.get_recent_orders(portal, run_at, settings).dropna(
        subset="email"
    )
    email_kits = materialize(
        union_all(submissions, orders, portal_orders.with_kits(orders, portal))
        .select("email", "kit_code")
        .distinct()
    )
    portal_kits = portal_orders.get_kit_codes(portal).select("kit_code").distinct()
    shared_kits = (
        email_kits.groupBy("kit_code")
        .agg(F.min("email").alias("first_email"), count("*").alias("emails"))
        .filter("emails > 1")
        .join(portal_kits, "kit_code", "left_semi")
    )
    edges = skew_join(email_kits, shared_kits, "kit_code").select(
        "email", "first_email"
    )
    members = label_components(
        email_kits.select("email").distinct(), "email", edges, "cluster_email"
    )
    cluster_sizes = members.groupBy("cluster_email").agg(
        count("*").alias("cluster_size")
    )
    return skew_join(members, cluster_sizes, "cluster_email").select(
        "email", "cluster_email", "cluster_size"
    )


def resolve_account_aliases(
    submissions: DataFrame, latest_prices: DataFrame, threshold: int = 90
) -> DataFrame:
    """Map each clinic name to the most frequent spelling in its cluster of fuzzy matches."""
    submitted_names = submissions.groupBy("account_name").agg(
        count("*").alias("submissions")
    )
    priced_names = add_columns(latest_prices.select("account_name"), submissions=0)
    names = materialize(
        union_all(submitted_names, priced_names)
        .groupBy(fold("account_name").alias("folded_name"))
        .agg(F.sum("submissions").alias("submissions"))
        .filter(col("folded_name") != "")
    )
    edges = _build_alias_edges(names, EditTolerance.of_score(threshold))
    members = label_components(names, "folded_name", edges, "family")
    most_frequent = min_by("folded_name", struct(-col("submissions"), "folded_name"))
    clusters = members.groupBy("family").agg(
        most_frequent.alias("preferred_name"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, "family").select(
        "folded_name", "preferred_name", "cluster_size", "submissions"
    )


def _build_alias_edges(names: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Build edges that yield the same connected components as all-pairs fuzzy matching.

    A high-volume clinic has thousands of spellings that match each other. Linking each to its
    canonical name already connects them, so only names in different groups need to be compared.
    """
    grouped = materialize(_with_canonical_names(names, tolerance))
    cross_group_edges = edit_distance_self_join(
        grouped, "folded_name", tolerance, group="usual_name"
    )
    return grouped.union(cross_group_edges.select("probe", "target"))


def _with_canonical_names(names: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Add ``usual_name``, the most frequent canonical fuzzy match for each ``folded_name``, if any.

    A name is canonical if it occurs more than once and no name differing in one short substring
    is more frequent. This takes one aggregation, regardless of how many names are frequent.
    """
    name = col("folded_name")
    length = F.length("folded_name")
    num_segments = greatest(
        int_divide(length, _GAP_STEP) - col("skipped"), lit(0)
    ).cast("int")
    prefix_segments = col("head")
    affixes = left(name, prefix_segments * _GAP_STEP), right(
        name, (num_segments - prefix_segments) * _GAP_STEP
    )
    repeated = names.filter("submissions > 1")
    blocking_keys = (
        repeated.withColumn("skipped", explode(lit([1, 2])))
        .withColumn("head", explode(sequence(lit(0), num_segments)))
        .select(
            xxhash64(name).alias("name"),
            "submissions",
            xxhash64("head", *affixes).alias("ends"),
        )
    )
    max_counts = blocking_keys.groupBy("ends").agg(F.max("submissions").alias("most"))
    non_canonical = (
        skew_join(blocking_keys, max_counts, "ends")
        .filter("submissions < most")
        .select("name")
    )
    canonical = repeated.join(non_canonical, xxhash64(name) == col("name"), "left_anti")
    matches = edit_distance_join(
        names.select(name.alias("probe")), canonical.toDF("target", "uses"), tolerance
    )
    best_matches = matches.groupBy(col("probe").alias("folded_name")).agg(
        max_by("target", struct("uses", "target")).alias("usual_name")
    )
    return names.select(name).join(best_matches, "folded_name", "left")
