"""Individual steps of the form job, for debugging why a submission was or was not ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from reconflow.functions import text
from reconflow.functions.similarity import edit_score
from reconflow.functions.times import days_apart, is_within_calendar_days
from reconflow.operators import fuzzy, reshape
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.timeline import nearest_join
from reconflow.plans import kits, matching, portal, reconcile, submissions
from reconflow.queries.snapshot import RUN_AT, Snapshot
from reconflow.session import materialize
from reconflow.settings import DEFAULTS

_MATCH_COLUMNS = ("email", "order_id", "order_number", "ordered_at")


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions whose latest status is eligible for ordering."""
    latest = submissions.deduplicate_polls(Snapshot(spark, data_dir).polls)
    live = latest.filter(reshape.is_allowed("status", DEFAULTS.live_statuses))
    return live.select("id", "form_id", "status", "fetched_at")


def pivot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each submission's raw answers into one column per question used by the job."""
    pivoted = submissions.deduplicate_polls(
        submissions.pivot_answers(Snapshot(spark, data_dir).polls)
    )
    return pivoted.select(col("id").alias("submission_id"), *submissions.QUESTIONS)


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw answers to the job's column names, coalescing the two kit questions."""
    renamed = submissions.conform_answers(Snapshot(spark, data_dir).polls)
    latest = submissions.deduplicate_polls(renamed, "submission_id")
    return latest.select("submission_id", *submissions.ANSWER_COLUMNS)


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both kit answers and their first non-null value."""
    questions = submissions.ANSWER_COLUMNS["kit_code"]
    passthrough = {name: name for name in ("submission_id", *questions)}
    return reshape.conform(
        pivot_answers(spark, data_dir), {**passthrough, "kit_code": questions}
    )


def extract_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first and last name from each name answer."""
    answers = conform_columns(spark, data_dir).withColumn(
        "parts", submissions.parse_person_name("name")
    )
    return answers.select("submission_id", "name", "parts.*")


def extract_date_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date of birth and last menstrual period from their answers as strings."""
    dates = (submissions.parse_date_answer(name).alias(name) for name in ("dob", "lmp"))
    return conform_columns(spark, data_dir).select("submission_id", *dates)


def classify_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each submission's product from its form id and tier answer."""
    answers = submissions.conform_answers(Snapshot(spark, data_dir).polls)
    product = submissions.ordered_product("form_id", "tier").alias("product_short_name")
    latest = submissions.deduplicate_polls(answers, "submission_id")
    return latest.select("submission_id", "form_id", "tier", product)


def union_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union submissions from all order forms; only tiered forms populate the tier column."""
    answers = submissions.conform_answers(Snapshot(spark, data_dir).polls)
    latest = submissions.deduplicate_polls(answers, "submission_id")
    latest = materialize(
        latest.select("submission_id", "form_id", "email", "kit_code", "tier")
    )
    per_form = [
        (form, latest.filter(col("form_id") == form.form_id)) for form in DEFAULTS.forms
    ]
    return reshape.union_all(
        *(df if form.upgrade else df.drop("tier") for form, df in per_form)
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised name, account and kit code match keys of live submissions."""
    return _load_normalized_submissions(spark, data_dir).select(
        "submission_id", *submissions.FREE_TEXT_KEYS
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal user's raw and normalised email."""
    users = Snapshot(spark, data_dir).read("portal_users")
    return users.select(
        "id", "email", text.normalize_email("email").alias("match_email")
    )


def drop_test_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live submissions, excluding those with a test name."""
    non_test = _load_normalized_submissions(spark, data_dir).filter(
        ~submissions.is_test()
    )
    return non_test.select(*submissions.CLEAN_COLUMNS)


def drop_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal users, excluding test users."""
    return portal.exclude_test_users(Snapshot(spark, data_dir).read("portal_users"))


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions and portal orders within their respective lookback windows."""
    snapshot = Snapshot(spark, data_dir)
    is_recent_order = is_within_calendar_days(
        "ordered_at", RUN_AT, DEFAULTS.order_lookback_days
    )
    recent_submissions = snapshot.clean.filter(reconcile.is_recent(RUN_AT))
    recent_orders = snapshot.read("portal_orders").filter(is_recent_order)
    return (
        recent_submissions.select(lit("submission"), "submission_id", "submitted_at")
        .union(
            recent_orders.select(lit("order"), col("id").cast("string"), "ordered_at")
        )
        .toDF("kind", "id", "happened_at")
    )


def join_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the six portal tables for all non-test orders, including old and undated ones."""
    tables = Snapshot(spark, data_dir).portal
    return portal.with_details(portal.get_non_test_orders(tables), tables)


def match_by_kit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submission email to recent orders by kit code."""
    snapshot = Snapshot(spark, data_dir)
    return (
        reconcile.match_orders_by_kit(snapshot.clean, snapshot.order_index)
        .select(*_MATCH_COLUMNS)
        .distinct()
    )


def match_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submission email to recent storefront orders with the same email."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.match_orders_by_email(snapshot.clean, snapshot.order_index).select(
        *_MATCH_COLUMNS
    )


def merge_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each email's orders matched by kit only, by email only, and by both."""
    snapshot = Snapshot(spark, data_dir)
    by_kit = col("by_kit")
    by_email = col("by_email")
    grouped_matches = reconcile.match_orders(
        snapshot.clean, snapshot.order_index
    ).groupBy("email")
    return grouped_matches.agg(
        count_if(~by_email).alias("by_kit_only"),
        count_if(~by_kit).alias("by_email_only"),
        count_if(by_kit & by_email).alias("by_both"),
    )


def distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct emails whose new submissions would be treated as already ordered."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.get_matched_emails(snapshot.clean, snapshot.order_index)


def anti_join_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match keys of recent submissions with no matching order."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.find_pending_submissions(
        snapshot.reconcilable(), snapshot.order_index, RUN_AT
    )


def join_nearest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join submissions by email to the nearest-dated recent order, regardless of match evidence."""
    snapshot = Snapshot(spark, data_dir)
    submission_keys = materialize(
        snapshot.clean.select("submission_id", "email", "submitted_at")
    )
    orders = portal.get_recent_orders(snapshot.portal, RUN_AT).select(
        "email", "ordered_at", "order_id"
    )
    return nearest_join(
        submission_keys, orders, ["email"], "submitted_at", "ordered_at"
    )


def attach_match(
    spark: SparkSession, data_dir: str, tolerance_days: int = 7
) -> DataFrame:
    """Return each submission with its nearest order's number, if within ``tolerance_days``."""
    snapshot = Snapshot(spark, data_dir)
    matched = reconcile.match_nearest_orders(
        snapshot.reconcilable(), snapshot.order_index, tolerance_days
    )
    return matched.select("submission_id", "order_number")


def date_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar days between each submission and every order created for it."""
    snapshot = Snapshot(spark, data_dir)
    requests = snapshot.clean.select(
        "submission_id", "submitted_at", submissions.request_key()
    )
    return requests.join(snapshot.replies.filter("created"), "request_key").select(
        "submission_id",
        "response_id",
        "order_name",
        days_apart("submitted_at", "received_at").alias("days_apart"),
    )


def rank_closest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the orders created for each submission by date distance and keep the closest."""
    return top_n_per_group(
        date_distance(spark, data_dir), ["submission_id"], ["days_apart", "response_id"]
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each submission's composite key for the catalog lookup."""
    return Snapshot(spark, data_dir).clean.select(
        "submission_id", matching.match_key().alias("typed_key")
    )


def fuzzy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join submissions to all variants with the best-matching key, before selecting the latest."""
    variants = Snapshot(spark, data_dir).variants
    candidates = variants.select(
        matching.match_key().alias("matched_key"), "variant_id", "sku"
    )
    submission_keys = materialize(composite_key(spark, data_dir))
    return fuzzy.fuzzy_join(submission_keys, candidates, "typed_key", "matched_key")


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score edit similarity between submitted and booked names, with and without token sorting."""
    snapshot = Snapshot(spark, data_dir)
    normalizers = {"score": text.fold, "sorted_score": text.fold_sorted}
    return matching.count_booked_name_pairs(
        snapshot.clean, snapshot.outcomes
    ).withColumns(
        {
            name: edit_score(normalize("typed_name"), normalize("booked_name"))
            for name, normalize in normalizers.items()
        }
    )


def standardize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each patient's name to the sentence case used on orders."""
    names = (
        text.sentence_case(name).alias(name) for name in ("first_name", "last_name")
    )
    return Snapshot(spark, data_dir).clean.select("submission_id", *names)


def enrich_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each submission to all inventory rows for its kit code."""
    snapshot = Snapshot(spark, data_dir)
    return kits.with_inventory(
        snapshot.clean.select("kit_code", "submission_id"), snapshot.inventory
    )


def _load_normalized_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.normalize(submissions.flatten(Snapshot(spark, data_dir).polls))
