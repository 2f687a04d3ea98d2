"""Queries on form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from reconflow.jobs import intake
from reconflow.plans import estimates, submissions
from reconflow.queries.snapshot import Snapshot
from reconflow.session import new_scratch_path
from reconflow.settings import DEFAULTS
from reconflow.sinks.stored import replace_table


def flatten_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten live submissions from both order forms into a wide table with the ordered product."""
    return submissions.flatten(Snapshot(spark, data_dir).polls)


def clean_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions with normalised match keys, excluding test and invalid records."""
    return intake.clean_polls(
        Snapshot(spark, data_dir).polls, new_scratch_path(spark, "clean")
    )


def page_submissions(
    spark: SparkSession, data_dir: str, offset: int = 40, limit: int = 100
) -> DataFrame:
    """Return one page of the first order form's active submissions, newest first."""
    polls = Snapshot(spark, data_dir).read("form_submissions")
    is_active = (col("form_id") == DEFAULTS.form_ids[0]) & (col("status") == "ACTIVE")
    predicate = is_active & isnotnull("submitted_at")
    page_rows = submissions.get_page(
        polls, predicate, [desc("submitted_at")], offset, limit
    )
    return page_rows.select(
        "position", col("id").alias("submission_id"), "submitted_at", "answers"
    )


def form_question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile question usage per form to detect renumbered, cloned or unanswered questions."""
    return submissions.profile_questions(Snapshot(spark, data_dir).polls)


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resubmissions within 30 minutes, each of which would create a separate order."""
    return submissions.find_duplicates(Snapshot(spark, data_dir).clean)


def approx_patients_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per clinic and month by rolling up stored sketches."""
    sketches = estimates.build_patient_sketches(Snapshot(spark, data_dir).clean)
    return estimates.estimate_patient_counts(
        replace_table(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_order_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from submission to storefront order, by product and month."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.estimate_order_lag_quantiles(snapshot.clean, snapshot.outcomes)


def approx_shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by many submissions, where one order marks every patient as ordered."""
    return estimates.find_shared_emails(Snapshot(spark, data_dir).clean)
