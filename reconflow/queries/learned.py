"""Machine learning queries that train on earlier months and predict the final month."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reconflow.functions.times import moment
from reconflow.learning import (
    account_matcher,
    demand,
    duplicate_patients,
    order_failure,
    patient_linkage,
)
from reconflow.plans import matching
from reconflow.queries.snapshot import Snapshot
from reconflow.session import materialize, new_scratch_path

TRAINING_CUTOFF = datetime(2023, 6, 1)
FIRST_FORECAST_WEEK = date(2023, 5, 29)


def learn_account_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely account for each new submission's free-text clinic name."""
    snapshot = Snapshot(spark, data_dir)
    model_dir = new_scratch_path(spark, "account-matcher")
    train_df, test_df = _train_test_split(
        snapshot.clean.select(
            "submission_id", "submitted_at", "account_name", "product_short_name"
        )
    )
    account_matcher.train(
        matching.with_booked_accounts(train_df, snapshot.outcomes),
        snapshot.variants,
        model_dir,
    )
    return account_matcher.predict(test_df, model_dir).drop(
        "submitted_at", "product_short_name"
    )


def learn_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely portal user for each new submission."""
    snapshot = Snapshot(spark, data_dir)
    model_dir = new_scratch_path(spark, "patient-linkage")
    train_df, test_df = _train_test_split(
        snapshot.clean.select(
            "submission_id", "submitted_at", "email", "first_name", "last_name"
        )
    )
    users = patient_linkage.build_user_index(snapshot.portal.users)
    patient_linkage.train(
        patient_linkage.with_user_ids(train_df, snapshot.outcomes, snapshot.portal),
        users,
        model_dir,
    )
    predictions = patient_linkage.predict(test_df, users, model_dir)
    return predictions.select(
        "submission_id", "email", "predicted_user_id", "confidence"
    )


def predict_order_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new submission's first-attempt failure probability and actual label."""
    snapshot = Snapshot(spark, data_dir)
    model_dir = new_scratch_path(spark, "order-failure")
    train_df, test_df = _train_test_split(
        order_failure.with_labels(snapshot.clean, snapshot.replies)
    )
    order_failure.train(train_df, model_dir)
    return order_failure.predict(test_df, model_dir).select(
        "submission_id", "label", "failure_probability"
    )


def forecast_kit_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly orders per account and product over four weeks."""
    return demand.forecast(Snapshot(spark, data_dir).outcomes, FIRST_FORECAST_WEEK)


def cluster_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised entity resolution on form patients, portal users and marketplace buyers."""
    snapshot = Snapshot(spark, data_dir)
    records = duplicate_patients.build_patient_records(
        snapshot.clean, snapshot.portal.users, snapshot.registrations
    )
    return duplicate_patients.cluster(records)


def _train_test_split(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into training and test sets at ``TRAINING_CUTOFF``."""
    submissions = materialize(submissions)
    is_train = col("submitted_at") < moment(TRAINING_CUTOFF)
    return submissions.filter(is_train), submissions.filter(~is_train)
