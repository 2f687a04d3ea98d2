"""Predict which submissions the storefront is likely to reject on the first attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, log10, min_by, struct, zeroifnull

from reconflow.functions.columns import is_true
from reconflow.functions.times import read_time
from reconflow.learning import logistic
from reconflow.plans.replies import RESPONSE_SORT_COLUMNS
from reconflow.plans.submissions import join_by_request
from reconflow.sinks.stored import read_table, replace_table

_VALID_EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s.]+(\.[^@\s.]+)++\z"


def with_labels(submissions: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the first response created no order, 0 if it did, null if no response."""
    first_attempt_failed = ~min_by("created", struct(*RESPONSE_SORT_COLUMNS))
    labels = responses.groupBy("request_key").agg(
        first_attempt_failed.cast("int").alias("label")
    )
    return join_by_request(submissions, labels, "left")


def train(labelled: DataFrame, model_dir: str) -> None:
    """Train on submissions with a non-null ``label`` and save the model. Reads the input twice."""
    labelled = labelled.dropna(subset="label")
    # The storefront throttles high-volume senders, so a clinic's volume is a feature.
    log_volume = F.round(log10(count("*")) * 2) / 2
    volumes = labelled.groupBy("account_name").agg(log_volume.alias("volume")).dropna()
    examples, features = _with_features(
        labelled, replace_table(volumes, f"{model_dir}/volumes")
    )
    replace_table(logistic.fit(examples, features, "label"), f"{model_dir}/weights")


def predict(submissions: DataFrame, model_dir: str) -> DataFrame:
    """Add each submission's ``failure_probability``."""
    spark = submissions.sparkSession
    examples, _ = _with_features(submissions, read_table(spark, f"{model_dir}/volumes"))
    failure_probability = logistic.probability(
        read_table(spark, f"{model_dir}/weights")
    )
    return examples.select(
        *submissions.columns, failure_probability.alias("failure_probability")
    )


def _with_features(
    submissions: DataFrame, volumes: DataFrame
) -> tuple[DataFrame, list[str]]:
    log_volume = zeroifnull("volume")
    features = {
        "malformed_email": ~is_true(col("email").rlike(_VALID_EMAIL_PATTERN)),
        "incomplete_name": isnull("first_name") | isnull("last_name"),
        "no_account": isnull("account_name"),
        "no_kit": isnull("kit_code"),
        "no_birth_date": read_time("dob").isNull(),
        "clinic_volume": log_volume,
        "clinic_volume_squared": log_volume * log_volume,
    }
    return submissions.join(volumes, "account_name", "left").withColumns(
        features
    ), list(features)
