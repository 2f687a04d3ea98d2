"""Streaming monitors for submission volume, order confirmations and failing requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, lit, when

from reconflow.functions.times import hour_start, read_time, time_bucket
from reconflow.operators.reshape import is_allowed, add_columns, union_all
from reconflow.plans import replies, submissions
from reconflow.session import materialize
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.stored import KeyedTable, AppendOnlyTable
from reconflow.streaming.runner import process_available_batches, first_arrivals

_VOLUME_SCHEMA = (
    "form_id string, window_start timestamp_ntz, rows_seen bigint, submissions bigint, "
    "late_submissions bigint"
)
_CONFIRMATION_SCHEMA = (
    "submission_id string, submitted_at timestamp_ntz, response_id bigint, order_name string, "
    "confirmed_at timestamp_ntz"
)
_ATTEMPT_SCHEMA = (
    "request_key string, received_at timestamp_ntz, response_id bigint, status_code int, "
    "created boolean"
)
_ALERT_SCHEMA = (
    "request_key string, failures bigint, alerted_at timestamp_ntz, last_failure_status int, "
    "resolved_at timestamp_ntz"
)


def monitor_volume(
    polls: DataFrame, state_dir: str, late_threshold: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Process a stream of polls and return the persisted counts per form and creation hour.

    A submission is late if and only if no poll fetched it on time. Subtracting the distinct on-time
    IDs from all distinct IDs therefore gives the late count without any retractions.
    """
    group_keys = ["form_id", "window_start"]
    table = KeyedTable(
        polls.sparkSession, f"{state_dir}/counts", _VOLUME_SCHEMA, group_keys
    )
    window_start = hour_start(read_time("created_at"))
    windowed_df = polls.withColumn("window_start", window_start).dropna(
        subset="window_start"
    )
    is_on_time = col("fetched_at") <= col("window_start") + lit(late_threshold)
    tags = when(is_on_time, lit(["seen", "in_time"])).otherwise(lit(["seen"]))
    deduped_df = first_arrivals(
        windowed_df.select(*group_keys, "id", explode(tags).alias("fact"))
    )
    row_count, submission_count, on_time_count = (
        count_if(col("fact") == tag) for tag in ("row", "seen", "in_time")
    )
    counts = (
        union_all(deduped_df, add_columns(windowed_df.select(group_keys), fact="row"))
        .groupBy(group_keys)
        .agg(
            row_count.alias("rows_seen"),
            submission_count.alias("submissions"),
            (submission_count - on_time_count).alias("late_submissions"),
        )
    )
    process_available_batches(
        counts,
        state_dir,
        lambda batch_df, batch_id: table.upsert(batch_df, commit=batch_id),
        "update",
    )
    return table.read()


def monitor_confirmations(
    polls: DataFrame,
    responses: DataFrame,
    state_dir: str,
    store: str,
    max_delay: timedelta = timedelta(hours=48),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join both streams and return each submission with any orders confirmed within ``max_delay``.

    A stream-stream outer join could emit unconfirmed submissions only by dropping late responses.
    Instead, every submission and every match is appended to a log, and a submission's unmatched
    row is filtered out on read once it has a match.
    """
    log = AppendOnlyTable(
        polls.sparkSession, f"{state_dir}/confirmations", _CONFIRMATION_SCHEMA
    )
    submissions_df = (
        polls.filter(is_allowed("form_id", settings.form_ids))
        .select(
            col("id").alias("submission_id"),
            read_time("created_at").alias("submitted_at"),
        )
        .dropna()
        .transform(first_arrivals)
    )
    # Add a time bucket to the join key to reduce skew from requests with many responses.
    bucket = time_bucket("submitted_at", max_delay)
    bucketed_df = submissions_df.select(
        "*", submissions.request_key(), explode(array(bucket, bucket + 1)).alias("slot")
    )
    confirmations = (
        replies.parse_orders(replies.filter_order_responses(responses, store))
        .filter("created")
        .select(
            "request_key",
            "response_id",
            "order_name",
            col("received_at").alias("confirmed_at"),
        )
        .transform(first_arrivals)
        .withColumn("slot", time_bucket("confirmed_at", max_delay))
    )
    is_on_time = col("confirmed_at").between(
        col("submitted_at"), col("submitted_at") + lit(max_delay)
    )
    joined_df = bucketed_df.join(confirmations, ["request_key", "slot"]).filter(
        is_on_time
    )
    process_available_batches(
        union_all(joined_df.select(log.columns), submissions_df), state_dir, log.append
    )

    log_df = log.read()
    matched_df = log_df.filter(isnotnull("response_id"))
    return matched_df.unionByName(
        log_df.join(
            matched_df.select(submissions_df.columns),
            submissions_df.columns,
            "left_anti",
        )
    )


def monitor_failures(
    responses: DataFrame, state_dir: str, store: str, failure_threshold: int = 3
) -> DataFrame:
    """Process a response stream and return the persisted alerts for repeatedly failing requests.

    A late-arriving success can fall anywhere among a request's failures, so fixed-size state is not
    enough. The full history is kept in the narrow ``attempts`` table. Each micro-batch looks up the
    attempts for its request keys and recomputes their alerts.
    """
    spark, key = responses.sparkSession, "request_key"
    attempts = KeyedTable(
        spark,
        f"{state_dir}/attempts",
        _ATTEMPT_SCHEMA,
        [key, "response_id"],
        lookup_by=key,
    )
    alerts = KeyedTable(
        spark, f"{state_dir}/alerts", _ALERT_SCHEMA, [key], lookup_by=key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempts.upsert(batch_df.dropDuplicates(attempts.keys), commit=batch_id)
        new_alerts = materialize(
            replies.build_failure_alerts(
                materialize(attempts.lookup(batch_df)), failure_threshold
            )
        )
        existing_alerts = alerts.lookup(batch_df, before=batch_id)
        alerts.upsert(
            new_alerts, existing_alerts.join(new_alerts, key, "left_anti"), batch_id
        )

    parsed_df = replies.parse_orders(replies.filter_order_responses(responses, store))
    process_available_batches(
        parsed_df.dropna(subset="request_key").select(attempts.columns),
        state_dir,
        process_batch,
    )
    return alerts.read()
