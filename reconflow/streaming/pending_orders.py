"""Incrementally maintain the queue of submissions awaiting an order as polls arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, equal_null, explode, isnull

from reconflow.functions.columns import is_true
from reconflow.plans import reconcile, submissions
from reconflow.session import materialize, run_concurrently
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.stored import KeyedTable, AppendOnlyTable
from reconflow.streaming.runner import process_available_batches

_ENTRY_SCHEMA = (
    "submission_id string, submitted_at timestamp_ntz, email string, account_name string, "
    "kit_code string, product_short_name string, fetched_at timestamp_ntz"
)
_SEEN_SCHEMA = f"{_ENTRY_SCHEMA}, exclusion string, former_email string"
_QUEUE_SCHEMA = f"request_key string, {_ENTRY_SCHEMA}"


class PendingQueue:
    """Pending submissions for a given portal snapshot and run time, persisted in ``state_dir``.

    Alongside the ``queue`` table, ``seen`` holds the latest version of every submission,
    ``by_email`` indexes the valid ones by email, and ``rejected`` logs the invalid ones. Each
    micro-batch looks up only the submission IDs and emails it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        orders: reconcile.OrderIndex,
        run_at: datetime,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._folder = state_dir
        self._orders = orders
        self._run_at = run_at
        self._settings = settings
        by_id = {"keys": ["submission_id"], "lookup_by": "submission_id"}
        by_email = {"keys": ["email", "submission_id"], "lookup_by": "email"}
        self._seen = KeyedTable(spark, f"{state_dir}/seen", _SEEN_SCHEMA, **by_id)
        self._usable = KeyedTable(
            spark, f"{state_dir}/by_email", _ENTRY_SCHEMA, **by_email
        )
        self._queue = KeyedTable(spark, f"{state_dir}/queue", _QUEUE_SCHEMA, **by_email)
        self._rejected = AppendOnlyTable(
            spark, f"{state_dir}/rejected", "submission_id string, reason string"
        )

    def read(self) -> DataFrame:
        return self._queue.read()

    def follow(self, polls: DataFrame) -> None:
        """Process a stream of polls, which may arrive out of order."""
        validated_df = submissions.validate_polls(polls, self._settings)
        input_cols = [name for name in self._seen.columns if name != "former_email"]
        process_available_batches(
            validated_df.select(input_cols), self._folder, self._on_batch
        )

    def refresh(self) -> None:
        """Recompute the entire queue. Call this whenever the portal data or run time changes."""
        self._reconsider(self._usable.read(), self._queue.read())

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._seen.lookup(batch_df, before=batch_id).select(
            "submission_id",
            col("fetched_at").alias("known_at"),
            col("email").alias("former_email"),
        )
        latest_df = submissions.deduplicate_polls(batch_df, "submission_id")
        is_newer = ~is_true(col("fetched_at") <= col("known_at"))
        self._seen.upsert(
            latest_df.join(existing_df, "submission_id", "left").filter(is_newer),
            commit=batch_id,
        )

        changes = self._seen.upserted(batch_id)
        is_key_valid = isnull("exclusion") & equal_null("email", "former_email")
        stale_keys = changes.filter(~is_key_valid).select(
            col("former_email").alias("email"), "submission_id"
        )
        run_concurrently(
            lambda: self._usable.upsert(
                submissions.filter_valid(changes), stale_keys.dropna(), batch_id
            ),
            lambda: self._rejected.append(submissions.get_rejected(changes), batch_id),
        )

        # Pending status depends only on submissions with the same email.
        emails = changes.select(explode(array("email", "former_email")).alias("email"))
        affected_df, queued_df = run_concurrently(
            lambda: materialize(self._usable.lookup(emails)),
            lambda: self._queue.lookup(emails),
        )
        self._reconsider(affected_df, queued_df)

    def _reconsider(self, valid_df: DataFrame, queued_df: DataFrame) -> None:
        """Replace the entries in ``queued_df`` with the pending submissions in ``valid_df``.

        Both DataFrames must be scoped to the same set of emails.
        """
        pending_df = reconcile.find_pending_submissions(
            valid_df, self._orders, self._run_at, self._settings
        )
        pending_df = materialize(pending_df.select("*", submissions.request_key()))
        self._queue.upsert(
            pending_df,
            withdraw=queued_df.join(pending_df, self._queue.keys, "left_anti"),
        )
