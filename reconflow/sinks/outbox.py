"""Outbox pattern: persist requests before sending them, and responses before reading them.

Spark may evaluate a plan more than once, and resending a request creates a duplicate order. A
sender's plan is therefore executed by exactly one write, and all consumers read that output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, zeroifnull

from reconflow import files
from reconflow.functions.columns import is_true
from reconflow.sinks.stored import AppendOnlyTable

REQUEST_SCHEMA = "request_key string, env string, operation string, document string"
RESPONSE_SCHEMA = "request_key string, attempt int, status_code int, body string"
RESPONSE_COLUMNS = ("request_key", "attempt", "status_code", "body")

# Takes requests with an ``attempt`` number and returns at least one RESPONSE_SCHEMA row for each.
Sender = Callable[[DataFrame], DataFrame]


@runtime_checkable
class RecoverableSender(Protocol):
    """A sender that can recover the responses from an interrupted delivery."""

    def receipts(self, spark: SparkSession, delivery_id: str) -> DataFrame | None: ...


class Outbox:
    """A persistent request queue with a log of every delivery attempt.

    ``is_accepted`` is a predicate on ``status_code`` and ``body`` that marks a request as complete.
    ``extra_schema`` is a DDL string of additional columns stored with each request.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        is_accepted: Column,
        extra_schema: str = "",
    ) -> None:
        schema = f"{REQUEST_SCHEMA}, {extra_schema}" if extra_schema else REQUEST_SCHEMA
        self._requests = AppendOnlyTable(spark, f"{path}/requests", schema)
        self._attempts = AppendOnlyTable(
            spark, f"{path}/attempts", f"{RESPONSE_SCHEMA}, accepted boolean"
        )
        self._accepted = is_true(is_accepted)

    def requests(self) -> DataFrame:
        """Return the queued requests, each with the number of the ``commit`` that enqueued it."""
        return self._requests.read(with_commit=True)

    def attempts(self) -> DataFrame:
        return self._attempts.read()

    def enqueue(self, requests: DataFrame) -> None:
        """Append requests that are not already queued, deduplicated by ``request_key``."""
        new_requests = requests.join(
            self.requests().select("request_key"), "request_key", "left_anti"
        )
        self._requests.append(new_requests.dropDuplicates(["request_key"]))

    def last_delivery(self) -> int:
        """Return the number of the last committed delivery, or -1 if there is none."""
        return max(self._attempts.commits(), default=-1)

    def recover(self, sender: Sender) -> None:
        """Persist an interrupted delivery's responses, even for requests no longer needed."""
        if isinstance(sender, RecoverableSender):
            recovered_df = sender.receipts(self._attempts.spark, self._next_delivery())
            if recovered_df is not None:
                self._attempts.append(
                    recovered_df.withColumn("accepted", self._accepted)
                )

    def deliver(
        self,
        sender: Sender,
        requests: DataFrame | None = None,
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Make one attempt per request without an accepted response, and persist the responses.

        All queued requests are considered by default. A job can pass the current version of the
        queued ``requests`` it still needs, so that retries pick up any later corrections.
        ``expand`` transforms the pending requests into the sender's input rows.
        """
        self.recover(sender)
        requests = self.requests() if requests is None else requests
        attempt_summary = (
            self.attempts()
            .groupBy("request_key")
            .agg(
                F.max("attempt").alias("attempt"), bool_or("accepted").alias("accepted")
            )
        )
        pending_df = (
            requests.join(attempt_summary, "request_key", "left")
            .filter(~is_true(col("accepted")))
            .select(
                *self._requests.columns, (zeroifnull("attempt") + 1).alias("attempt")
            )
            .withColumn("delivery", lit(self._next_delivery()))
        )
        self._attempts.append(
            sender(expand(pending_df)).withColumn("accepted", self._accepted)
        )

    def outcomes(self, with_delivery: bool = False) -> DataFrame:
        """Return each sent request's attempt count, latest response and optional ``delivery``."""
        delivery_columns = [col("commit").alias("delivery")] if with_delivery else []
        latest_response = max_by(
            struct("accepted", "status_code", "body", *delivery_columns), "attempt"
        )
        grouped_attempts = self._attempts.read(with_commit=True).groupBy("request_key")
        attempt_summary = grouped_attempts.agg(
            F.max("attempt").alias("attempts"), latest_response.alias("last")
        )
        return attempt_summary.select("request_key", "attempts", "last.*")

    def _next_delivery(self) -> str:
        """Return the next delivery's ID, which is stable until its responses are committed."""
        path = files.qualify_path(self._attempts.spark, self._attempts.path)
        return hashlib.sha256(f"{path}:{self.last_delivery()}".encode()).hexdigest()[
            :32
        ]
