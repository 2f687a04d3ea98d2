"""Outbox for catalog changes: create a listing, log its variants, then delete the old listing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, lit, max_by, when, xxhash64

from reconflow.functions.columns import is_true
from reconflow.functions.json_text import record, serialize
from reconflow.functions.times import moment
from reconflow.operators.reshape import is_allowed, add_columns, union_all
from reconflow.plans import catalog, documents, prices, replies
from reconflow.session import materialize, run_concurrently
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.outbox import Outbox, Sender
from reconflow.sinks.stored import AppendOnlyTable, replace_table

_DETAILS_SCHEMA = (
    "change_key string, product_short_name string, step int, target_product_id bigint, "
    "variant_count bigint, checksum string, run_at timestamp_ntz"
)
_PAGE_SCHEMA = (
    "checksum string, product_short_name string, page bigint, variants string"
)
# A delete also counts as successful on 204 (no content) or 404 (already deleted).
_DELETED_STATUS_CODES = (204, 404)

Logged = TypeVar("Logged")


class CatalogOutbox:
    """Persisted requests and responses for all catalog changes under one directory.

    A create request holds only the product header. Variants are stored separately in ``pages`` and
    shared across stores, so row size does not grow with the number of accounts. Only one row per
    store and product is collected to the driver.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        is_deleted = col("request_key").endswith(":delete") & is_allowed(
            "status_code", _DELETED_STATUS_CODES
        )
        is_accepted = replies.has_success_code() | is_deleted
        self._outbox = Outbox(spark, f"{base_dir}/outbox", is_accepted, _DETAILS_SCHEMA)
        self._pages = AppendOnlyTable(spark, f"{base_dir}/outbox/pages", _PAGE_SCHEMA)
        self._logged = AppendOnlyTable(
            spark, f"{base_dir}/outbox/logged", "change_key string, history string"
        )
        self._quarantine = f"{base_dir}/unconfirmed_creates"

    def recover(self, sender: Sender) -> None:
        """Recover the accepted requests of an interrupted run. Must be called before planning."""
        self._outbox.recover(sender)

    def last_creates(self, store: str) -> dict[str, bool]:
        """Map each product ever enqueued to whether its latest create request was accepted."""
        creates = self._requests("create").filter(col("env") == store)
        create_outcomes = creates.join(self._outbox.outcomes(), "request_key", "left")
        latest_accepted = max_by(is_true(col("accepted")), "commit")
        return dict(
            create_outcomes.groupBy("product_short_name").agg(latest_accepted).collect()
        )

    def enqueue(
        self,
        plan: DataFrame,
        latest_prices: DataFrame,
        run_at: datetime,
        settings: Settings = DEFAULTS,
    ) -> list[str]:
        """Enqueue the plan's changes and return the keys of those still pending.

        A key identifies the prices and the listing to replace. Creates enqueued for other prices or
        listings are superseded and not returned. A product already accepted with the same prices is
        skipped, even though its new listing now appears to need replacing.
        """
        product_config = lit(repr((settings.products, settings.product_options)))
        combined_hash = bit_xor(xxhash64(product_config, *prices.PRICE_COLUMNS))
        (checksum,) = latest_prices.select(F.hex(combined_hash)).first()
        checksum_matches = col("checksum") == lit(checksum)
        key_parts = (
            lit("product"),
            *catalog.STORE_PRODUCT_KEY,
            lit(checksum),
            "old_product_id",
        )
        changes = add_columns(
            plan.filter(is_allowed("action", ["create", "replace"])),
            checksum=checksum,
            run_at=moment(run_at),
            change_key=concat_ws(":", *key_parts),
        )
        completed = self._accepted_creates().filter(checksum_matches)
        pending = changes.join(
            completed, catalog.STORE_PRODUCT_KEY, "left_anti"
        ).collect()
        pending_keys = [change.change_key for change in pending]

        def write_missing_pages() -> None:
            first_pages = self._pages.read().filter(
                checksum_matches & (col("page") == 1)
            )
            missing_products = {change.product_short_name for change in pending}
            missing_products -= {
                row[0] for row in first_pages.select("product_short_name").collect()
            }
            if missing_products:
                product_prices = latest_prices.filter(
                    is_allowed("product_short_name", sorted(missing_products))
                )
                pages = documents.paginate_variants(
                    documents.build_variant_records(product_prices, settings)
                )
                self._pages.append(
                    add_columns(
                        pages, checksum=checksum, variants=serialize("variants")
                    )
                )

        if pending_keys:
            requests = _build_requests(
                changes.filter(is_allowed("change_key", pending_keys)), settings
            )
            run_concurrently(
                write_missing_pages, lambda: self._outbox.enqueue(requests)
            )
        return pending_keys

    def send_creates(self, sender: Sender, change_keys: Sequence[str]) -> None:
        """Send the given create requests. The sender gets one row per page to combine or stream."""
        if change_keys:
            creates = self._requests("create").filter(
                is_allowed("change_key", change_keys)
            )
            self._outbox.deliver(sender, creates, expand=self._with_pages)

    def log_variants(
        self, history_name: str, write_func: Callable[[DataFrame], Logged]
    ) -> Logged:
        """Call ``write_func`` with the created variants not yet logged to ``history_name``.

        ``update_ts`` is the timestamp of the run that read their prices. If a create response is
        missing variants, none of its variants are logged and its responses are quarantined in
        ``unconfirmed_creates``. After a restart, ``write_func`` may get the same variants again.
        """
        logged = self._logged.read().filter(col("history") == history_name)
        responses = self._accepted_creates().join(logged, "change_key", "left_anti")
        variants = materialize(
            catalog.explode_variants_with_fields(
                catalog.parse_product_responses(responses)
            )
        )
        variant_counts = variants.groupBy("change_key", "variant_count").count()
        confirmed_keys = [
            row.change_key
            for row in variant_counts.filter("count >= variant_count").collect()
        ]
        is_confirmed = col("change_key").isin(confirmed_keys)
        write_result, _ = run_concurrently(
            lambda: write_func(
                variants.filter(is_confirmed).withColumnRenamed("run_at", "update_ts")
            ),
            lambda: replace_table(responses.filter(~is_confirmed), self._quarantine),
        )
        if confirmed_keys:
            confirmed = self._requests("create").filter(is_confirmed)
            self._logged.append(add_columns(confirmed, history=history_name))
        return write_result

    def send_deletes(self, sender: Sender) -> None:
        """Delete old listings whose replacement variants have been logged."""
        deletes = self._requests("delete").join(
            self._logged.read(), "change_key", "left_semi"
        )
        self._outbox.deliver(sender, deletes)

    def states(self) -> DataFrame:
        """Return each request with its ``state``: 'done', 'failed', or 'withheld' if never sent."""
        state = when(col("accepted"), "done").when(~col("accepted"), "failed")
        requests = self._outbox.requests().join(
            self._outbox.outcomes(), "request_key", "left"
        )
        return requests.select(
            *catalog.STORE_PRODUCT_KEY,
            "step",
            "operation",
            "target_product_id",
            "variant_count",
            state.otherwise("withheld").alias("state"),
        )

    def _requests(self, operation: str) -> DataFrame:
        return self._outbox.requests().filter(col("operation") == operation)

    def _accepted_creates(self) -> DataFrame:
        creates = self._requests("create").select(
            *("request_key", "change_key", *catalog.STORE_PRODUCT_KEY),
            *("variant_count", "checksum", "run_at"),
        )
        return self._outbox.attempts().filter("accepted").join(creates, "request_key")

    def _with_pages(self, creates: DataFrame) -> DataFrame:
        request_pages = creates.join(
            self._pages.read(), ["checksum", "product_short_name"]
        )
        return request_pages.withColumn("document", documents.product_chunk())


def _build_requests(changes: DataFrame, settings: Settings) -> DataFrame:
    creates = add_columns(
        documents.with_product_details(changes, settings),
        step=1,
        operation="create",
        variant_count=col("priced_accounts"),
        document=documents.product_header(settings),
    )
    old_id = col("old_product_id")
    deletes = add_columns(
        changes.filter(old_id.isNotNull()),
        step=2,
        operation="delete",
        target_product_id=old_id,
        document=serialize(record(product=record(id=old_id))),
    )
    request_key = concat_ws(":", "change_key", "operation")
    return union_all(creates, deletes).withColumn("request_key", request_key)
