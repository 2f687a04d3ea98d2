"""Input tables and shared derived tables for the built-in queries."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reconflow.jobs.run import CATALOG_RUN_TIME, FORM_RUN_TIME, Run
from reconflow.operators.reshape import add_columns
from reconflow.plans import (
    accounting,
    catalog,
    marketplace,
    prices,
    reconcile,
    replies,
    submissions,
)
from reconflow.session import materialize, new_scratch_path, run_concurrently
from reconflow.sources.tables import InputTables

# The store and daily run that the queries are evaluated for.
STORE = "prd"
RUN_DATE = date(2023, 6, 30)
RUN_AT = datetime.combine(RUN_DATE, FORM_RUN_TIME)
CATALOG_RUN_AT = datetime.combine(RUN_DATE, CATALOG_RUN_TIME)

_RECONCILIATION_COLUMNS = ("submission_id", "submitted_at", "email", "kit_code")


def create_scratch_run(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> Run:
    """Create a run context that has no prior state and writes to the shared scratch space."""
    return Run(spark, data_dir, new_scratch_path(spark, "run"), STORE, run_at)


class Snapshot(InputTables):
    """Input and derived tables for a data directory, as of one daily run."""

    @cached_property
    def clean(self) -> DataFrame:
        return submissions.clean(self.polls)

    @cached_property
    def order_index(self) -> reconcile.OrderIndex:
        return reconcile.index_orders(self.portal, RUN_AT)

    @cached_property
    def replies(self) -> DataFrame:
        return replies.get_parsed_order_responses(self.responses, STORE)

    @cached_property
    def outcomes(self) -> DataFrame:
        return replies.get_request_outcomes(self.responses, STORE)

    @cached_property
    def prices(self) -> DataFrame:
        return prices.get_latest_prices(self.price_history)

    @cached_property
    def variants(self) -> DataFrame:
        return catalog.latest_variants(self.variant_history, STORE)

    @cached_property
    def listings(self) -> DataFrame:
        return catalog.listings(self.read("store_responses"))

    @cached_property
    def buyers(self) -> DataFrame:
        return marketplace.buyers(
            marketplace.filter_valid_user_numbers(self.registrations)
        )

    def reconcilable(self, *extra_columns: str) -> DataFrame:
        """Materialize submission match keys and extra columns concurrently with the order index."""
        keys_df, _ = run_concurrently(
            lambda: materialize(
                self.clean.select(*_RECONCILIATION_COLUMNS, *extra_columns)
            ),
            lambda: self.order_index,
        )
        return keys_df

    def due_submissions(self, *extra_columns: str) -> DataFrame:
        """Return pending submissions with their matched variant, if any, and ``extra_columns``."""
        clean_df = self.reconcilable(
            "account_name", "product_short_name", *extra_columns
        )
        return accounting.due_submissions(
            clean_df, self.order_index, self.variants, RUN_AT
        )

    def due_buyers(self) -> DataFrame:
        """Return registered buyers with the marketplace channel's variant, if any."""
        return add_columns(
            self.buyers, **marketplace.match_channel_variant(self.variants).columns()
        )
