"""Run context shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reconflow.plans import catalog, reconcile
from reconflow.settings import DEFAULTS, Settings
from reconflow.sinks.history import VariantHistory
from reconflow.sinks.stored import AppendOnlyTable
from reconflow.sources.tables import InputTables

# The daily schedule.
CATALOG_RUN_TIME = time(16, 0)
FORM_RUN_TIME = time(16, 30)

_SETTLEMENT_SCHEMA = (
    "request_key string, doubted_at timestamp_ntz, evidence string, candidates bigint, "
    "portal_order_id bigint, store_order_name string"
)


@dataclass(frozen=True)
class Run:
    """A run's input and output directories, store and timestamp (``at``).

    ``sources`` maps table names to inputs loaded from outside ``input_dir``, such as a sheet
    export or the portal database.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    store: str
    at: datetime
    settings: Settings = DEFAULTS
    sources: Mapping[str, DataFrame] = field(default_factory=dict)

    @cached_property
    def tables(self) -> InputTables:
        return InputTables(self.spark, self.input_dir, self.sources)

    @cached_property
    def published(self) -> VariantHistory:
        """Variants published by the catalog job, as recorded in this output directory."""
        return VariantHistory(self.spark, f"{self.output_dir}/variant_history")

    @cached_property
    def settlements(self) -> AppendOnlyTable:
        """In-doubt requests that have been matched to a portal order."""
        return AppendOnlyTable(
            self.spark, self.folder("doubts/settlements"), _SETTLEMENT_SCHEMA
        )

    def folder(self, job: str) -> str:
        """Return the directory holding a job's outputs and state for this store."""
        return f"{self.output_dir}/{self.store}/{job}"

    def variant_history(self) -> DataFrame:
        """Return the union of the input variant history and all variants published so far."""
        return self.tables.variant_history.unionByName(self.published.read())

    def latest_variants(self) -> DataFrame:
        return catalog.latest_variants(self.variant_history(), self.store)

    def index_orders(self) -> reconcile.OrderIndex:
        return reconcile.index_orders(self.tables.portal, self.at, self.settings)
