"""Persisted history of published variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconflow.functions.times import time_text
from reconflow.operators.reshape import recase_columns
from reconflow.sinks.stored import AppendOnlyTable
from reconflow.sources.tables import SCHEMAS


class VariantHistory:
    """An append-only log, partitioned by store, with the warehouse's upper-case column names."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = AppendOnlyTable(
            spark, path, SCHEMAS["variant_history"].upper(), partition_by=["ENV"]
        )

    def read(self) -> DataFrame:
        return recase_columns(self._log.read(), str.lower)

    def append(self, variants: DataFrame) -> DataFrame:
        """Append variants with ``update_ts`` formatted as a string, and return the written rows."""
        formatted_df = variants.withColumn("update_ts", time_text("update_ts"))
        commit = self._log.append(recase_columns(formatted_df, str.upper))
        return recase_columns(self._log.read([commit]), str.lower)
