"""CSV reports for staff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reconflow.operators.reshape import fill_nulls_as_strings
from reconflow.sinks.stored import AppendOnlyTable, commits, write_commit
from reconflow.sources.sheets import CSV_OPTIONS


class Report:
    """An append-only CSV report directory, deduplicated across runs.

    A ledger next to the directory stores each reported row with its ``identity`` key columns. The
    ledger is written first and the CSV files are exported from it, so if a run fails between the
    two writes, the next run completes the export.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        identity: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = list(columns)
        self.identity = list(identity)
        self._ledger = AppendOnlyTable(
            spark, f"{path}_ledger", _build_string_schema([*identity, *columns])
        )

    def append(self, df: DataFrame) -> None:
        """Append rows whose key has not been reported yet, replacing nulls with empty strings."""
        string_df = fill_nulls_as_strings(df, self._ledger.columns)
        self._ledger.append(
            string_df.join(self._ledger.read(), self.identity, "left_anti")
        )
        for commit in sorted(
            set(self._ledger.commits()) - set(commits(self.spark, self.path))
        ):
            writer = (
                self._ledger.read([commit])
                .select(self.columns)
                .write.options(**CSV_OPTIONS)
            )
            write_commit(self.spark, self.path, writer.csv, commit)

    def read(self) -> DataFrame:
        reader = self.spark.read.options(**CSV_OPTIONS).schema(
            _build_string_schema(self.columns)
        )
        return fill_nulls_as_strings(reader.csv(self.path), self.columns).select(
            self.columns
        )


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in dict.fromkeys(columns))
