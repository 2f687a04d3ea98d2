"""Test helpers for comparing Spark results with DuckDB results and explicit expected rows."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reconflow import files
from reconflow.queries import sql
from reconflow.session import build_session
from reconflow.sources.tables import SCHEMAS


def create_local_session() -> SparkSession:
    """Create a local session in a time zone with DST to expose time-zone-dependent behavior."""
    spark = build_session(
        "reconflow-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(table: str) -> Iterator[None]:
    """Simulate a crash after a write to ``table`` is staged but before it is committed."""
    original_rename = files.rename

    def rename_or_crash(spark: SparkSession, source: str, target: str) -> None:
        if f"/{table}" in target:
            raise SimulatedCrash(target)
        original_rename(spark, source, target)

    with patch.object(files, "rename", rename_or_crash):
        yield


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows output by its Parquet scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def select(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables and shared CTEs, and return its rows."""
    return run_duckdb_query(data_dir, sql.prepend_ctes(query)).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | pa.Table | list[dict]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return Counter(tuple(map(_to_hashable, row.values())) for row in rows)


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    _assert_multisets_equal(
        to_multiset(actual), Counter(tuple(map(_to_hashable, row)) for row in expected)
    )


def assert_matches_sql(
    actual: DataFrame, data_dir: str, statement: str, allow_empty: bool = False
) -> None:
    expected = run_duckdb_query(data_dir, statement)
    assert (
        expected.num_rows or allow_empty
    ), "A comparison without expected rows proves nothing."
    assert actual.columns == expected.column_names
    _assert_multisets_equal(to_multiset(actual), to_multiset(expected))


def _assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
