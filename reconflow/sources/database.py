"""Parallel reads from the portal's relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from reconflow.functions.times import midnight_before
from reconflow.session import run_concurrently
from reconflow.settings import DEFAULTS, Settings
from reconflow.sources.tables import SCHEMAS, Portal


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC URL and its connection properties, such as user and password.

    ``slices`` is the number of parallel connections per table. ``table_names`` maps logical table
    names to their names in the database, where they differ.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    slices: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.slices < 1:
            raise ValueError(f"slices must be at least 1, not {self.slices}")

    def table(self, name: str) -> str:
        return self.table_names.get(name, name)

    def read(
        self, spark: SparkSession, table: str, **partitioning: object
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(self.url, table, properties=properties, **partitioning)


def read_since(
    spark: SparkSession,
    connection: JdbcConnection,
    table: str,
    schema: str,
    time_column: str,
    since: datetime,
    expected_until: datetime,
) -> DataFrame:
    """Read the rows whose ``time_column`` is at or after ``since``.

    The read is partitioned by time range, so the database can use its time index and unevenly
    distributed IDs cause no skew. ``expected_until`` only sets the stride; the last partition has
    no upper bound. Timestamps are transferred as strings to avoid time zone conversion.
    """
    fields = StructType.fromDDL(schema).fields
    select_list = ", ".join(
        (
            f"CAST({f.name} AS VARCHAR(32)) AS {f.name}_text"
            if isinstance(f.dataType, TimestampNTZType)
            else f.name
        )
        for f in fields
    )
    stride = max(expected_until - since, timedelta(0)) / connection.slices
    bounds = [
        f"{{ts '{since + stride * index}'}}" for index in range(connection.slices)
    ]
    predicates = [
        f"sliced_at >= {start} AND sliced_at < {end}" for start, end in pairwise(bounds)
    ]
    raw_df = connection.read(
        spark,
        f"(SELECT {select_list}, {time_column} AS sliced_at FROM {table}) sliced",
        predicates=[*predicates, f"sliced_at >= {bounds[-1]}"],
    )
    return raw_df.select(
        [
            col(name).cast(f.dataType).alias(f.name)
            for name, f in zip(raw_df.columns, fields)
        ]
    )


def read_by_key(
    spark: SparkSession, connection: JdbcConnection, table: str, schema: str
) -> DataFrame:
    """Read a full table that has no timestamps, range-partitioned on its first (integer) column."""
    fields = StructType.fromDDL(schema).fields
    key = fields[0].name
    bounds_query = (
        f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) bounds"
    )
    lower_bound, upper_bound = connection.read(spark, bounds_query).first()
    raw_df = connection.read(
        spark,
        table,
        column=key,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=connection.slices,
    )
    return raw_df.select([col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_recent_orders(
    spark: SparkSession,
    connection: JdbcConnection,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read portal orders in the run's lookback window, pushing the filter down to the database."""
    since = midnight_before(run_at, settings.order_lookback_days)
    table = connection.table("portal_orders")
    return read_since(
        spark, connection, table, SCHEMAS["portal_orders"], "ordered_at", since, run_at
    )


def read_portal(
    spark: SparkSession,
    connection: JdbcConnection,
    run_at: datetime,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Return the six portal tables by name, with orders limited to the run's lookback window."""
    names = [f"portal_{suffix}" for suffix in Portal._fields if suffix != "orders"]
    # Without an index, finding a table's key bounds is a full scan on a single connection.
    read = partial(read_by_key, spark, connection)
    tables = run_concurrently(
        *(partial(read, connection.table(n), SCHEMAS[n]) for n in names)
    )
    full_tables = dict(zip(names, tables))
    return {
        "portal_orders": read_recent_orders(spark, connection, run_at, settings),
        **full_tables,
    }
