"""Projections and filters that reshape a DataFrame without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, coalesce, col, get, inline, lit

from reconflow.functions.columns import ColumnOrName, column, is_true
from reconflow.functions.json_text import record


def pivot_entries(df: DataFrame, entries: Column, names: Sequence[str]) -> DataFrame:
    """Pivot each row's array of ``{name, answer}`` entries into one column per name in ``names``.

    Duplicate names use the first non-null answer, and missing names yield null.
    """
    with_entries = df.withColumn(
        "_entries", F.filter(entries, lambda x: x.answer.isNotNull())
    )
    keys = col("_entries.name")
    answers = col("_entries.answer")
    pivot_cols = {
        name: get(answers, array_position(keys, name).cast("int") - 1) for name in names
    }
    return with_entries.withColumns(pivot_cols).drop("_entries")


def conform(
    df: DataFrame, column_mapping: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Select and rename columns, coalescing those mapped to multiple source columns."""
    select_exprs = [
        (col(source) if isinstance(source, str) else coalesce(*source)).alias(name)
        for name, source in column_mapping.items()
    ]
    return df.select(select_exprs)


def recase_columns(df: DataFrame, convert_case: Callable[[str], str]) -> DataFrame:
    """Rename every column with ``str.upper`` or ``str.lower``."""
    return df.toDF(*map(convert_case, df.columns))


def add_columns(df: DataFrame, **values: object) -> DataFrame:
    """Add or replace columns, each passed by keyword as a literal or an expression."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def fill_nulls_as_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to strings for reporting, replacing nulls with ''."""
    return df.withColumns(
        {c: coalesce(col(c).cast("string"), lit("")) for c in columns}
    )


def is_allowed(value: ColumnOrName, allowed: Sequence[object] | None) -> Column:
    """Check whether the value is in the allowlist. An empty list or None allows everything."""
    return is_true(column(value).isin(*allowed)) if allowed else lit(True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that downstream filters read them instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expression into it. It does
    not push a filter below the generator that produces its input.
    """
    return df.select("*", inline(array(record(**exprs))))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    return spark.range(1, numPartitions=1).select(
        inline(array(*(record(**r) for r in rows)))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
