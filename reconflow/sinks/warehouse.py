"""Read and write warehouse tables by name through the session catalog.

Column names are uppercase in the warehouse and lowercase in this library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reconflow import files
from reconflow.operators.reshape import recase_columns, union_all

WRITE_MODES = ("append", "overwrite")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return recase_columns(spark.read.table(name), str.lower)


def write_table(df: DataFrame, name: str, base_dir: str, mode: str = "append") -> None:
    """Append to or overwrite a table, adding any new columns to its schema.

    A new or overwritten table points to a new Parquet location under ``base_dir``. Readers
    therefore see either the old rows or the new ones, and the old files are left in place.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark, df = df.sparkSession, recase_columns(df, str.upper)
    new_location = files.qualify_path(spark, f"{base_dir}/{uuid.uuid4().hex}")
    if not spark.catalog.tableExists(name):
        df.write.saveAsTable(name, format="parquet", path=new_location)
        return

    existing_cols = {column.upper() for column in spark.read.table(name).columns}
    new_cols = [
        f"`{column}` {dtype}"
        for column, dtype in df.dtypes
        if column not in existing_cols
    ]
    if new_cols:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({', '.join(new_cols)})", [name]
        )
    target_df = spark.read.table(name)
    aligned_df = union_all(target_df.limit(0), df).to(target_df.schema)
    if mode == "append":
        aligned_df.write.insertInto(name)
    else:
        aligned_df.write.parquet(new_location)
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, new_location])
        spark.catalog.refreshTable(name)
