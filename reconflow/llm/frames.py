"""DataFrame helpers shared by the corpus operators."""

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from reconflow.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row overhead added to the text size, so that empty texts still count toward the block size.
_ROW_OVERHEAD_BYTES = 256


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table_name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to prune other columns and avoid name collisions."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def estimate_row_bytes() -> Column:
    """Estimate a row's size as the byte length of ``text`` plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES


def compute_num_blocks(df: DataFrame, row_size: Column, block_size: int) -> int:
    """Return the number of blocks needed to hold all rows, with a minimum of one."""
    return max(1, math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / block_size))


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared scratch directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    Spark size statistics for join planning. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows for model fitting by hashing ``key``.

    The hash filter runs before the shuffle, so only about ``max_rows`` rows are transferred.
    """
    key_hash = xxhash64(key, lit("sample"))
    fraction = (max_rows + 4 * math.sqrt(max_rows)) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object, which each Python worker loads once and caches."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


class _SelfContainedPickle:
    """Unpickles as the wrapped object, even on executors without this package installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
