"""Per-document token counts for flat, unindexed token files.

A file contains only fixed-width token ids, with a separator id after each document. Files are split
into blocks by offset, so one large file is read with the same parallelism as many small ones. Each
task finds a block's separators with one vectorised comparison. A prefix scan over per-block
summaries then gives the start offset of each block's first document and the preceding document count.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from reconflow.functions.columns import int_divide
from reconflow.llm.arrays import to_list_array
from reconflow.llm.frames import materialize_to_parquet
from reconflow.session import get_num_compute_partitions

# Blocks per segment (the ``stretch`` column). The prefix scan runs within, then across, segments.
STRETCH_BLOCKS = 4096


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files at ``path`` (a file, directory or glob).

    ``dtype`` is the NumPy dtype of a token id. The output has ``file``, ``document`` (zero-based
    index in the file), ``start`` (token offset), ``n_tokens`` (excluding the separator) and
    ``terminated``. Executors read byte ranges through PyArrow, so the files must be on a mounted
    file system, HDFS or an object store.

    Consecutive separators produce an empty document. Ids after a file's last separator form a
    document with ``terminated`` set to false. An empty file or directory yields no rows. Trailing
    bytes that do not form a complete id are ignored.
    """
    id_type = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(id_type).min <= separator <= np.iinfo(id_type).max
    ):
        raise ValueError(
            f"block_tokens must be positive, and the separator must fit {dtype}"
        )
    blocks_df = _plan_blocks(spark, path, id_type.itemsize, block_tokens).mapInArrow(
        lambda batches: _find_document_ends(batches, id_type, separator),
        "file string, file_tokens long, stretch long, first long, "
        "n_ends long, last_end long, ends array<long>",
    )
    blocks_df = materialize_to_parquet(blocks_df, "separators")
    previous_end = coalesce(get("ends", col("nth") - 1), col("end_before"))
    ends_df = blocks_df.join(_prefix_scan(blocks_df), ["file", "first"]).select(
        "*", posexplode("ends").alias("nth", "end")
    )
    return ends_df.select(
        "file",
        (col("documents_before") + col("nth")).alias("document"),
        (previous_end + 1).alias("start"),
        (col("end") - previous_end - 1).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath("/" + rest.lstrip("/"))
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _plan_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Compute each block's token range from file sizes, without reading file contents."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = listing_df.select(
        col("path").alias("file"),
        int_divide(col("length"), id_bytes).alias("file_tokens"),
    ).filter(col("file_tokens") > 0)
    last_offset = col("file_tokens") - 1
    stride = block_tokens * STRETCH_BLOCKS
    segment_starts = sequence(lit(0).cast("long"), last_offset, lit(stride))
    block_starts = sequence(
        "stretch", least(last_offset, col("stretch") + stride - 1), lit(block_tokens)
    )
    return (
        files_df.withColumn("stretch", explode(segment_starts))
        .withColumn("first", explode(block_starts))
        .withColumn("stop", least("file_tokens", col("first") + block_tokens))
        .repartition(get_num_compute_partitions(spark), "file", "first")
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, separator: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document end offsets in each block, skipping blocks that have none."""
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            filesystem, path = resolve_filesystem(block["file"])
            start, stop = block["first"], block["stop"]
            with filesystem.open_input_file(path) as source:
                raw = source.read_at(
                    (stop - start) * id_type.itemsize, start * id_type.itemsize
                )
            ids = np.frombuffer(raw, id_type, count=stop - start)
            ends = np.flatnonzero(ids == separator) + start
            if stop == block["file_tokens"] and ids[-1] != separator:
                ends = np.append(ends, stop)
            if len(ends):
                yield (
                    batch[i : i + 1]
                    .drop_columns("stop")
                    .append_column("n_ends", pa.array([len(ends)]))
                    .append_column("last_end", pa.array(ends[-1:]))
                    .append_column("ends", to_list_array(ends, [len(ends)]))
                )


def _prefix_scan(blocks_df: DataFrame) -> DataFrame:
    """Return the count and last offset of document ends preceding each block in its file."""

    def aggregate_preceding(partition_cols: list[str], order_col: str) -> list:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return [
            coalesce(F.sum("n_ends").over(preceding), lit(0)),
            coalesce(F.max("last_end").over(preceding), lit(-1)),
        ]

    segment_keys = ["file", "stretch"]
    totals_df = blocks_df.groupBy(*segment_keys).agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    count, end = aggregate_preceding(["file"], "stretch")
    offsets_df = totals_df.select(
        *segment_keys, count.alias("carried_count"), end.alias("carried_end")
    )
    count, end = aggregate_preceding(segment_keys, "first")
    return blocks_df.join(offsets_df, segment_keys).select(
        "file",
        "first",
        (col("carried_count") + count).alias("documents_before"),
        greatest("carried_end", end).alias("end_before"),
    )
