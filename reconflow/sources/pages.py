"""Read the form service's response pages, landed as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull, isnull

from reconflow.functions.json_text import STRICT_OPTIONS

# The nested answers object is read as a JSON string because its keys vary by form.
PAGE_SCHEMA = (
    "content array<struct<id string, form_id string, ip string, status string, "
    "created_at string, answers string, fetched_at string>>, unreadable string"
)


def read_pages(
    spark: SparkSession, input_dir: str, page_per_file: bool = False
) -> DataFrame:
    """Return one row per page, with its source ``file`` and a ``readable`` flag.

    Pages are ``{"content": [...]}``, one per line or, with ``page_per_file``, one per file.
    """
    pages = spark.read.options(**STRICT_OPTIONS).json(
        input_dir, schema=PAGE_SCHEMA, multiLine=page_per_file, recursiveFileLookup=True
    )
    is_valid = isnull("unreadable") & isnotnull("content")
    return pages.select(
        "*", col("_metadata.file_path").alias("file"), is_valid.alias("readable")
    )


def extract_submissions(pages: DataFrame) -> DataFrame:
    """Extract submissions from readable pages, discarding partial results from truncated ones."""
    polls = pages.filter("readable").select(inline("content"))
    return polls.withColumn("fetched_at", col("fetched_at").try_cast("timestamp_ntz"))


def unreadable(pages: DataFrame) -> DataFrame:
    """Return the ``file`` and ``text`` of each page that is malformed or has no ``content``."""
    return pages.filter(~col("readable")).select(
        "file", col("unreadable").alias("text")
    )
