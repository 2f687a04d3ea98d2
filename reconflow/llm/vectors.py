"""Shared embedding helpers: validation, duplicate fingerprinting and exact cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    concat,
    desc,
    greatest,
    lit,
    lpad,
    size,
    unhex,
    xxhash64,
)

from reconflow.functions.columns import is_true
from reconflow.llm.arrays import from_list_array

# Number of vector components per batch when computing exact cosine similarity.
_MAX_BATCH_COMPONENTS = 1 << 19


def select_id_and_embedding(embeddings: DataFrame) -> DataFrame:
    """Select only ``vec_id`` and ``embedding`` to prune other columns and avoid name collisions."""
    return embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("embedding")
    )


def is_valid_vector(dimension: int | None = None) -> Column:
    """Return whether a row has an id and a non-zero vector with finite, non-null components."""
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return is_true(
        is_valid if dimension is None else is_valid & (size("embedding") == dimension)
    )


def infer_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension of the valid vectors (smallest if tied) and its row count."""
    counts_df = (
        vectors.filter(is_valid_vector())
        .groupBy(size("embedding").alias("dimension"))
        .count()
    )
    return tuple(counts_df.orderBy(desc("count"), "dimension").first() or (1, 0))


def vector_fingerprint() -> Column:
    """Return a 128-bit hash of ``embedding`` for identifying duplicate vectors."""
    hashes = (
        lpad(F.hex(xxhash64(lit(seed), "embedding")), 16, "0") for seed in range(2)
    )
    return unhex(concat(*hashes)).alias("fingerprint")


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    matrix = from_list_array(vectors)[0].astype(np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_cosine_similarity(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of corresponding rows of ``left[i]`` and ``right[j]``.

    Unlike a matrix product, this gives bit-identical results for a pair wherever it is computed.
    """
    dots = np.empty(len(i))
    batch_size = max(1, _MAX_BATCH_COMPONENTS // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = (left[i[batch]] * right[j[batch]]).sum(axis=1)
    return dots / np.sqrt((left * left).sum(axis=1)[i] * (right * right).sum(axis=1)[j])
