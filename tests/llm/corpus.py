"""Builders for small test corpora. All texts and vectors are synthetic."""

from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro ta te ti to".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï 🙂 中文 z\x00",
    "J̌ ΟΔΟΣ <|endoftext|> ~ it's ~~",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Build a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    return df.coalesce(2)


def make_embeddings_df(
    spark: SparkSession, vectors: Iterable, ids: Iterable | None = None
) -> DataFrame:
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one with a dotted name."""
    return df.select("*", *(lit("clash").alias(name) for name in (*names, "a.b")))


def read_parquet_as_dict(data_dir: str, name: str) -> dict[str, list]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()


def pairwise_cosine_similarity(vectors: Iterable) -> np.ndarray:
    matrix = np.array(list(vectors), float)
    norms = np.linalg.norm(matrix, axis=1)
    return np.array([(matrix * row).sum(axis=1) for row in matrix]) / np.outer(
        norms, norms
    )


def make_invalid_vectors(dimension: int) -> list:
    non_finite = (
        [value] + [1.0] * (dimension - 1) for value in (None, np.nan, np.inf, -np.inf)
    )
    return [None, [], [0.0] * dimension, [1.0] * (dimension + 1), *non_finite]
