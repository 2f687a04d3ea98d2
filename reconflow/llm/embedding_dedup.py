"""Near-duplicate detection for embeddings, using binary quantization and exact verification.

1. Identical vectors are deduplicated with a count, then quantized (see ``binary_codes``).
2. Only the codes are shuffled, once per LSH table, into buckets (``cells``) keyed by a few sign
   bits. There are enough tables for a pair at the threshold to collide with high probability.
3. Within each bucket, confidence bounds on the estimated similarity prune nearly all pairs. Full
   vectors are fetched and compared only for the remaining candidate pairs.
4. Each task returns per-vector link counts and a spanning forest instead of the pairs. A pair is
   counted only in the first table where it collides, which is determined from its two codes.

A very large group of near-duplicates would still have quadratic cost, so such *dense clusters*
(the ``crowd`` column) are detected from a sample. By the triangle inequality, all vectors within
half the threshold angle of a cluster's centroid are linked. They are therefore counted as a group,
and their codes are compared only with those of vectors outside the cluster.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, posexplode, when
from pyspark.sql.types import StructType

from reconflow.llm.arrays import from_binary, to_binary, to_list_array
from reconflow.llm.binary_codes import BinaryQuantizer
from reconflow.llm.frames import bounded_sample, broadcast_model, materialize_to_parquet
from reconflow.llm.tiles import TILE_KEYS, assign_self_join_tiles
from reconflow.llm.vectors import (
    to_scaled_matrix,
    infer_shape,
    paired_cosine_similarity,
    vector_fingerprint,
    select_id_and_embedding,
    is_valid_vector,
    normalize_rows,
)
from reconflow.operators.components import label_components, find_local_components
from reconflow.operators.skew import skew_join

_MIN_CELL_BITS = 3
_MIN_DENSE_CLUSTER_SAMPLES = 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-5,
    deviations: float = 5.0,
    tile_rows: int = 2048,
    sample_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates; return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the
    connected component, and the row with that id is kept. Pairs below the threshold are never
    linked. A pair exactly at the threshold shares no bucket with probability ``miss_rate``, and is
    pruned only if its estimate is off by ``deviations`` standard errors; more similar pairs are far
    less likely to be missed. Each task compares about ``tile_rows`` by ``tile_rows`` codes. Dense
    clusters are detected from ``sample_rows`` vectors, which affects performance only.

    A row has no links if its vector is null, is zero, contains a null or non-finite element or
    differs from the most common dimension. A row with a null id also has no links; it is kept and
    has a null ``component_id``. Repeated rows count as duplicates of each other, and rows with the
    same id share a component. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold must lie in (0, 1], and miss_rate between 0 and 1")
    df = select_id_and_embedding(embeddings)
    dimension, count = infer_shape(df)
    bucket_bits = max(
        _MIN_CELL_BITS, math.ceil(math.log2(max(count, 1) * 1.25 / tile_rows))
    )
    search = _QuantizedSearch(BinaryQuantizer(dimension, seed), threshold, deviations)
    search.choose_tables(bucket_bits, miss_rate, seed)
    valid_df = df.filter(is_valid_vector(dimension))
    sample = bounded_sample(valid_df, col("vec_id"), sample_rows).toArrow()["embedding"]
    search.find_crowds(
        normalize_rows(to_scaled_matrix(sample, dimension)),
        tile_rows / 4 / max(count, 1),
    )
    search_bc = broadcast_model(df.sparkSession, search)

    distinct = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    new_fields = StructType.fromDDL("code binary, crowd int, cells array<long>")
    encoded = distinct.mapInArrow(
        lambda batches: search_bc.value.add_codes(batches),
        StructType([*distinct.schema, *new_fields]),
    )
    encoded = materialize_to_parquet(
        encoded.select("*", vector_fingerprint()), "binary-codes"
    )

    buckets = posexplode("cells").alias("table", "cell")
    postings = encoded.select("fingerprint", "code", "crowd", buckets)
    group_keys = ["table", "cell", *TILE_KEYS]
    tiled = assign_self_join_tiles(
        postings, group_keys[:2], col("fingerprint"), tile_rows, col("crowd")
    )
    candidates = tiled.groupBy(*group_keys).applyInArrow(
        lambda codes: search_bc.value.suspects(codes),
        tiled.drop("code", "crowd").schema,
    )
    candidates_by_tile = candidates.join(encoded.drop("cells"), "fingerprint").groupBy(
        *group_keys
    )
    verified = candidates_by_tile.applyInArrow(
        lambda vectors: search_bc.value.confirm(vectors),
        "fingerprint binary, n_links long, vec_id long, linked_id long",
    )
    verified = materialize_to_parquet(verified, "vector-links")

    totals = (
        _get_guaranteed_links(encoded)
        .union(verified.drop("linked_id"))
        .groupBy("fingerprint")
    )
    totals = totals.agg(
        F.sum("n_links").alias("n_links"), F.min("vec_id").alias("linked_id")
    )
    vertices = df.select(
        "vec_id",
        when(is_valid_vector(dimension), vector_fingerprint()).alias("fingerprint"),
    )
    vertices = skew_join(
        vertices, totals.filter(col("n_links") > 0), "fingerprint", "left"
    )
    vertices = materialize_to_parquet(
        vertices.drop("fingerprint").fillna(0, "n_links"), "linked-vectors"
    )
    edges = vertices.select("vec_id", "linked_id").union(
        verified.select("vec_id", "linked_id")
    )
    labelled = label_components(
        vertices.drop("linked_id"), "vec_id", edges, "component_id"
    )
    return labelled.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _get_guaranteed_links(encoded: DataFrame) -> DataFrame:
    """Return each vector's link count and minimum id among its exact duplicates and cluster."""
    clusters = encoded.filter(col("crowd") > 0).groupBy("crowd")
    clusters = clusters.agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("first_id")
    )
    # Safe to broadcast: there are fewer dense clusters than sampled rows.
    return encoded.join(broadcast(clusters), "crowd", "left").select(
        "fingerprint",
        (coalesce("size", "copies") - 1).alias("n_links"),
        coalesce("first_id", "vec_id").alias("vec_id"),
    )


class _QuantizedSearch:
    """Holds the LSH tables and cluster centroids, and runs the per-batch and per-tile steps."""

    def __init__(self, quantizer: BinaryQuantizer, threshold: float, deviations: float):
        self.codes = quantizer
        self.threshold = threshold
        self.deviations = deviations

    def choose_tables(self, bucket_bits: int, miss_rate: float, seed: int) -> None:
        """Sample sign bits for enough tables to meet ``miss_rate`` for a pair at the threshold.

        The number of bits in which such a pair differs is binomially distributed, and a table
        misses the pair if it samples any of them.
        """
        num_signs = 2 * self.codes.bits
        flip_prob = math.acos(self.threshold) / math.pi
        pmf = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], num_signs, maxpower=None
        )
        table_miss_prob = 1 - (1 - np.arange(len(pmf)) / num_signs) ** bucket_bits
        num_tables = 1
        while pmf @ table_miss_prob**num_tables > miss_rate:
            num_tables += 1
        rng = np.random.default_rng([seed, 1])
        self.table_signs = rng.integers(num_signs, size=(num_tables, bucket_bits))

    def find_crowds(self, sample: np.ndarray, min_fraction: float) -> None:
        """Store the centroids of dense clusters covering at least ``min_fraction`` of a sample."""
        adjacency = sample @ sample.T >= self.threshold
        centroids = []
        min_size = max(_MIN_DENSE_CLUSTER_SAMPLES, min_fraction * len(sample))
        while (sizes := adjacency.sum(axis=1)).max(initial=0) >= min_size:
            members = np.flatnonzero(adjacency[sizes.argmax()])
            centroids.append(sample[members].mean(axis=0))
            adjacency[members] = adjacency[:, members] = False
        self.centres = normalize_rows(np.reshape(centroids, (-1, self.codes.dimension)))

    def add_codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's code, first matching dense cluster (1-based, 0 if none) and buckets."""
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        for batch in batches:
            vectors = normalize_rows(
                to_scaled_matrix(batch["embedding"], self.codes.dimension)
            )
            codes = self.codes.encode(vectors)
            in_cluster = np.pad(
                vectors @ self.centres.T >= half_angle_cosine, ((0, 0), (1, 0))
            )
            buckets = self._cells(codes, len(self.table_signs))
            yield (
                batch.append_column("code", to_binary(codes, np.ones(len(codes), int)))
                .append_column("crowd", pa.array(in_cluster.argmax(axis=1), pa.int32()))
                .append_column(
                    "cells",
                    to_list_array(buckets.T.ravel(), [len(buckets)] * len(codes)),
                )
            )

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to at least one candidate pair."""
        pair_counts = np.bincount(np.concatenate(self._undecided(tile)))
        return tile.take(np.flatnonzero(pair_counts)).drop_columns(["code", "crowd"])

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs exactly; return per-vector link counts and local component ids."""
        i, j = self._undecided(tile)
        matrix = to_scaled_matrix(tile["embedding"], self.codes.dimension)
        is_match = paired_cosine_similarity(matrix, matrix, i, j) >= self.threshold
        edges = np.stack([i[is_match], j[is_match]])
        neighbour_copies = tile["copies"].to_numpy()[edges[::-1]]
        n_links = np.bincount(edges.ravel(), neighbour_copies.ravel(), len(matrix))
        return pa.table(
            {
                "fingerprint": tile["fingerprint"],
                "n_links": n_links.astype(np.int64),
                "vec_id": tile["vec_id"],
                "linked_id": tile["vec_id"].take(
                    find_local_components(edges, len(matrix))
                ),
            }
        ).filter(n_links > 0)

    def _cells(self, codes: np.ndarray, num_tables: int) -> np.ndarray:
        """Return the codes' bucket ids in the first ``num_tables`` tables, one row per table."""
        sampled_bits = self.codes.signs(codes)[:, self.table_signs[:num_tables]]
        return (sampled_bits @ (1 << np.arange(sampled_bits.shape[2]))).T

    def _undecided(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the tile's candidate pairs.

        A candidate pair may reach the threshold and shares neither a dense cluster nor a bucket in
        an earlier table.
        """
        codes = from_binary(tile["code"], self.codes.record)[0]
        part = tile["part"].to_numpy()
        table_idx, tile_row, tile_col = (
            tile[name][0].as_py() for name in ("table", *TILE_KEYS)
        )
        left = np.flatnonzero(part == tile_row)
        right = np.flatnonzero(part == tile_col)
        pair_mask = self.codes.may_reach(
            codes[left], codes[right], self.threshold, self.deviations
        )
        i, j = np.divmod(np.flatnonzero(pair_mask), len(right))
        cluster_ids = tile["crowd"].to_numpy()
        needs_check = (cluster_ids[left[i]] == 0) | (
            cluster_ids[left[i]] != cluster_ids[right[j]]
        )
        is_unique_candidate = needs_check & ((i < j) | (tile_row != tile_col))
        i = left[i[is_unique_candidate]]
        j = right[j[is_unique_candidate]]
        for buckets in self._cells(codes, table_idx) if len(i) else ():
            no_collision = buckets[i] != buckets[j]
            i, j = i[no_collision], j[no_collision]
        return i, j
