"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Every vector is hashed to one bucket per table, and each query probes its most likely buckets.
Consecutive buckets are grouped into cells, which serve as the shuffle key: a task receives a cell's
vectors and the queries that probe it, and reranks the candidates by exact cosine similarity. The
bucket count scales with the data, and skewed cells are split into tiles.

The number of probes needed for a given recall depends on the data, so it is calibrated first
against brute-force results for a bounded sample of the queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    lit,
    posexplode,
    shiftright,
)

from reconflow.llm import tiles
from reconflow.llm.arrays import (
    from_list_array,
    parent_indices,
    run_starts,
    to_list_array,
)
from reconflow.llm.cross_polytope import CrossPolytopeLSH
from reconflow.llm.frames import bounded_sample, materialize_to_parquet
from reconflow.llm.vectors import (
    to_scaled_matrix,
    infer_shape,
    paired_cosine_similarity,
    vector_fingerprint,
    select_id_and_embedding,
    is_valid_vector,
    normalize_rows,
)
from reconflow.operators.ranking import top_n_per_group

_SCORED_SCHEMA = "query_id long, vec_id long, score double"
# Matrix products are only accurate to this tolerance; pairs within it are reranked with
# ``paired_cosine_similarity``.
_ROUNDING_TOLERANCE = 1e-12
# Score and probe matrices are computed in chunks of about this many entries.
_MAX_BATCH_ENTRIES = 1 << 20


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tables: int = 4,
    bucket_rows: int = 32,
    tile_rows: int = 1 << 14,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. A query never matches a row with its own id. ``score`` is the exact
    cosine similarity in double precision, with ties broken by the smaller id. Queries with fewer
    than ``k`` results are retried with more probes until they have ``k`` or all rows are searched.

    The target ``recall`` is calibrated on ``sample_queries`` queries. A bucket holds
    ``bucket_rows`` vectors on average, and a task handles at most about ``tile_rows`` vectors and
    as many queries.

    Rows are excluded if their id is null, or their vector is null, zero, has a null or non-finite
    component or differs from the most common dimension. Duplicate rows count once, and an id with
    several vectors is scored by its nearest one. Other columns are ignored; empty input yields no
    rows.
    """
    if (
        min(k, tables, bucket_rows, tile_rows, sample_queries) < 1
        or not 0 < recall <= 1
    ):
        raise ValueError("recall must lie in (0, 1], and all counts must be positive")
    vectors = select_id_and_embedding(embeddings)
    dimension, n_vectors = infer_shape(vectors)
    bits = max(1, math.ceil(math.log2(max(n_vectors, 1) / bucket_rows)))
    lsh = CrossPolytopeLSH(dimension, tables, bits, seed)
    index = _build_index(vectors.filter(is_valid_vector(dimension)), lsh, k)
    pending_queries = materialize_to_parquet(
        select_id_and_embedding(queries).filter(is_valid_vector(dimension)).distinct(),
        "queries",
    )
    sample = bounded_sample(pending_queries, col("vec_id"), sample_queries).toArrow()
    n_probes = _estimate_num_probes(index, sample, lsh, k, recall)
    cell_bits = max(0, (tile_rows // bucket_rows).bit_length() - 2)

    completed_results = []
    while True:
        results = _search(
            index, pending_queries, lsh, n_probes, cell_bits, k, tile_rows
        )
        results = materialize_to_parquet(results, "neighbours")
        completed_ids = results.filter(col("rank") == k).select("query_id")
        incomplete_queries = pending_queries.join(
            completed_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        if n_probes >= 1 << bits or incomplete_queries.isEmpty():
            break
        completed_results.append(results.join(completed_ids, "query_id", "left_semi"))
        pending_queries = materialize_to_parquet(incomplete_queries, "queries")
        n_probes = min(8 * n_probes, 1 << bits)
    for previous_results in completed_results:
        results = results.unionByName(previous_results)
    return results.select("query_id", "rank", "vec_id", "score")


def _build_index(vectors: DataFrame, lsh: CrossPolytopeLSH, k: int) -> DataFrame:
    """Deduplicate the vectors and assign each one a bucket in every hash table.

    Identical vectors tie, so only the ``k + 1`` smallest ids among them can appear in a result.
    """

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(
                to_scaled_matrix(batch["embedding"], lsh.dimension)
            )
            buckets = np.column_stack(
                [lsh.buckets(unit_vectors, t) for t in range(lsh.tables)]
            )
            lengths = np.full(len(unit_vectors), lsh.tables)
            yield batch.append_column(
                "buckets", to_list_array(buckets.ravel(), lengths)
            )

    deduplicated = top_n_per_group(
        vectors.distinct(), [vector_fingerprint()], ["vec_id"], count=k + 1
    )
    schema = deduplicated.withColumn("buckets", lit(None).cast("array<long>")).schema
    return materialize_to_parquet(
        deduplicated.mapInArrow(add_buckets, schema), "hashed-vectors"
    )


def _estimate_num_probes(
    index: DataFrame, sample: pa.Table, lsh: CrossPolytopeLSH, k: int, recall: float
) -> int:
    """Return the number of probes per table needed to reach ``recall`` on the sampled queries."""
    query_ids, first_idx = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    if not len(query_ids):
        return 1
    query_matrix = to_scaled_matrix(sample["embedding"], lsh.dimension)[first_idx]

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(len(query_ids)), np.arange(batch.num_rows))]
            yield from _rerank(
                query_ids, query_matrix, batch, all_pairs, k
            ).to_batches()

    ground_truth = _top_k_per_query(
        index.select("vec_id", "embedding").mapInArrow(
            search_brute_force, _SCORED_SCHEMA
        ),
        k,
    )
    with_buckets = index.select("vec_id", "buckets").join(
        broadcast(ground_truth), "vec_id"
    )
    ground_truth = with_buckets.dropDuplicates(["query_id", "vec_id"]).toArrow()
    if not ground_truth.num_rows:
        return 1 << lsh.bits
    query_idx = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
    true_buckets = from_list_array(ground_truth["buckets"])[0].reshape(-1, lsh.tables)
    max_probes = 4
    while True:
        probes_needed = np.full(len(query_idx), np.inf)
        for table in range(lsh.tables):
            hit = (
                lsh.probes(normalize_rows(query_matrix), table, max_probes)[query_idx]
                == true_buckets[:, table, None]
            )
            probes_needed = np.minimum(
                probes_needed, np.where(hit.any(axis=1), hit.argmax(axis=1) + 1, np.inf)
            )
        n_probes = np.sort(probes_needed)[math.ceil(recall * len(probes_needed)) - 1]
        if np.isfinite(n_probes):
            return int(n_probes)
        max_probes *= 4


def _search(
    index: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopeLSH,
    n_probes: int,
    cell_bits: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return the top ``k`` candidates from the buckets that each query probes."""

    def assign_queries_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_rows = max(1, _MAX_BATCH_ENTRIES // 8 // n_probes)
        chunks = (
            batch[i : i + chunk_rows]
            for batch in batches
            for i in range(0, len(batch), chunk_rows)
        )
        for chunk in chunks:
            unit_vectors = normalize_rows(
                to_scaled_matrix(chunk["embedding"], lsh.dimension)
            )
            for table in range(lsh.tables):
                buckets = np.sort(lsh.probes(unit_vectors, table, n_probes), axis=1)
                starts = np.flatnonzero(
                    np.diff(buckets >> cell_bits, axis=1, prepend=-1)
                )
                lengths = np.diff(starts, append=buckets.size)
                yield (
                    chunk.take(starts // buckets.shape[1])
                    .append_column(
                        "table", pa.array(np.full(len(starts), table, np.int32))
                    )
                    .append_column("buckets", to_list_array(buckets.ravel(), lengths))
                )

    candidates = index.select(
        "vec_id", "embedding", posexplode("buckets").alias("table", "bucket")
    )
    candidates = candidates.withColumn("buckets", array("bucket")).drop("bucket")
    query_probes = queries.mapInArrow(assign_queries_to_cells, candidates.schema)
    combined = query_probes.withColumn("is_query", lit(True)).union(
        candidates.select("*", lit(False))
    )
    combined = combined.withColumn("cell", shiftright(col("buckets")[0], cell_bits))
    cell_keys = ["table", "cell"]
    tiled = tiles.assign_cross_join_tiles(
        combined, cell_keys, col("is_query"), col("vec_id"), lit(1), tile_rows
    )
    scored = tiled.groupBy(*cell_keys, *tiles.TILE_KEYS).applyInArrow(
        lambda tile: _search_tile(tile, lsh.dimension, k), _SCORED_SCHEMA
    )
    return _top_k_per_query(scored, k)


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Deduplicate the scored pairs and return each query's top ``k``, with their ``rank``."""
    pairs = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_n_per_group(pairs, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _search_tile(tile: pa.Table, dimension: int, k: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"]))
    probed_buckets, probe_counts = from_list_array(queries["buckets"])
    queries_by_bucket = _group_by_bucket(probed_buckets, parent_indices(probe_counts))
    candidates_by_bucket = _group_by_bucket(
        from_list_array(candidates["buckets"])[0], np.arange(candidates.num_rows)
    )
    blocks = [
        (queries_by_bucket[bucket], candidates_by_bucket[bucket])
        for bucket in queries_by_bucket.keys() & candidates_by_bucket.keys()
    ]
    query_matrix = to_scaled_matrix(queries["embedding"], dimension)
    return _rerank(queries["vec_id"].to_numpy(), query_matrix, candidates, blocks, k)


def _group_by_bucket(buckets: np.ndarray, row_idx: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(buckets)
    starts = run_starts(buckets[order])
    return dict(
        zip(buckets[order][starts].tolist(), np.split(row_idx[order], starts[1:]))
    )


def _rerank(
    query_ids: np.ndarray,
    query_matrix: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates by exact cosine similarity.

    Each block pairs query indices with the candidate indices to compare them against. A running
    top ``k`` of matrix-product scores prunes most pairs before exact scoring.
    """
    ids = candidates["vec_id"].to_numpy()
    vectors = to_scaled_matrix(candidates["embedding"], query_matrix.shape[1])
    # Increase k so that multiple vectors with the same id cannot displace other ids.
    k += len(ids) - len(np.unique(ids))
    unit_queries = normalize_rows(query_matrix)
    unit_vectors = normalize_rows(vectors)
    top_scores = np.full((len(query_matrix), k), -2.0)
    shortlist = [np.zeros((2, 0), np.intp)]
    for query_idx, candidate_idx in blocks:
        n_chunks = 1 + len(query_idx) * len(candidate_idx) // _MAX_BATCH_ENTRIES
        for rows in np.array_split(query_idx, n_chunks):
            approx_scores = unit_queries[rows] @ unit_vectors[candidate_idx].T
            approx_scores[query_ids[rows, None] == ids[candidate_idx]] = -np.inf
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], approx_scores]), -k, axis=1
            )[:, -k:]
            i, j = np.nonzero(
                approx_scores >= top_scores[rows, :1] - _ROUNDING_TOLERANCE
            )
            shortlist.append(np.stack([rows[i], candidate_idx[j]]))
    i, j = np.hstack(shortlist)
    scores = paired_cosine_similarity(query_matrix, vectors, i, j)
    order = np.lexsort((ids[j], -scores, i))
    top_k = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < k]
    return pa.table(
        {
            "query_id": query_ids[i[top_k]],
            "vec_id": ids[j[top_k]],
            "score": scores[top_k],
        }
    )
