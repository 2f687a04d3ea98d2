import numpy as np
import pytest

from reconflow.llm import queries
from reconflow.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from reconflow.llm.neighbours import find_nearest_neighbours
from reconflow.llm.vectors import normalize_rows
from tests.llm.corpus import (
    pairwise_cosine_similarity,
    make_embeddings_df,
    read_parquet_as_dict,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_records, sample_dir


def validate_and_compute_recall(result_df, vectors, query_ids, k: int = 5) -> float:
    """Assert that each query has ``k`` ranked rows with exact scores, and return recall@k."""
    exact_scores = pairwise_cosine_similarity(vectors)
    np.fill_diagonal(exact_scores, -np.inf)
    rows = collect_records(result_df.orderBy("query_id", "rank"))
    hits = 0
    assert [(r["query_id"], r["rank"]) for r in rows] == [
        (q, n + 1) for q in query_ids for n in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        ids, scores = zip(*((row["vec_id"], row["score"]) for row in rows[i * k :][:k]))
        assert scores == pytest.approx(exact_scores[query_id, list(ids)], abs=1e-14)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(
            set(ids) & set(np.argsort(-exact_scores[query_id], kind="stable")[:k])
        )
    return hits / len(rows)


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(5):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(32)) == pytest.approx(matrix)


def test_probe_sequences_start_at_own_bucket_share_prefix_and_cover_all_buckets():
    lsh = CrossPolytopeLSH(dimension=20, tables=1, bits=9, seed=0)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((50, 20)))
    top_probes = lsh.probes(unit_vectors, 0, 10)
    all_probes = lsh.probes(unit_vectors, 0, 512)
    assert (top_probes[:, 0] == lsh.buckets(unit_vectors, 0)).all() and (
        top_probes == all_probes[:, :10]
    ).all()
    assert (np.sort(all_probes, axis=1) == np.arange(512)).all()


def test_query_meets_recall_target_on_sample(spark):
    data_dir = sample_dir("sf0.1")
    vectors = read_parquet_as_dict(data_dir, "embeddings")["embedding"]
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(vectors), 50))
        >= 0.95
    )


def test_recall_holds_for_unsampled_queries_and_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 48)) * rng.uniform(0.1, 9, (3000, 1))
    vectors[::3] = vectors[0] + 0.02 * rng.standard_normal((1000, 48))
    df = make_embeddings_df(spark, vectors)
    result_df = find_nearest_neighbours(
        df,
        df.filter("vec_id % 4 = 0"),
        bucket_rows=8,
        tile_rows=512,
        sample_queries=100,
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3000, 4)) >= 0.93


def test_handles_ties_fewer_than_k_candidates_and_edge_case_rows(spark):
    vectors = [[1e200, 0.0]] * 9 + [
        [-1e-200, 0.0],
        [1.0, 1.0],
        [1.0, 0.0],
        *make_invalid_vectors(2),
    ]
    ids = [8, 7, 6, 5, 4, 3, 2, 1, 1, 20, 21, None, *range(30, 38)]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, ids), "buckets", "rank", "score"
    )
    queries_df = df.filter("vec_id IN (1, 8, 21) OR vec_id >= 30 OR vec_id IS NULL")
    assert_rows_equal(
        find_nearest_neighbours(df, queries_df, k=2).drop("score"),
        [(1, 1, 2), (1, 2, 3), (8, 1, 1), (8, 2, 2), (21, 1, 1), (21, 2, 2)],
    )
    subset_df = df.filter("vec_id >= 8")
    assert_rows_equal(
        find_nearest_neighbours(
            subset_df, subset_df.filter("vec_id = 8"), bucket_rows=1
        ),
        [(8, 1, 21, 0.5**0.5), (8, 2, 20, -1.0)],
    )


@pytest.mark.parametrize("vectors", [[], [[1.0]]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    assert_rows_equal(find_nearest_neighbours(df, df), [])
