import numpy as np
import pytest

from reconflow.llm import queries
from reconflow.llm.binary_codes import BinaryQuantizer
from reconflow.llm.embedding_dedup import find_near_duplicate_vectors
from reconflow.llm.vectors import normalize_rows
from tests import brute_force
from tests.llm.corpus import (
    pairwise_cosine_similarity,
    make_embeddings_df,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_dedup(vectors, threshold: float) -> list[tuple]:
    adjacency = pairwise_cosine_similarity(vectors) >= threshold
    components = brute_force.connected_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, min(members), i == min(members))
        for i, members in components.items()
    ]


def generate_vector_pairs(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    left, other = (
        normalize_rows(matrix)
        for matrix in np.random.default_rng(0).standard_normal((2, count, 64))
    )
    orthogonal = normalize_rows(
        other - left * (left * other).sum(axis=1, keepdims=True)
    )
    return left, cosine * left + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [-0.5, 0, 0.9])
def test_cosine_estimates_are_unbiased_with_calibrated_bounds(cosine):
    quantizer = BinaryQuantizer(64, seed=1)
    left, right = map(quantizer.encode, generate_vector_pairs(cosine, 2000))
    estimates = (quantizer.decode(left, 0)[0] * quantizer.decode(right, 1)[0]).sum(
        axis=1
    )
    assert estimates.mean() == pytest.approx(cosine, abs=0.006)
    within_one_stddev = quantizer.may_reach(
        left, right, cosine, deviations=1
    ).diagonal()
    assert within_one_stddev.mean() == pytest.approx(0.841, abs=0.03)


def test_bounds_keep_pairs_at_threshold_and_prune_unrelated_pairs():
    quantizer = BinaryQuantizer(64, seed=1)
    is_candidate = quantizer.may_reach(
        *map(quantizer.encode, generate_vector_pairs(0.9, 2000)), 0.9, deviations=5
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 2010


@pytest.mark.parametrize("dimension, tile_rows", [(64, 150), (3, 2048), (300, 2048)])
def test_near_duplicates_match_brute_force(spark, dimension, tile_rows):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_normal((900, dimension))
    vectors[:300] = vectors[0] + 0.3 * vectors[:300]
    for i in range(301, 400):
        vectors[i] = 0.91 * vectors[i - 1] + 0.41 * vectors[i]
    vectors[400:450] = vectors[rng.integers(400, size=50)]
    rng.shuffle(vectors)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), 0.9, 1e-7, tile_rows=tile_rows
    )
    assert_rows_equal(result_df, brute_force_dedup(vectors, 0.9))


def test_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1200, 64))
    centroids = np.repeat([vectors[0], vectors[0] + 0.4 * vectors[1]], 400, axis=0)
    vectors[:800] = centroids + rng.uniform(0, 0.27, (800, 1)) * vectors[:800]
    vectors[800:830] = vectors[5]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), 0.9, 1e-7, tile_rows=200, sample_rows=99
    )
    assert_rows_equal(result_df, brute_force_dedup(vectors, 0.9))


def test_query_handles_edge_case_rows(spark, tmp_path):
    invalid = make_invalid_vectors(2) * 2
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e299],
        [0.0, 1.0],
        [0.0, 1.0],
        *invalid,
    ]
    df = make_embeddings_df(
        spark, vectors, [5, 5, 4, 3, 2, None, *range(10, 10 + len(invalid))]
    )
    with_conflicting_columns(df, "code", "n_links", "kept").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    duplicates = [(5, 3, 3, False), (5, 3, 3, False), (4, 3, 3, False), (3, 3, 3, True)]
    singletons = [
        (id_, 0, id_, True) for id_ in (2, None, *range(10, 10 + len(invalid)))
    ]
    assert_rows_equal(
        queries.embedding_components(spark, str(tmp_path)), duplicates + singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicate_vectors(make_embeddings_df(spark, [])), [])
