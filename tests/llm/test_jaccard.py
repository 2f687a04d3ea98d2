from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reconflow.llm import jaccard, queries
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_as_dict,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sample_dir


def brute_force_dedup(texts: list, shingle_size: int, threshold: str) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    components = brute_force.connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), min(members)) for i, members in components.items()
    ]


def generate_near_duplicates(num_clusters: int, num_copies: int) -> list[str]:
    """Generate texts with cumulative word edits so that similarities straddle any threshold."""
    rng, texts = Random(0), []
    for cluster in range(num_clusters):
        members = [
            (
                generate_text(0, 12) + " " + generate_text(cluster, 10 + 25 * cluster)
            ).split()
        ]
        for _ in range(num_copies):
            words = list(rng.choice(members))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(2)] = rng.choice(
                    [[], ["Ba"], [str(rng.random())]]
                )
            members.append(words)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, threshold, limits",
    [
        (3, "0.9", {}),
        (5, "0.8", {"block_bytes": 9000, "task_shingles": 300}),
        (1, "0.93", {"orders": 6, "task_shingles": 150}),
        (2, "1", {"orders": 1}),
    ],
)
def test_components_match_brute_force(spark, size, threshold, limits):
    texts = (
        generate_near_duplicates(4, 60)
        + 2 * EDGE_CASE_TEXTS
        + ["a b", "A\v B", "É", "é"]
    )
    result_df = jaccard.jaccard_components(
        make_documents_df(spark, texts), size, float(threshold), **limits
    )
    expected = brute_force_dedup(texts, size, threshold)
    assert 10 < len({component for *_, component in expected}) < len(texts) - 20
    assert_rows_equal(result_df, expected)


def test_query_matches_brute_force_on_sample(spark):
    data_dir = sample_dir("sf0.001")
    expected = brute_force_dedup(
        read_parquet_as_dict(data_dir, "documents")["text"], 3, "0.9"
    )
    assert_rows_equal(queries.shingle_components(spark, data_dir), expected)


def test_handles_threshold_boundary_long_texts_and_null_or_duplicate_ids(spark):
    ten_words = " ".join("abcdefghij")
    long_text = " ".join(map(str, range(150_000)))
    rows = [
        (1, ten_words),
        (2, ten_words[:-2]),
        (3, ten_words[4:]),
        (4, long_text),
        (5, f"{long_text} x"),
        (6, long_text[:500_000]),
    ]
    rows += [
        (None, ten_words),
        (1, ten_words),
        (7, "other"),
        (7, ten_words),
        (8, "other"),
    ]
    conflicting_df = with_conflicting_columns(
        make_documents_df(spark, *reversed(list(zip(*rows)))), "block", "component_id"
    )
    result_df = jaccard.jaccard_components(conflicting_df, 1, 0.9).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        result_df,
        [
            (1, 1),
            (2, 1),
            (3, 3),
            (4, 4),
            (5, 4),
            (6, 6),
            (None, None),
            (7, 1),
            (7, 1),
            (8, 1),
        ],
    )


def test_additional_prefix_orderings_prune_more_candidates():
    shingle_sets = [[0, *range(100 * i + 1, 100 * i + 50)] for i in range(200)]
    tile = pa.table({"shared": shingle_sets, "n_shingles": [50] * len(shingle_sets)})
    join = jaccard._PrefixJoin(tile, Fraction(9, 10), orders=3)
    candidates = join.candidates(0)[1:]
    overlap_masks = [
        prefixes.overlaps(0, candidates, join.scratch) > 0 for prefixes in join.prefixes
    ]
    assert (
        overlap_masks[0].sum() == 199
        and np.logical_and.reduce(overlap_masks).sum() < 20
    )


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    df = make_documents_df(
        spark,
        [f"{text} x", text, text, None, "", generate_text(2, 200)],
        [5, 3, 3, 4, 4, 9],
    )
    conflicting_df = with_conflicting_columns(df, "rank", "component_id")
    deduped_df = jaccard.drop_near_duplicates(conflicting_df)
    assert deduped_df.columns == conflicting_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(3, text), (4, None), (4, ""), (9, generate_text(2, 200))],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert_rows_equal(jaccard.jaccard_components(make_documents_df(spark, [])), [])
    with pytest.raises(ValueError):
        jaccard.jaccard_components(make_documents_df(spark, []), threshold=0)
