import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from reconflow.llm import queries
from reconflow.llm.sharding import (
    Shard,
    assign_shards,
    compute_placement,
    build_uniform_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    to_multiset,
    get_explain_output,
    collect_records,
)

TREE = build_uniform_tree(12, shards_per_rack=2, racks_per_region=2)


def get_shard_moves(spark, old_tree: list[Shard], new_tree: list[Shard]) -> list[tuple]:
    placements_df = spark.range(6000).select(
        compute_placement("id", old_tree).alias("a"), compute_placement("id", new_tree)
    )
    return [
        (old, new) for old, new in to_multiset(placements_df).elements() if old != new
    ]


def test_shard_row_counts_are_proportional_to_weights(spark):
    tree = [replace(leaf, weight=leaf.shard % 5) for leaf in TREE]
    counts = Counter(
        to_multiset(spark.range(84_000).select(compute_placement("id", tree)["shard"]))
    )
    for leaf in tree:
        assert counts[leaf.shard,] == pytest.approx(4000 * leaf.weight, rel=0.06)


def test_distributes_rows_evenly_across_thousands_of_shards(spark):
    tree = build_uniform_tree(4096, shards_per_rack=16, racks_per_region=16)
    placements_df = spark.range(200_000).select(
        compute_placement("id", tree).alias("place")
    )
    counts = {
        tuple(placement): count
        for placement, count in placements_df.groupBy("place").count().collect()
    }
    assert set(counts) == {(leaf.region, leaf.rack, leaf.shard) for leaf in tree}
    assert 15 < min(counts.values()) and max(counts.values()) < 90


def test_adding_region_moves_rows_only_to_new_region(spark):
    moves = get_shard_moves(spark, TREE, [*reversed(TREE), Shard("new", "rack", 12)])
    assert {new for _, new in moves} == {("new", "rack", 12)}
    assert len(moves) == pytest.approx(6000 / 13, rel=0.15)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_tree = [replace(TREE[0], weight=3), *TREE[1:]]
    target_subtrees = {
        next(b for a, b in zip(*move) if a != b)
        for move in get_shard_moves(spark, TREE, reweighted_tree)
    }
    assert target_subtrees == {"region-0", "rack-0", 0}


def test_slots_are_contiguous_with_null_key_skew_and_duplicate_rows(spark):
    ids = [*range(100), *[None] * 60, *[7] * 20]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 30, ids),
        "SHARD",
        "slot",
        "part",
        "draw",
    )
    sharded_df = assign_shards(docs_df, "doc_id", TREE)
    assert (
        sharded_df.columns == "doc_id text part draw a.b region rack shard slot".split()
    )
    assert to_multiset(
        assign_shards(docs_df.repartition(5), "doc_id", TREE)
    ) == to_multiset(sharded_df)
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in collect_records(sharded_df):
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_doc[row["doc_id"]].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == 180 and {
        len(shards) for shards in shards_by_doc.values()
    } == {1}
    assert "SinglePartition" not in get_explain_output(sharded_df)
    assert_rows_equal(assign_shards(docs_df.limit(0), "doc_id", TREE), [])


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_shard_weights(spark, weights):
    with pytest.raises(ValueError):
        compute_placement(
            "id",
            [Shard("a", "b", shard, weight) for shard, weight in enumerate(weights)],
        )


def test_query_reports_size_and_checksum_and_rebalances_to_new_shard(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 100, "é" * 1_000_000]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_records(queries.document_shards(spark, str(tmp_path)))
    for row in rows:
        text_bytes = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
    assert len(rows) == len(texts) and {row["shard"] for row in rows} == set(range(40))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {40}
