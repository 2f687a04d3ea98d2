import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reconflow.llm import packing, queries
from reconflow.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_as_dict,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    to_multiset,
    get_explain_output,
    collect_records,
)

VOCABULARY_PATH = get_tokenizer_path(queries.WORD_VOCABULARY_FILE)


def encode_with_reference_tokenizer(
    texts: list, path: str = VOCABULARY_PATH
) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def window_sizes(pieces: list[dict]) -> list[int]:
    """Return the token count of each window, asserting that its pieces are contiguous."""
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(windows[piece["sequence_id"]])
        windows[piece["sequence_id"]].append(piece["length"])
    return list(map(sum, windows.values()))


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500), "e ́ a b\x1cc\x85d", "w" * 3000]
    encoder = TextEncoder(get_tokenizer_path(name), memory_bytes=2000)
    expected = encode_with_reference_tokenizer(texts, get_tokenizer_path(name))
    for _ in range(2):
        ids, lengths = encoder.encode(pa.array(texts), end_id=2)
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_window_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for window in packing.fill_windows(lengths, capacity=30, max_slack=30):
        longest, *others = sorted(remaining.elements(), reverse=True)
        totals = {
            longest + sum(c)
            for n in range(len(others) + 1)
            for c in combinations(others, n)
        }
        assert sum(segment.length for segment in window) == max(
            total for total in totals if total <= 30
        )
        remaining.subtract(segment.length for segment in window)
    assert not any(remaining.values())


def test_splits_poorly_fitting_pieces_to_fill_windows():
    windows = list(packing.fill_windows([60] * 10, capacity=100, max_slack=2))
    assert [sum(segment.length for segment in window) for window in windows] == [
        100
    ] * 6
    for piece in range(10):
        segments = sorted(
            segment[1:]
            for window in windows
            for segment in window
            if segment.piece == piece
        )
        assert [start for start, _ in segments] + [60] == [
            0,
            *accumulate(n for _, n in segments),
        ]


def test_packing_preserves_all_tokens_of_edge_case_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(80)),
        *[generate_text(1, 25)] * 40,
    ]
    ids = [*range(len(texts) - 40), *[500] * 38, None, None]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "pool", "ids", "offset"
    )
    packed_df = packing.pack_documents(
        docs_df, VOCABULARY_PATH, 2, capacity=64, pool_bytes=40_000
    )
    pieces = collect_records(packed_df)
    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], piece["start"] + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece["ids"], "<u4").tolist())
    )
    assert actual == Counter(
        (doc_id, len(tokens), i, token)
        for doc_id, tokens in zip(ids, encode_with_reference_tokenizer(texts))
        for i, token in enumerate(tokens)
    )
    sizes = window_sizes(pieces)
    pools = {piece["sequence_id"] >> 32 for piece in pieces}
    assert max(sizes) == 64 and sum(size < 63 for size in sizes) <= len(pools)
    assert (
        len({piece["sequence_id"] >> 32 for piece in pieces if piece["doc_id"] == 500})
        > 2
    )


def test_windows_are_assembled_in_order_and_padded(spark):
    texts = ["one two three", "four"]
    pieces_df = packing.pack_documents(
        make_documents_df(spark, texts), VOCABULARY_PATH, 2, capacity=8
    )
    padded = np.array(
        [*sum(encode_with_reference_tokenizer(texts), []), 777, 777], "<u4"
    ).tobytes()
    assert_rows_equal(
        packing.assemble_windows(pieces_df, 777, 8), [(0, padded, [0, 1], [4, 2])]
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [generate_text(n, n % 9) for n in range(60)])
    baseline, repartitioned, empty = (
        to_multiset(
            packing.pack_documents(
                input_df, VOCABULARY_PATH, 2, capacity=32, pool_bytes=8000
            )
        )
        for input_df in (docs_df, docs_df.repartition(3), docs_df.limit(0))
    )
    assert baseline == repartitioned and not empty


def test_packs_multiple_pools_per_partition_with_single_shuffle(spark):
    docs_df = make_documents_df(spark, [generate_text(n, 20) for n in range(600)])
    packed_df = packing.pack_documents(
        docs_df, VOCABULARY_PATH, 2, capacity=64, pool_bytes=2000
    )
    pools = {piece["sequence_id"] >> 32 for piece in collect_records(packed_df)}
    assert len(pools) > 6 * packed_df.rdd.getNumPartitions()
    assert get_explain_output(packed_df.select("ids")).count("Exchange") == 1


def test_query_packs_sample_into_minimum_number_of_windows(spark, sample):
    expected = encode_with_reference_tokenizer(
        read_parquet_as_dict(sample, "documents")["text"]
    )
    pieces = collect_records(queries.packed_pieces(spark, sample))
    for piece in pieces:
        tokens = expected[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(tokens, "<u4"))
    sizes = window_sizes(pieces)
    total = sum(map(len, expected))
    assert (sum(sizes), max(sizes), len(sizes)) == (total, 4096, -(-total // 4096))
