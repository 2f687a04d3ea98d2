import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reconflow.llm import merge_dropout, queries
from reconflow.llm.arrays import hash_uint64, prefetch
from reconflow.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_parquet_as_dict,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_multiset, get_explain_output, sample_dir

MODEL_PATH = get_tokenizer_path(queries.PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = merge_dropout.SentencePieceModel(MODEL_PATH)
FRAGMENTS = [
    "the",
    "in",
    "tion",
    "e",
    " ",
    " " * 40,
    "a" * 40,
    "=" * 30,
    "\n",
    "é",
    "中",
    "🧪",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)


def encode(texts: list, dropout: float, key: int = 0) -> list:
    keys = np.full(len(texts), key, np.uint64)
    return MODEL.encode(pa.array(texts, pa.string()), keys, dropout).to_pylist()


def brute_force_encode(text: str, dropout: float, key: int) -> list[int]:
    """Encode with BPE-dropout, rescanning the whole text for the top-scoring merge at each step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    skipped = set()
    while True:
        pairs = [
            (-REFERENCE_TOKENIZER.get_score(piece), start, piece, i)
            for i, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece := REFERENCE_TOKENIZER.piece_to_id(left + right)) > 258
            and (start, piece) not in skipped
        ]
        if not pairs:
            break
        _, start, piece, i = min(pairs)
        if (
            int(hash_uint64(np.uint64([key + start + (piece << 32)]))[0])
            < dropout * 2**64
        ):
            skipped.add((start, piece))
        else:
            symbols[i : i + 2] = [(start, REFERENCE_TOKENIZER.id_to_piece(piece))]
    tokens = [
        (REFERENCE_TOKENIZER.piece_to_id(symbol), symbol) for _, symbol in symbols
    ]
    return [
        id_
        for piece, raw in tokens
        for id_ in ([piece] if piece else (3 + b for b in raw.encode()))
    ]


def test_zero_dropout_matches_sentencepiece():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " " * 999,
        "ab" * 5000,
        *read_parquet_as_dict(sample_dir("sf0.001"), "documents")["text"],
    ]
    assert encode(texts, 0) == REFERENCE_TOKENIZER.encode(texts)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(TEXTS, min_size=1, max_size=3),
    st.sampled_from([0, 0.1, 0.5, 1]),
    st.integers(0, 2**62),
)
def test_batch_encoding_matches_brute_force(texts, dropout, key):
    assert encode(texts, dropout, key) == [
        brute_force_encode(text, dropout, key) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.text() | st.text("▁ a"), st.floats(0, 1))
def test_arbitrary_text_round_trips(text, dropout):
    (ids,) = encode([text], dropout)
    assert (
        MODEL.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py()
        == text
        == REFERENCE_TOKENIZER.decode(ids)
    )


def test_token_count_increases_with_dropout():
    text = generate_text(0, 500)
    token_counts = [len(encode([text], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]
    assert (
        token_counts == sorted(set(token_counts)) and token_counts[-1] == len(text) + 1
    )


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(spark):
    df = make_documents_df(spark, [generate_text(0, 200)] * 5, [1, 1, 2, None, None])

    def sample_segmentations(input_df, seed):
        return to_multiset(
            merge_dropout.encode_pieces(input_df, MODEL_PATH, seed=seed).select("ids")
        )

    baseline = sample_segmentations(df, 0)
    assert sorted(baseline.values()) == [1, 2, 2] and baseline == sample_segmentations(
        df.repartition(3), 0
    )
    assert not baseline & sample_segmentations(df, 1)


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000), "=" * 50_000]
    df = with_conflicting_columns(make_documents_df(spark, texts), "ids", "decoded")
    decoded_df = merge_dropout.decode_pieces(
        merge_dropout.encode_pieces(df, MODEL_PATH), MODEL_PATH, "decoded"
    )
    assert_rows_equal(decoded_df.select("doc_id", "decoded"), list(enumerate(texts)))
    assert_rows_equal(
        merge_dropout.encode_pieces(make_documents_df(spark, []), MODEL_PATH), []
    )
    with pytest.raises(ValueError):
        merge_dropout.encode_pieces(df, MODEL_PATH, dropout=1.5)


def test_decode_skips_special_and_invalid_token_ids():
    ids = [
        1,
        *REFERENCE_TOKENIZER.encode("ok"),
        None,
        -5,
        10**6,
        REFERENCE_TOKENIZER.piece_to_id("<0xFF>"),
        2,
    ]
    assert MODEL.decode(pa.array([ids, None, []])).to_pylist() == ["ok�", None, ""]


def test_query_encodes_once_and_is_lossless(spark, sample):
    pieces_df = queries.sampled_pieces(spark, sample)
    assert get_explain_output(pieces_df).count("piece_ids(") == 1
    assert_rows_equal(pieces_df.groupBy("lossless").count(), [(True, 1000)])


@pytest.mark.parametrize("in_memory", [1, 1 << 20])
def test_prefetch_consumes_all_input_before_yielding(in_memory):
    texts = pa.array(["a", None, "é"])
    ids = pa.array([[1], None, [2, 3]])
    batches = [[texts[:1], ids[:1]], [texts[1:], ids[1:]]]
    batch_iter = iter(batches)
    prefetched = prefetch(batch_iter, in_memory)
    assert next(prefetched) == batches[0] and next(batch_iter, None) is None
    assert list(prefetched) == batches[1:] and not list(prefetch([]))
