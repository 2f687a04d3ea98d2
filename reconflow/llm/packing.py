"""Pack tokenised documents into training windows using the minimum bin slack heuristic.

Each document is split into full windows and a remainder. The pieces are hash-partitioned into pools
of bounded size, and each pool is packed independently. A window starts with the pool's longest
piece. A bitset subset-sum over the remaining lengths finds the total that best fills the remaining
capacity, and backtracking recovers how many pieces of each length to use (Gupta and Ho, 1999;
Fleszar and Hindi, 2002). Token ids are computed once and shuffled once.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    struct,
)

from reconflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    to_binary,
)
from reconflow.llm.frames import (
    compute_num_blocks,
    broadcast_model,
    select_id_and_text,
    estimate_row_bytes,
)
from reconflow.llm.tokenizing import TextEncoder
from reconflow.llm.words import split_batches
from reconflow.session import get_num_compute_partitions

# Bytes of text to encode per batch; larger batches have a higher proportion of repeated words.
_ENCODING_BYTES = 4 << 20
# Maximum pools packed sequentially per task, so small pools do not require millions of partitions.
_POOLS_PER_TASK = 8


class PieceSlice(NamedTuple):
    """A slice of ``length`` tokens at offset ``skipped`` in the piece with index ``piece``."""

    piece: int
    skipped: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack documents into windows of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenised and terminated with ``end_id``, which ``doc_tokens`` includes. A
    piece stores ``length`` tokens from position ``start`` in ``ids``, as little-endian unsigned
    32-bit integers. It is placed at ``offset`` in window ``sequence_id``. Window ids are unique but
    not consecutive.

    If the best fill still leaves more than the fraction ``max_padding`` of a window empty, another
    piece is split to fill the gap; a value of 1 disables this. A pool holds about ``pool_bytes`` of
    text, and only its last window can exceed the padding limit.

    Null text is treated as empty, and so is one token long. Duplicate rows and rows with a null id
    are all packed. Pieces of equal length are taken in id order. Other columns are ignored; empty
    input yields no rows.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    texts = select_id_and_text(documents)
    encoder = broadcast_model(texts.sparkSession, TextEncoder(tokenizer_path))
    pieces = texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        lambda batches: _tokenize_and_chunk(batches, encoder.value, end_id, capacity),
        "doc_id long, repeat long, start long, doc_tokens long, ids binary",
    )
    n_pools = compute_num_blocks(texts, estimate_row_bytes(), pool_bytes)
    n_partitions = min(
        n_pools,
        max(
            get_num_compute_partitions(texts.sparkSession),
            -(-n_pools // _POOLS_PER_TASK),
        ),
    )
    with_pool = pieces.withColumn(
        "pool", pmod(F.hash("doc_id", "repeat", "start"), lit(n_pools))
    )
    by_pool = with_pool.repartitionById(n_partitions, "pool").groupBy("pool")
    return by_pool.applyInArrow(
        lambda pool: _pack_pool(pool, capacity, int(max_padding * capacity)),
        "doc_id long, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary",
    )


def assemble_windows(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Return one row per window, with padded ``ids`` and each piece's document id and length."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    windows = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return windows.select(
        "sequence_id",
        rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def fill_windows(
    lengths: Sequence[int], capacity: int, max_slack: int
) -> Iterator[list[PieceSlice]]:
    """Yield windows until every piece is packed. Lengths must be between 1 and ``capacity``."""
    unpacked = _UnpackedPieces()
    for piece_idx in reversed(range(len(lengths))):
        unpacked.put(PieceSlice(piece_idx, 0, lengths[piece_idx]))
    while unpacked.lengths:
        window = [unpacked.take(unpacked.lengths[-1])]
        fill_lengths = unpacked.closest_fill(capacity - window[0].length)
        window += map(unpacked.take, fill_lengths)
        slack = capacity - window[0].length - sum(fill_lengths)
        if slack > max_slack and unpacked.lengths:
            piece_idx, offset, length = unpacked.take(unpacked.lengths[-1])
            window.append(PieceSlice(piece_idx, offset, slack))
            unpacked.put(PieceSlice(piece_idx, offset + slack, length - slack))
        yield window


class _UnpackedPieces:
    """Pieces that have not been packed yet, indexed by length."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[PieceSlice]] = defaultdict(list)
        self.lengths: list[int] = []

    def put(self, piece_slice: PieceSlice) -> None:
        if not self.pieces[piece_slice.length]:
            insort(self.lengths, piece_slice.length)
        self.pieces[piece_slice.length].append(piece_slice)

    def take(self, length: int) -> PieceSlice:
        if len(self.pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self.pieces[length].pop()

    def closest_fill(self, capacity: int) -> list[int]:
        """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

        Bit ``s`` of ``gaps`` is set if some subset leaves a gap of ``s``. Long pieces are tried
        first, which saves the short ones for the gaps that only they can fill.
        """
        gaps, history = 1 << capacity, []
        for length in reversed(self.lengths[: bisect_right(self.lengths, capacity)]):
            history.append((length, gaps))
            n_copies = min(len(self.pieces[length]), capacity // length)
            batch_size = 1
            while n_copies > batch_size:
                gaps |= gaps >> batch_size * length
                n_copies = n_copies - batch_size
                batch_size = 2 * batch_size
            gaps |= gaps >> n_copies * length
            if gaps & 1:
                break
        gap_bit, selected_lengths = gaps & -gaps, []
        for length, previous_gaps in reversed(history):
            while not previous_gaps & gap_bit:
                gap_bit <<= length
                selected_lengths.append(length)
        return selected_lengths


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise and chunk each text. ``repeat`` salts duplicate ids to spread them across pools."""
    id_counts = Counter()
    for batch in split_batches(batches, _ENCODING_BYTES):
        occurrence = np.empty(batch.num_rows, np.int64)
        for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
            id_counts[doc_id] = occurrence[i] = id_counts[doc_id] + 1
        ids, doc_tokens = encoder.encode(batch["text"], end_id)
        n_pieces = -(-doc_tokens // capacity)
        row_idx = parent_indices(n_pieces)
        start = concat_ranges(0, n_pieces) * capacity
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "repeat": occurrence[row_idx],
                "start": start,
                "doc_tokens": doc_tokens[row_idx],
                "ids": to_binary(
                    ids, np.minimum(doc_tokens[row_idx] - start, capacity)
                ),
            }
        )


def _pack_pool(pool: pa.Table, capacity: int, max_slack: int) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    ids, piece_lengths = from_binary(pool["ids"], "<u4")
    windows = list(fill_windows(piece_lengths.tolist(), capacity, max_slack))
    piece_idx, slice_offsets, slice_lengths = np.array(
        [piece_slice for window in windows for piece_slice in window]
    ).T
    slice_counts = np.array([len(window) for window in windows])
    window_idx = parent_indices(slice_counts)
    packed_offsets = lengths_to_offsets(slice_lengths)[:-1]
    source_offsets = lengths_to_offsets(piece_lengths)[piece_idx] + slice_offsets
    packed_ids = np.concatenate(
        [ids[start : start + n] for start, n in zip(source_offsets, slice_lengths)]
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece_idx),
            "start": pool["start"].to_numpy()[piece_idx] + slice_offsets,
            "length": slice_lengths,
            "doc_tokens": pool["doc_tokens"].take(piece_idx),
            "sequence_id": pool["pool"][0].as_py() << 32 | window_idx,
            "offset": packed_offsets
            - packed_offsets[lengths_to_offsets(slice_counts)[window_idx]],
            "ids": to_binary(packed_ids, slice_lengths),
        }
    )
