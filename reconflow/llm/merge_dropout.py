"""SentencePiece BPE encoding with seeded BPE-dropout, and lossless decoding.

A text starts as single characters, and a priority queue holds every adjacent pair that forms a
piece, ordered by highest score and then leftmost position. Each step pops the top pair and, unless
dropout skips it, merges it and enqueues the two new adjacent pairs (Provilkov et al., ACL 2020).
Dropout is decided by a hash of the seed, row key, position and piece. Each seed therefore gives a
different segmentation, which is deterministic across task retries and repartitioning.

No merge can span two characters that are never adjacent within a piece. The text is split at those
boundaries into short segments, whose queues are processed together with vectorised operations.
"""

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from reconflow.functions.columns import ColumnOrName, bind_once
from reconflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    from_list_array,
    hash_uint64,
    concat_ranges,
    prefetch,
    slices,
    to_binary,
    to_list_array,
)
from reconflow.llm.frames import broadcast_model
from reconflow.llm.words import to_code_points, to_python_strings, text_slices

# The character that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# A queue entry packs a piece's rank above this many position bits. Segments whose positions do not
# fit are rare, and are processed individually with a heap.
_POSITION_BITS = 6
_NO_ENTRY = np.int32(1 << 30)
_SLOT_BITS = 20
_PROBE_TEXT = (
    " Two  spaces, a\ttab, ﬁne 42 ünïcode \U0001f9ea and internationalisation\n"
)


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Encode each full ``text`` into piece ``ids``, skipping merges with probability ``dropout``.

    With a dropout of 0 the ids match the SentencePiece library's, except that a literal U+2581 is
    encoded as bytes; the library treats it as a space, which is lossy. The model must be a BPE
    model with byte fallback and no normalisation, since no other kind decodes losslessly.

    Null text yields null and empty text yields an empty array. Rows with the same text and key
    (including a null key) get the same ids. All rows are preserved, and any existing ``ids`` column
    is replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = broadcast_model(documents.sparkSession, SentencePieceModel(model_path))

    @arrow_udf("array<int>")
    def piece_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chunks = (
            (texts[span], keys[span])
            for texts, keys in batches
            for span in text_slices(texts, 1 << 20)
        )
        for texts, keys in prefetch(chunks):
            yield model.value.encode(texts, keys.to_numpy().view(np.uint64), dropout)

    # Spark would fuse a bare UDF call with a downstream decoder and run the encoder twice.
    ids = bind_once(piece_ids("text", xxhash64(lit(seed), key)), lambda x: x)
    return documents.withColumn("ids", ids)


def decode_pieces(encoded: DataFrame, model_path: str, into: str = "text") -> DataFrame:
    """Decode each row's ``ids`` to text in the column ``into``, replacing it if it exists.

    A null array yields null. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes become U+FFFD. All rows are preserved.
    """
    model = broadcast_model(encoded.sparkSession, SentencePieceModel(model_path))

    def split_id_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for ids in batches:
            for span in slices(
                ids.value_lengths().fill_null(0).to_numpy() + 1, 1 << 18
            ):
                yield [ids[span]]

    @arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for (ids,) in prefetch(split_id_batches(batches)):
            yield model.value.decode(ids)

    return encoded.withColumn(into, piece_text("ids"))


class SentencePieceModel:
    """A model's pieces and merges as arrays. The unused id ``size`` is the "no piece" sentinel."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self.size = processor.vocab_size()
        self.byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_
            for id_ in range(self.size)
            if not any(check(id_) for check in special_checks)
        }
        self.prefix = (
            " " if processor.encode("a", out_type=str)[0].startswith(SPACE_MARK) else ""
        )
        self.characters = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        }

        surfaces = {id_: piece.encode() for piece, id_ in vocab.items()}
        surfaces |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(id_, b"") for id_ in range(self.size + 1)]
        )
        scores = np.array([processor.get_score(id_) for id_ in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.entry = np.append(rank << _POSITION_BITS, _NO_ENTRY).astype(np.int32)

        # Characters that are adjacent within some piece map to "no piece" unless they form one.
        pairs = {(p[i - 1], p[i]): self.size for p in vocab for i in range(1, len(p))}
        pairs |= {
            (p[:i], p[i:]): id_ for p, id_ in vocab.items() for i in range(1, len(p))
        }
        valid_pairs = [(a, b) for a, b in pairs if a in vocab and b in vocab]
        self.pairs = np.array(
            [(vocab[a], vocab[b], pairs[a, b]) for a, b in valid_pairs]
        )
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0)
        if probe_ids[0].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and without normalisation"
            )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        prefixed_texts = [
            self.prefix + text if text else "" for text in to_python_strings(texts)
        ]
        lengths = np.array([len(text) for text in prefixed_texts])
        code_points = to_code_points("".join(prefixed_texts))
        text_offsets = lengths_to_offsets(lengths)
        symbols = self._character_ids[code_points]
        unknown_idx = np.flatnonzero(symbols == self.size)
        sampler = _Dice(
            np.repeat(keys, lengths) + concat_ranges(0, lengths).view(np.uint64),
            dropout,
        )

        is_boundary = np.ones(len(symbols) + 1, bool)
        merged_ids = self._merged(symbols[:-1], symbols[1:], missing=-1)
        is_boundary[1:-1], is_boundary[text_offsets] = merged_ids < 0, True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        widths = np.diff(boundaries)
        for width in np.flatnonzero(np.bincount(widths)[2:]) + 2:
            if width <= 1 << _POSITION_BITS:
                self._merge_together(
                    symbols, merged_ids, starts[widths == width], width, sampler
                )
            else:
                for start in starts[widths == width]:
                    self._merge_alone(symbols, start, width, sampler)

        fallback_bytes = [chr(code).encode() for code in code_points[unknown_idx]]
        counts = (symbols >= 0).astype(np.intp)
        counts[unknown_idx] = [len(raw) for raw in fallback_bytes]
        ids = np.repeat(symbols, counts)
        ids[ids == self.size] = self.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return to_list_array(
            ids, np.diff(lengths_to_offsets(counts)[text_offsets]), texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, lengths = from_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(np.int32)
        raw, byte_lengths = from_binary(self.surfaces.take(ids), "u1")
        joined = to_binary(
            raw, np.diff(lengths_to_offsets(byte_lengths)[lengths_to_offsets(lengths)])
        )
        texts = pa.array(
            [text.removeprefix(self.prefix) for text in to_python_strings(joined)],
            pa.string(),
        )
        return pc.if_else(id_lists.is_null(), None, texts)

    def _merge_together(
        self,
        symbols: np.ndarray,
        merged_ids: np.ndarray,
        starts: np.ndarray,
        width: int,
        sampler: "_Dice",
    ) -> None:
        """Apply merges in place to a batch of equal-length segments, setting consumed symbols to -1.

        Each segment is one column of a grid, padded above and below with a "no piece" row. Each
        cell has a queue entry for the pair starting there, so a column's minimum is its next merge.
        """
        n_segments = len(starts)
        symbol_idx = starts + np.arange(width)[:, None]
        grid = np.full((width + 2) * n_segments, self.size, np.int32)
        candidate_ids = grid.copy()
        grid[n_segments:-n_segments] = symbols[symbol_idx].ravel()
        candidate_ids[n_segments : -2 * n_segments] = merged_ids[
            symbol_idx[:-1]
        ].ravel()
        positions = np.repeat(
            np.arange(-1, width + 1, dtype=np.int32).clip(0), n_segments
        )
        queue = self.entry[candidate_ids] | positions
        prev_idx = np.arange(len(grid)) - n_segments
        next_idx = np.arange(len(grid)) + n_segments
        while True:
            top = (
                queue[n_segments : -2 * n_segments].reshape(-1, n_segments).min(axis=0)
            )
            active_segments = np.flatnonzero(top < _NO_ENTRY)
            if not len(active_segments):
                break
            position = (top[active_segments] & (1 << _POSITION_BITS) - 1).astype(
                np.intp
            )
            left = (position + 1) * n_segments + active_segments
            queue[left] = _NO_ENTRY
            left = left[
                sampler.allow(starts[active_segments] + position, candidate_ids[left])
            ]
            right = next_idx[left]
            following = next_idx[right]
            preceding = prev_idx[left]
            piece = candidate_ids[left]
            grid[left], grid[right], queue[right] = piece, -1, _NO_ENTRY
            next_idx[left], prev_idx[following] = following, left
            for first, second in (preceding, left), (left, following):
                candidate_ids[first] = new_ids = self._merged(
                    grid[first], grid[second], missing=self.size
                )
                queue[first] = self.entry[new_ids] | positions[first]
        symbols[symbol_idx] = grid[n_segments:-n_segments].reshape(width, n_segments)

    def _merge_alone(
        self, symbols: np.ndarray, start: int, width: int, sampler: "_Dice"
    ) -> None:
        """Apply merges in place to a single long segment, using a heap."""
        segment = [*symbols[start : start + width].tolist(), self.size]
        prev_idx = list(range(-1, width))
        next_idx = list(range(1, width + 2))
        queue = []

        def enqueue_pair(left: int, right: int) -> None:
            if merge := self._pieces_by_pair.get((segment[left], segment[right])):
                heapq.heappush(
                    queue, (merge[0], left, segment[left], segment[right], merge[1])
                )

        for left in range(width - 1):
            enqueue_pair(left, left + 1)
        while queue:
            _, left, *pair, piece = heapq.heappop(queue)
            right = next_idx[left]
            is_current = [segment[left], segment[right]] == pair
            if is_current and sampler.allow([start + left], np.array([piece]))[0]:
                segment[left], segment[right] = piece, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                enqueue_pair(prev_idx[left], left)
                enqueue_pair(left, next_idx[left])
        symbols[start : start + width] = segment[:-1]

    def _merged(self, left: np.ndarray, right: np.ndarray, missing: int) -> np.ndarray:
        """Look up each pair's merged id by hash, falling back to binary search on collisions."""
        keys, values, slots = self._pair_table
        lookup_keys = self._pair_keys(left, right)
        idx = slots[self._slots(lookup_keys)].astype(np.intp)
        collisions = np.flatnonzero(idx < 0)
        idx[collisions] = np.searchsorted(keys, lookup_keys[collisions]).clip(
            max=len(keys) - 1
        )
        return np.where(keys[idx] == lookup_keys, values[idx], np.int32(missing))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.size + 1) + right

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _SLOT_BITS).view(np.int64)

    @cached_property
    def _pair_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, order = np.unique(self._pair_keys(*self.pairs.T[:2]), return_index=True)
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        key_slots = self._slots(keys)
        slots[key_slots] = np.where(
            np.bincount(key_slots)[key_slots] > 1, -1, np.arange(len(keys))
        )
        return keys, self.pairs[order, 2].astype(np.int32), slots

    @cached_property
    def _pieces_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        merges = self.pairs[self.pairs[:, 2] < self.size].tolist()
        return {
            (left, right): (int(self.entry[id_]), id_) for left, right, id_ in merges
        }

    @cached_property
    def _character_ids(self) -> np.ndarray:
        table = np.full(0x110000, self.size, np.int32)
        table[list(self.characters)] = list(self.characters.values())
        return table


class _Dice:
    """Deterministic dropout sampler that accepts or skips each merge using a keyed hash."""

    def __init__(self, keyed_positions: np.ndarray, dropout: float):
        self._keyed_positions = keyed_positions
        self._cutoff = int(dropout * 2**53)

    def allow(self, positions: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        merge_keys = self._keyed_positions[positions] + (
            piece_ids.astype(np.uint64) << 32
        )
        return hash_uint64(merge_keys) >> 11 >= self._cutoff
