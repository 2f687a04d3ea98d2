"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reconflow.llm.arrays import (
    lengths_to_offsets,
    hash_uint64,
    parent_indices,
    concat_ranges,
    slices,
)

# Process texts in slices of about this many bytes so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Maps a character to its normalized code point, or to -1 if it is a word delimiter.
CharNormalizer = Callable[[str], int]


def blank_separated(character: str) -> int:
    """Treat only ASCII whitespace as a delimiter, and lowercase only A to Z."""
    if character in " \t\n\v\f\r":
        return -1
    return ord(character.lower() if character.isascii() else character)


def letters_and_digits(character: str) -> int:
    """Keep Unicode letters, marks and digits, lowercased; treat anything else as a delimiter."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else -1
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` column holds about ``target_bytes`` bytes."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, replacing nulls with '' and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw]


class WordBatch(NamedTuple):
    """The words of a batch of texts, in order. Offsets count code points within the text."""

    per_text: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    running_hash: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        offsets = lengths_to_offsets(self.length)[:-1]
        lengths = (
            self.length
            if prefix_length is None
            else np.minimum(self.length, prefix_length)
        )
        return hash_uint64(
            self.running_hash[offsets + lengths] - self.running_hash[offsets]
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every n-gram of ``size`` words within a text.

        A text with fewer words yields a single n-gram containing all of them.
        """
        hashes = self.hashes()
        remaining = np.repeat(np.cumsum(self.per_text), self.per_text) - np.arange(
            len(hashes)
        )
        combined = hashes.copy()
        for step, factor in enumerate(
            hash_uint64(np.arange(1, size, dtype=np.uint64)) | 1, start=1
        ):
            combined[:-step] += hashes[step:] * factor * (remaining[:-step] > step)
        ngram_counts = np.maximum(self.per_text - size + 1, self.per_text > 0)
        start_indices = concat_ranges(
            lengths_to_offsets(self.per_text)[:-1], ngram_counts
        )
        return start_indices, hash_uint64(combined[start_indices])


def split_words(texts: pa.Array, normalizer: CharNormalizer) -> WordBatch:
    """Tokenize each text into words. Null texts yield no words."""
    strings = to_python_strings(texts)
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in strings]))
    code_points = to_code_points("\n".join(strings) + "\n").astype(np.intp)
    lookup_table = np.bincount(code_points).astype(np.int32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [normalizer(chr(code)) for code in distinct_codes]
    normalized = lookup_table[code_points]
    is_word_char = normalized >= 0
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    start = boundaries[::2]
    length = boundaries[1::2] - boundaries[::2]
    positional_codes = (concat_ranges(0, length) << 32 | normalized[is_word_char]).view(
        np.uint64
    )
    running_hash = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hash_uint64(positional_codes))]
    )
    word_counts = np.diff(np.searchsorted(start, text_offsets))
    row = parent_indices(word_counts)
    return WordBatch(word_counts, row, start - text_offsets[row], length, running_hash)
