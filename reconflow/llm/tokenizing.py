"""Text encoding with a ``tokenizers`` file, caching the token ids of each distinct word."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reconflow.llm.arrays import lengths_to_offsets, from_binary, to_binary
from reconflow.llm.words import to_python_strings

# Matches a Latin letter followed by punctuation. Apostrophes and special-token brackets are
# excluded because they can be part of the same token as the letters.
_LETTER_AND_PUNCTUATION = "([A-Za-zß-öø-ÿ])([!-&(-/:;?])"
_PROBE_TEXT = "\tNew\nYork,\r\n\v it's\f42%  (café)... a-b/c?! "
_WORDS_PER_TEXT = 100


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read at construction, so executors do not need a copy. If the tokenizer
    marks word ends and discards whitespace, texts are encoded word by word using a cache of about
    ``memory_bytes``. Broadcast the encoder to reuse the cache across tasks. If ``plain_specials``
    is set, special token strings are encoded as ordinary text.
    """

    def __init__(
        self, path: str, plain_specials: bool = False, memory_bytes: int = 48 << 20
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        self._memory_bytes = memory_bytes
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text lengths, with ``end_id`` appended to each text."""
        texts = texts.fill_null("").cast(pa.string())
        encoded = (
            self._by_words(texts) if self._works_by_words else self._by_library(texts)
        )
        ids, lengths = from_binary(encoded, "<u4")
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_end_ids(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items()
        return np.array(
            [id_ for token, id_ in vocabulary if suffix and token.endswith(suffix)]
        )

    @cached_property
    def _works_by_words(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return len(self._word_end_ids) > 0 and self._by_words(
            probe
        ) == self._by_library(probe)

    def _by_library(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary ids, in small batches to limit the tokenizer's memory use."""
        strings = to_python_strings(texts)
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(strings), 64):
            encodings = self._tokenizer.encode_batch_fast(
                strings[start : start + 64], False, False
            )
            ids = [encoding.ids for encoding in encodings]
            chunks.append(
                to_binary(np.fromiter(chain(*ids), "<u4"), list(map(len, ids)))
            )
        return pa.concat_arrays(chunks)

    def _by_words(self, texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(texts, _LETTER_AND_PUNCTUATION, r"\1 \2")
        words = pc.ascii_split_whitespace(spaced)
        dict_array = words.flatten().dictionary_encode()
        ids, lengths = from_binary(
            self._recall(dict_array.dictionary).take(dict_array.indices), "<u4"
        )
        return to_binary(
            ids, np.diff(lengths_to_offsets(lengths)[words.offsets.to_numpy()])
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words in the cache, encoding any cache misses."""
        positions = pc.index_in(self._known_words, words)
        hit_idx = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_idx] = False
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_idx = np.flatnonzero(is_miss & is_alpha)
        other_idx = np.flatnonzero(is_miss & ~is_alpha)
        new_words = words.take(alpha_idx), words.take(other_idx)
        new_ids = self._plain_word_ids(new_words[0]), self._by_library(new_words[1])
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), *new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < self._memory_bytes:
            self._known_words = pa.concat_arrays([self._known_words, *new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, alpha_idx, other_idx])))

    def _plain_word_ids(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in concatenated batches, as each has one end-of-word token."""
        offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_TEXT), len(words)
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        ids, _ = from_binary(self._by_library(joined), "<u4")
        ends = np.flatnonzero(np.isin(ids, self._word_end_ids))
        if len(ends) != len(words):
            return self._by_library(words)
        return to_binary(ids, np.diff(ends, prepend=-1))
