"""Detect license text in documents using fingerprinting and banded local alignment.

Each template's word trigrams are winnowed to fingerprints (Schleimer et al., SIGMOD 2003) and
stored in an inverted index. Every document trigram is looked up, so any six-word passage shared
with a template is guaranteed to produce a hit. Hits that imply a similar template start position
form a candidate. A local alignment in a band around those hits then determines the template's
coverage and location. The index is small enough to broadcast, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from reconflow.llm.arrays import HashIndex, lengths_to_offsets, concat_ranges
from reconflow.llm.frames import broadcast_model
from reconflow.llm.license_templates import LicenseTemplate, get_common_templates
from reconflow.llm.words import WordBatch, letters_and_digits, split_words, text_slices

NGRAM_SIZE = 3
WINNOWING_WINDOW = 4
# Shorter templates are essentially license names where every word matters; they must match exactly.
MIN_FUZZY_WORDS = 12
# Templates are broadcast to every executor, so cap their total size.
MAX_TEMPLATE_CHARACTERS = 20_000_000

_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Minimum fraction of fingerprints in the covered part of a template that must match despite edits.
_MIN_HIT_RATIO = 0.2

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("coverage", pa.float64()),
            ("matched_words", pa.int32()),
            *_SPAN_TYPE,
            ("spans", pa.list_(_SPAN_TYPE)),
        ]
    )
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.5,
    band: int = 24,
) -> DataFrame:
    """Add a ``license_matches`` column of templates found anywhere in ``text``, sorted by position.

    Each match includes ``license``, ``matched_words`` and ``coverage`` (the fraction of template
    words matched, at least ``min_coverage``). ``spans`` lists the word-for-word matching ranges,
    and ``start`` and ``end`` give their overall range. Offsets are in code points and
    end-exclusive. Case, punctuation and whitespace are ignored, and up to ``band`` consecutive
    words may be inserted or deleted. When matches mostly overlap, the best one is kept, with ties
    broken by template order.

    Null or empty texts have no matches. All rows are preserved, including duplicates. An existing
    ``license_matches`` column is overwritten.
    """
    templates = get_common_templates() if templates is None else templates
    broadcast_index = broadcast_model(
        documents.sparkSession, TemplateIndex(templates, min_coverage, band)
    )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def license_matches(texts: pa.Array) -> pa.Array:
        result_batches = (
            broadcast_index.value.scan(texts[text_slice])
            for text_slice in text_slices(texts)
        )
        return pa.array(
            [matches for batch in result_batches for matches in batch], _FINDINGS_TYPE
        )

    return documents.withColumn("license_matches", license_matches("text"))


def winnow(hashes: np.ndarray, window_size: int = WINNOWING_WINDOW) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


def align_banded(
    template: np.ndarray, words: np.ndarray, min_diagonal: int, max_diagonal: int
) -> tuple[int, list[int]]:
    """Run banded Smith-Waterman and return the best score and its matched positions in ``words``.

    Template word ``i`` can align with words ``i + min_diagonal`` through ``i + max_diagonal``. Each
    row of the score matrix stores only that band, so a diagonal move stays in the same column.
    """
    band_width = max_diagonal - min_diagonal + 1
    word_indices = np.arange(len(template))[:, None] + np.arange(
        min_diagonal, max_diagonal + 1
    )
    in_bounds = (word_indices >= 0) & (word_indices < len(words))
    is_match = in_bounds & (words.take(word_indices, mode="clip") == template[:, None])
    substitution_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(band_width)
    score_matrix = np.zeros((len(template) + 1, band_width + 1), np.int64)
    for row in range(len(template)):
        best_scores = np.maximum(
            score_matrix[row, :-1] + substitution_scores[row],
            np.maximum(score_matrix[row, 1:] + _GAP, 0),
        )
        score_matrix[row + 1, :-1] = (
            np.maximum.accumulate(best_scores - gap_penalties) + gap_penalties
        )

    row, column = np.unravel_index(score_matrix.argmax(), score_matrix.shape)
    score = int(score_matrix[row, column])
    matched_positions = []
    while score_matrix[row, column] > 0:
        if (
            score_matrix[row, column]
            == score_matrix[row - 1, column] + substitution_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                matched_positions.append(int(word_indices[row, column]))
        elif score_matrix[row, column] == score_matrix[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return score, matched_positions[::-1]


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    positions: list[int]


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprint to (template, offset) pairs."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                f"templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters"
            )
        words = split_words(pa.array([t.text for t in templates]), letters_and_digits)
        if words.per_text.min() < NGRAM_SIZE:
            raise ValueError(f"every template needs at least {NGRAM_SIZE} words")
        self.licenses = [template.license for template in templates]
        self.wordings = np.split(words.hashes(), np.cumsum(words.per_text)[:-1])
        is_fuzzy = words.per_text >= MIN_FUZZY_WORDS
        self.min_coverage = np.where(is_fuzzy, min_coverage, 1.0)
        self.band = np.minimum(band, words.per_text // 3) * is_fuzzy

        ngrams_per_template = words.per_text - NGRAM_SIZE + 1
        ngram_hashes = np.split(
            words.ngrams(NGRAM_SIZE)[1], np.cumsum(ngrams_per_template)[:-1]
        )
        fingerprint_offsets = [winnow(hashes) for hashes in ngram_hashes]
        fingerprint_counts = np.array([len(offsets) for offsets in fingerprint_offsets])
        self.min_hits = fingerprint_counts * np.where(
            is_fuzzy, min_coverage * _MIN_HIT_RATIO, 1.0
        )
        fingerprints = np.concatenate(
            [
                hashes[offsets]
                for hashes, offsets in zip(ngram_hashes, fingerprint_offsets)
            ]
        )
        sort_indices = np.argsort(fingerprints)
        self.template = np.repeat(np.arange(len(templates)), fingerprint_counts)[
            sort_indices
        ]
        self.offset = np.concatenate(fingerprint_offsets)[sort_indices]
        unique_fingerprints, self.n_postings = np.unique(
            fingerprints, return_counts=True
        )
        self.first_posting = lengths_to_offsets(self.n_postings)
        self.fingerprints = HashIndex(unique_fingerprints)

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        words = split_words(texts, letters_and_digits)
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.per_text)
        findings = [[] for _ in range(len(texts))]
        for row, candidates in groupby(
            self._candidates(words), key=lambda candidate: candidate[0]
        ):
            doc_slice, matches = slice(offsets[row], offsets[row + 1]), []
            for _, template_id, min_diagonal, max_diagonal in candidates:
                score, positions = align_banded(
                    self.wordings[template_id],
                    hashes[doc_slice],
                    min_diagonal,
                    max_diagonal,
                )
                coverage = len(positions) / len(self.wordings[template_id])
                if coverage >= self.min_coverage[template_id]:
                    matches.append(_Match(score, coverage, template_id, positions))
            word_starts, word_ends = (
                words.start[doc_slice],
                words.start[doc_slice] + words.length[doc_slice],
            )
            findings[row] = [
                self._report(m, word_starts, word_ends)
                for m in _suppress_overlapping_matches(matches, len(word_starts))
            ]
        return findings

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row, template id and band limits for each run of hits on nearby diagonals."""
        ngram_starts, ngram_hashes = words.ngrams(NGRAM_SIZE)
        hit_indices, fingerprint_ids = self.fingerprints.find(ngram_hashes)
        posting_indices = concat_ranges(
            self.first_posting[fingerprint_ids], self.n_postings[fingerprint_ids]
        )
        word_indices = np.repeat(
            ngram_starts[hit_indices], self.n_postings[fingerprint_ids]
        )
        diagonals = (
            word_indices
            - lengths_to_offsets(words.per_text)[words.row[word_indices]]
            - self.offset[posting_indices]
        )
        hits = np.column_stack(
            [words.row[word_indices], self.template[posting_indices], diagonals]
        )
        for (row, template_id), group in groupby(
            sorted(hits.tolist()), key=lambda hit: hit[:2]
        ):
            band = int(self.band[template_id])
            max_width = len(self.wordings[template_id]) // 2
            for run in _split_into_runs([hit[2] for hit in group], band, max_width):
                if len(run) >= self.min_hits[template_id]:
                    yield row, template_id, run[0] - band, run[-1] + band

    def _report(
        self, match: _Match, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> dict:
        runs = _split_into_runs(match.positions, 1, len(word_starts))
        spans = [
            {"start": word_starts[run[0]], "end": word_ends[run[-1]]} for run in runs
        ]
        return {
            "license": self.licenses[match.template],
            "coverage": match.coverage,
            "matched_words": len(match.positions),
            "start": spans[0]["start"],
            "end": spans[-1]["end"],
            "spans": spans,
        }


def _split_into_runs(
    sorted_values: list[int], max_step: int, max_width: int
) -> list[list[int]]:
    runs = [[sorted_values[0]]]
    for value in sorted_values[1:]:
        if value - runs[-1][-1] > max_step or value - runs[-1][0] > max_width:
            runs.append([])
        runs[-1].append(value)
    return runs


def _suppress_overlapping_matches(matches: list[_Match], n_words: int) -> list[_Match]:
    """Drop matches at least half covered by better ones and return the rest sorted by position."""
    is_covered = np.zeros(n_words, bool)
    selected_matches = []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, m.template)):
        if is_covered[match.positions].mean() < 0.5:
            is_covered[match.positions] = True
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match.positions[0])
