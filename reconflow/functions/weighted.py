"""Weighted fuzzy-match score that tolerates reordered, missing and extra tokens.

The score is based on the longest common subsequence (LCS). Spark has no built-in for LCS, so this
is the only scorer implemented as a pandas UDF over Arrow batches.
"""

from collections.abc import Callable
from itertools import combinations
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from reconflow.functions.columns import ColumnOrName
from reconflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Percentage weights for token-based matches and partial matches against a (much) longer string.
TOKEN_WEIGHT = 95
PARTIAL_WEIGHT = 90
SHORT_PARTIAL_WEIGHT = 60
# Length ratio thresholds for applying PARTIAL_WEIGHT and SHORT_PARTIAL_WEIGHT.
PARTIAL_LENGTH_RATIO = 1.5
SHORT_PARTIAL_LENGTH_RATIO = 8

# Stored as (numerator, denominator) so that half-up rounding is exact.
Ratio = tuple[int, int]


def weighted_score(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Score the similarity of two normalised strings from 0 to 100. Empty or null input scores 0.

    Returns the highest weighted score among the direct, token-sort and token-set comparisons.
    When the lengths differ substantially, the shorter string is compared with the best-matching
    substring of the longer one.
    """
    return pandas_udf(_score_batch, "int")(first, second)


def _score_batch(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series(map(_score_pair, first, second), dtype="int32")


def _score_pair(first: str | None, second: str | None) -> int:
    if not first or not second:
        return 0
    min_length, max_length = sorted((len(first), len(second)))
    if max_length < PARTIAL_LENGTH_RATIO * min_length:
        return _best_weighted_score(first, second, _full_ratio, 100)
    weight = (
        SHORT_PARTIAL_WEIGHT
        if max_length > SHORT_PARTIAL_LENGTH_RATIO * min_length
        else PARTIAL_WEIGHT
    )
    partial_score = _best_weighted_score(first, second, _partial_ratio, weight)
    return max(_ratio_to_score(_full_ratio(first, second), 100), partial_score)


def _best_weighted_score(
    first: str, second: str, ratio_func: Callable[[str, str], Ratio], weight: int
) -> int:
    base_score = _ratio_to_score(ratio_func(first, second), weight)
    if base_score >= _ratio_to_score((1, 1), weight, TOKEN_WEIGHT):
        return base_score
    token_lists = (first.split(), second.split())
    shared = set(token_lists[0]) & set(token_lists[1])
    token_sort_pair = tuple(" ".join(sorted(tokens)) for tokens in token_lists)
    token_set_strings = [
        " ".join(sorted(shared) + sorted(set(tokens) - shared))
        for tokens in ((), *token_lists)
    ]
    candidate_pairs = {token_sort_pair, *combinations(token_set_strings, 2)}
    token_scores = [
        _ratio_to_score(ratio_func(a, b), weight, TOKEN_WEIGHT)
        for a, b in candidate_pairs
        if a and b
    ]
    return max([base_score, *token_scores])


def _ratio_to_score(ratio: Ratio, weight: int, token_weight: int = 100) -> int:
    numerator = ratio[0] * weight * token_weight
    denominator = ratio[1] * 100
    return (2 * numerator + denominator) // (2 * denominator)


def _full_ratio(first: str, second: str) -> Ratio:
    shorter, longer = sorted((first, second), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    suffix_len = len(commonprefix([shorter[prefix_len:][::-1], longer[::-1]]))
    shorter, longer = (
        text[prefix_len : len(text) - suffix_len] for text in (shorter, longer)
    )
    return 2 * (
        prefix_len + _common_length(shorter, longer, len(longer)) + suffix_len
    ), len(first) + len(second)


def _partial_ratio(first: str, second: str) -> Ratio:
    shorter, longer = sorted((first, second), key=len)
    return _common_length(shorter, longer, len(shorter)), len(shorter)


def _common_length(pattern: str, text: str, width: int) -> int:
    """Return the maximum LCS length of ``pattern`` and any ``width``-character window of ``text``.

    Uses the bit-vector recurrence of Crochemore et al. (Information Processing Letters, 2001).
    """
    if pattern in text:
        return len(pattern)
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    masks = [char_masks.get(character, 0) for character in text]
    full_mask = (1 << len(pattern)) - 1
    min_unmatched = len(pattern)
    for start in range(len(text) - width + 1):
        unmatched = full_mask
        for mask in masks[start : start + width]:
            matches = unmatched & mask
            unmatched = (unmatched + matches) | (unmatched - matches)
        min_unmatched = min(min_unmatched, (unmatched & full_mask).bit_count())
    return len(pattern) - min_unmatched
