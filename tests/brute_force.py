"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations


def normalize_text(text: str | None) -> str:
    return re.sub(r"\W+", " ", (text or "").lower()).strip()


@cache
def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def edit_score(a: str, b: str) -> int:
    if not a or not b:
        return 0
    return _round_half_up(100 * (1 - Fraction(levenshtein(a, b), max(len(a), len(b)))))


def weighted_score(a: str, b: str) -> int:
    if not a or not b:
        return 0
    shared_tokens = sorted(set(a.split()) & set(b.split()))
    texts = [
        " ".join(shared_tokens + sorted(set(text.split()) - set(shared_tokens)))
        for text in ("", a, b)
    ]

    def compute_best_score(scorer) -> Fraction:
        token_sort_score = scorer(
            " ".join(sorted(a.split())), " ".join(sorted(b.split()))
        )
        token_set_score = max(scorer(x, y) for x, y in combinations(texts, 2))
        return max(
            scorer(a, b),
            token_sort_score * Fraction(95, 100),
            token_set_score * Fraction(95, 100),
        )

    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    if length_ratio < Fraction(3, 2):
        return _round_half_up(compute_best_score(_ratio))
    return _round_half_up(
        max(
            _ratio(a, b),
            compute_best_score(_partial_ratio)
            * Fraction(6 if length_ratio > 8 else 9, 10),
        )
    )


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def _ratio(a: str, b: str) -> Fraction:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return Fraction(200 * row[-1], len(a) + len(b) or 1)


def _partial_ratio(a: str, b: str) -> Fraction:
    short, long = sorted((a, b), key=len)
    return max(
        _ratio(short, long[i : i + len(short)])
        for i in range(len(long) - len(short) + 1)
    )


def _round_half_up(value: Fraction) -> int:
    return int(value + Fraction(1, 2))
