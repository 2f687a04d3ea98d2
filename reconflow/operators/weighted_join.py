"""Exact search for each text's best matches by weighted score.

A pair scores high in one of two ways: a few insertions and deletions turn one text into the other,
possibly after reordering its words, or one text nearly contains the other. Both leave most of one
text's words intact, which allows prefix filtering. Words are split into chunks so that an edit
affects at most one. If the score allows k chunk misses, the k + 1 rarest chunks are looked up.

The miss limit (the ``spoilt`` column) depends only on the score and the text's length. Each text
uses its best known score, ``bar``, as a lower bound. A text without one first runs a cheap search
at the score of a reordered name, then searches again if a better match is still possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode_outer,
    rpad,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reconflow.functions.columns import bind_once
from reconflow.functions.text import split_words
from reconflow.functions.weighted import (
    PARTIAL_LENGTH_RATIO,
    PARTIAL_WEIGHT,
    TOKEN_WEIGHT,
    weighted_score,
)
from reconflow.operators.reshape import with_pushdown_barrier, add_columns
from reconflow.operators.signatures import (
    repartition_by_id,
    count_postings,
    missing_tokens_lower_bound,
    marks,
    rank_by_rarity,
    sharded_join,
    with_texts,
)
from reconflow.session import materialize, run_concurrently

# Each text is chunked at the first two widths that yield enough chunks, and uses the more selective.
# If no width does (e.g. a single letter), it falls back to the empty chunk, which matches all texts.
_CHUNK_WIDTHS = (6, 3, 2, 1)
# Score of two texts with mismatched lengths that share a single word.
_SHARED_WORD_SCORE = (PARTIAL_WEIGHT * TOKEN_WEIGHT + 50) // 100
# Character count of duplicate words, fingerprint of all words, and fingerprint of required words.
_WORD_FEATURES = ("repeated", "words", "needed")


def best_weighted_pairs(
    probes: DataFrame, targets: DataFrame, threshold: int, exact_on: Sequence[str] = ()
) -> DataFrame:
    """Return pairs with a ``score`` of at least ``threshold``, including all best matches per probe.

    Both sides must hold normalized, non-empty texts with features built from ``word_bigrams``.
    ``exact_on`` names columns that must be equal on both sides. A probe's ``bar`` is the threshold,
    or a higher score that it is known to reach.
    """
    if not 1 <= threshold <= 100:
        raise ValueError(f"threshold must be from 1 to 100, not {threshold}")
    probes = _with_word_features(probes, "probe", threshold)
    targets = _with_word_features(targets, "target", threshold)

    def score_and_filter(candidates: DataFrame) -> DataFrame:
        pairs = with_texts(candidates, probes, targets, exact_on)
        pairs = with_pushdown_barrier(pairs, score=weighted_score("probe", "target"))
        return pairs.filter(col("score") >= threshold)

    initial_threshold = max(threshold, TOKEN_WEIGHT)
    initial_probes = probes.filter(
        (col("bar") == threshold) | (col("bar") >= initial_threshold)
    )
    initial_probes = add_columns(
        initial_probes, bar=greatest("bar", lit(initial_threshold))
    )
    initial_matches = score_and_filter(
        _find_probe_in_target_candidates(initial_probes, targets, exact_on)
    )
    if threshold > TOKEN_WEIGHT:
        return initial_matches
    initial_matches = materialize(initial_matches)
    best_scores = initial_matches.groupBy("probe_id").agg(F.max("score").alias("score"))
    remaining = probes.join(best_scores, "probe_id", "left")
    remaining = add_columns(remaining, bar=greatest("bar", "score")).drop("score")
    remaining = materialize(remaining.filter(col("bar") <= TOKEN_WEIGHT))
    probe_in_target, target_in_probe = run_concurrently(
        lambda: _find_probe_in_target_candidates(
            remaining.filter(col("bar") < initial_threshold), targets, exact_on
        ),
        lambda: _find_target_in_probe_candidates(
            remaining, targets, threshold, exact_on
        ),
    )
    return initial_matches.unionByName(
        score_and_filter(probe_in_target.union(target_in_probe))
    )


def _find_probe_in_target_candidates(
    probes: DataFrame, targets: DataFrame, exact_on: Sequence[str]
) -> DataFrame:
    """Find candidates whose target may reach the probe's ``bar`` by containing most of the probe."""
    min_score = col("bar")
    length = col("probe_length")
    max_edits = _floor_with_epsilon(
        2 * length * (1 - _min_similarity(min_score)) / _min_similarity(min_score)
    )
    max_misses = greatest(max_edits, _max_partial_chunk_misses(min_score, length))
    lookups = _chunks(
        repartition_by_id(probes, "probe"), split_words("probe"), max_misses
    )
    lookups = lookups.withColumn(
        "spoilt", when(min_score > _SHARED_WORD_SCORE, max_misses).otherwise(length)
    )
    return _lookup_candidate_pairs(
        lookups, "probe", _explode_ngrams(targets, "target"), "target", exact_on
    )


def _find_target_in_probe_candidates(
    probes: DataFrame, targets: DataFrame, threshold: int, exact_on: Sequence[str]
) -> DataFrame:
    """Find candidates whose probe contains most of the target, using only its required words."""
    min_score = lit(threshold)
    length = col("target_length")
    max_misses = greatest(_max_partial_chunk_misses(min_score, length), lit(0))
    lookups = _chunks(
        repartition_by_id(targets, "target"),
        _required_words("target", threshold),
        max_misses,
    )
    return _lookup_candidate_pairs(
        lookups,
        "target",
        _explode_ngrams(repartition_by_id(probes, "probe"), "probe"),
        "probe",
        exact_on,
    )


def _lookup_candidate_pairs(
    lookups: DataFrame,
    side: str,
    postings: DataFrame,
    other_side: str,
    exact_on: Sequence[str],
) -> DataFrame:
    """Return ids of pairs that share one of the ``spoilt + 1`` rarest chunks and pass both filters."""

    def build_signatures(ngrams: DataFrame, prefix: str) -> DataFrame:
        extra_cols = [
            name for name in ("bar", "spoilt", "cut") if name in ngrams.columns
        ]
        signature = xxhash64(*exact_on, "piece").alias("signature")
        return ngrams.select(
            signature,
            *marks(prefix),
            *(f"{prefix}_{feature}" for feature in _WORD_FEATURES),
            *extra_cols,
        )

    postings = build_signatures(postings, other_side)
    counts = count_postings(postings)
    rarest = rank_by_rarity(
        build_signatures(lookups, side), counts, side, "cut"
    ).filter("rarity <= spoilt")
    total_postings = F.sum("postings").over(Window.partitionBy(f"{side}_id", "cut"))
    best_chunking = min_by("cut", struct("found", "cut")).over(
        Window.partitionBy(f"{side}_id")
    )
    selected = add_columns(
        add_columns(rarest, found=total_postings), cheapest=best_chunking
    ).filter("cut = cheapest")
    pairs = sharded_join(selected, postings, f"{side}_id", f"{other_side}_id").filter(
        _passes_fingerprint_filter()
    )
    return (
        with_pushdown_barrier(pairs, close=_passes_text_filter())
        .filter("close")
        .select("probe_id", "target_id")
    )


def _passes_fingerprint_filter() -> Column:
    """True if the fingerprints allow a score of ``bar``. An edit changes up to three bigrams."""
    min_score = col("bar")
    lengths = (col("probe_length"), col("target_length"))
    missing = least(
        missing_tokens_lower_bound("probe", "target"),
        missing_tokens_lower_bound("target", "probe"),
    )
    max_missing = (
        3
        * _floor_with_epsilon(
            least(*lengths) * (1 - _min_similarity(min_score, PARTIAL_WEIGHT))
        )
        + 2
    )
    contained = when(
        _has_length_mismatch(),
        (min_score <= _SHARED_WORD_SCORE) | (missing <= max_missing),
    ).otherwise(
        expr("probe_needed & ~target_words = 0 OR target_needed & ~probe_words = 0")
    )
    return (_unshared_char_count() - _duplicate_word_chars() <= _edits()) | (
        (min_score <= TOKEN_WEIGHT) & contained
    )


def _passes_text_filter() -> Column:
    """True if a pair's texts allow a score of ``bar``. Texts too long to inline always pass."""

    def is_covered(side: str, other_side: str) -> Column:
        missing_words = array_except(
            split_words(f"{side}_short"), split_words(f"{other_side}_short")
        )
        max_omitted = _max_omitted_chars(col("bar"), col(f"{side}_length"))
        return F.length(array_join(missing_words, " ")) <= max_omitted

    def can_reach_min_score(unshared_chars: Column) -> Column:
        texts = col("probe_short"), col("target_short")
        edit_match = (unshared_chars <= _edits()) & (
            call_function("levenshtein", *texts, _edits()) >= 0
        )
        reorder_match = unshared_chars - _duplicate_word_chars() <= _edits(TOKEN_WEIGHT)
        token_match = (
            reorder_match
            | is_covered("probe", "target")
            | is_covered("target", "probe")
        )
        return (
            _has_length_mismatch()
            | edit_match
            | ((col("bar") <= TOKEN_WEIGHT) & token_match)
        )

    return (
        isnull("probe_short")
        | isnull("target_short")
        | bind_once(_unshared_char_count(), can_reach_min_score)
    )


def _has_length_mismatch() -> Column:
    lengths = "probe_length", "target_length"
    return greatest(*lengths) >= PARTIAL_LENGTH_RATIO * least(*lengths)


def _unshared_char_count() -> Column:
    """Return a lower bound on a pair's unshared characters. Each costs an edit in any word order."""
    probe_only = missing_tokens_lower_bound("probe", "target", "letters")
    return probe_only + missing_tokens_lower_bound("target", "probe", "letters")


def _duplicate_word_chars() -> Column:
    """Count the characters removed from a pair by deduplicating each text's words."""
    return col("probe_repeated") + col("target_repeated")


def _edits(weight: int = 100) -> Column:
    """Return the maximum insertions and deletions that still allow a weighted score of ``bar``."""
    length = col("probe_length") + col("target_length")
    return _floor_with_epsilon(length * (1 - _min_similarity(col("bar"), weight)))


def _required_words(side: str, threshold: int) -> Column:
    """Return the words too long to be omitted from a text that contains most of this one."""
    max_omitted = _max_omitted_chars(lit(threshold), col(f"{side}_length"))
    return F.filter(split_words(side), lambda word: F.length(word) >= max_omitted)


def _with_word_features(df: DataFrame, side: str, threshold: int) -> DataFrame:
    """Add the ``_WORD_FEATURES`` columns."""

    def set_word_bits(acc: Column, word: Column) -> Column:
        for bit_position in F.hash(word), F.hash(word, word):
            acc = acc.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit_position)
            )
        return acc

    deduplicated_length = F.length(array_join(array_distinct(split_words(side)), " "))
    values = [F.length(side) - deduplicated_length]
    for words in split_words(side), _required_words(side, threshold):
        values.append(aggregate(words, lit(0).cast("bigint"), set_word_bits))
    names = (f"{side}_{feature}" for feature in _WORD_FEATURES)
    return df.withColumns(
        {name: coalesce(value, lit(0)) for name, value in zip(names, values)}
    )


def _min_similarity(score: Column, weight: int = 100) -> Column:
    """Return the minimum similarity (0 to 1) that rounds to ``score`` after a percentage weight."""
    return (score - 0.5) / weight


def _floor_with_epsilon(bound: Column) -> Column:
    """Floor a bound after adding an epsilon, so floating-point error can only loosen it."""
    return floor(bound + 1e-6)


def _max_omitted_chars(score: Column, length: Column) -> Column:
    """Return how many characters of whole words, including spaces, the other text may omit."""
    ratio = _min_similarity(score, TOKEN_WEIGHT)
    return _floor_with_epsilon(2 * length * (1 - ratio) / (2 - ratio))


def _max_partial_chunk_misses(score: Column, length: Column) -> Column:
    """Return the maximum chunk misses for a partial match, which may end mid-word in the longer text."""
    return (
        2 * _floor_with_epsilon(length * (1 - _min_similarity(score, PARTIAL_WEIGHT)))
        + 1
    )


def _word_ngrams(words: Column, width: int, step: int) -> Column:
    """Return the distinct, right-padded n-grams starting every ``step`` characters of each word."""

    def extract_ngrams(word: Column) -> Column:
        starts = sequence(lit(1), F.length(word), lit(step))
        return transform(
            starts, lambda start: rpad(substring(word, start, width), width, " ")
        )

    return array_distinct(flatten(transform(words, extract_ngrams)))


def _chunks(df: DataFrame, words: Column, spoilt: Column) -> DataFrame:
    """Explode to one row per text, chunking (``cut``) and non-overlapping chunk.

    A chunking must have more chunks than ``spoilt``, the maximum number of chunk misses.
    """
    chunkings = array(
        *(_word_ngrams(col("_words"), width, width) for width in _CHUNK_WIDTHS)
    )
    widest = F.slice(
        F.filter(chunkings, lambda chunks: size(chunks) > col("spoilt")), 1, 2
    )
    return (
        df.withColumns({"_words": words, "spoilt": spoilt})
        .select("*", posexplode_outer(widest).alias("cut", "_chunks"))
        .fillna(0, "cut")
        .withColumn("piece", explode(coalesce("_chunks", lit([""]))))
    )


def _explode_ngrams(df: DataFrame, side: str) -> DataFrame:
    """Explode to one row per text and n-gram that another text's chunk could match."""
    ngrams = (_word_ngrams(col("_words"), width, 1) for width in _CHUNK_WIDTHS)
    return df.withColumn("_words", split_words(side)).withColumn(
        "piece", explode(concat(*ngrams, lit([""])))
    )
