"""Secret detection and redaction using only built-in Spark functions.

Three regexes match secrets with a known format. Any other long token is classified by two
character-level Markov chains, one trained on random strings and one on ordinary words and
identifiers: it is flagged if it is much more likely under the first than the second. The scan is a
single pass with no shuffle.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    explode,
    floor,
    from_json,
    get,
    greatest,
    instr,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reconflow.functions.columns import ColumnOrName, column, int_divide, bind_once

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"
# A maximal run of standard or URL-safe Base64 characters, including any padding.
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# Tie-break order for spans with the same start offset. The Markov detector produces the last kind.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Markov states, grouped by character class. State 0 is the start of a token or any other character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = ["", *(members for members in _CHAR_CLASSES for _ in members)]
_NUM_STATES = len(_CHAR_CLASS_BY_STATE)
# Interpolation weight of the class-level backoff estimate, so that transitions unseen in training
# are not penalised too heavily.
_BACKOFF_WEIGHT = 0.3
# Chunk size for redaction, in code points.
_CHUNK_SIZE = 512


@dataclass(frozen=True)
class MarkovDetector:
    """Likelihood-ratio classifier for random-looking tokens.

    ``log_ratios`` holds ``ln P(next | previous, random) - ln P(next | previous, ordinary)`` for
    each pair of states. A token is flagged if its log ratios sum to at least ``min_evidence`` and
    average at least ``min_evidence_per_character``.
    """

    log_ratios: tuple[float, ...]
    min_evidence: float = 8.0
    min_evidence_per_character: float = 0.25

    def log_likelihood_ratio(self, token: ColumnOrName) -> Column:
        """Return the token's log-likelihood ratio in nats; 0 if it is empty, null if it is null."""
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        transitions = _encode_transitions(column(token))
        return aggregate(transitions, lit(0.0), lambda acc, idx: acc + lookup[idx])

    def is_random(self, token: Column) -> Column:
        threshold = greatest(
            lit(self.min_evidence), F.length(token) * self.min_evidence_per_character
        )
        return self.log_likelihood_ratio(token) >= threshold


def fit_detector(samples: DataFrame) -> MarkovDetector:
    """Train both Markov chains on the ``token`` and ``is_random`` columns of all ``samples``.

    Rows with a null are ignored. If either class has no samples, the detector flags nothing.
    """
    transitions_df = samples.select(
        "is_random", explode(_encode_transitions(col("token"))).alias("step")
    )
    counts_df = (
        transitions_df.dropna()
        .filter(col("step") % _NUM_STATES > 0)
        .groupBy("is_random", "step")
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in counts_df.collect():
        counts[bool(is_random)][divmod(transition, _NUM_STATES)] = count
    if not all(counts.values()):
        return MarkovDetector((0.0,) * _NUM_STATES**2)
    probs = zip(
        _estimate_transition_probs(counts[True]),
        _estimate_transition_probs(counts[False]),
    )
    return MarkovDetector(
        tuple(round(math.log(p_random / p_plain), 3) for p_random, p_plain in probs)
    )


def find_secret_spans(
    text: ColumnOrName, detector: MarkovDetector, with_names: bool = False
) -> Column:
    """Return all secrets in ``text`` as an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by
    start, then in ``SECRET_KINDS`` order. Only spans of different kinds can overlap. An ``assign``
    span covers the assigned value, or the full match including the name if ``with_names`` is set.
    A ``random`` span is dropped if another span covers it. Null or empty text yields no spans.
    """
    text = coalesce(column(text), lit(""))

    def get_assignment_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return when(
            length >= MIN_ASSIGNED_LENGTH, F.length(match) if with_names else length
        )

    def get_random_token_length(match: Column) -> Column:
        return when(detector.is_random(match), F.length(match))

    candidate_spans = concat(
        _find_pattern_spans(text, "assign", ASSIGNMENT_PATTERN, get_assignment_length),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN, F.length),
        _find_pattern_spans(text, "hex", HEX_PATTERN, F.length),
        _find_pattern_spans(
            text, "random", LONG_TOKEN_PATTERN, get_random_token_length
        ),
    )
    filtered_spans = F.filter(
        bind_once(sort_array(candidate_spans), _with_covered_offset),
        lambda span: (span["kind"] != "random") | (span["end"] > span["covered"]),
    )
    return transform(filtered_spans, lambda span: span.dropFields("covered"))


def scan_secrets(
    documents: DataFrame, detector: MarkovDetector, with_names: bool = False
) -> DataFrame:
    """Add or replace a ``secrets`` column with the result of ``find_secret_spans`` on ``text``.

    All rows are preserved, including duplicates and rows with nulls.
    """
    return documents.withColumn(
        "secrets", find_secret_spans("text", detector, with_names)
    )


def redact_secrets(
    documents: DataFrame, detector: MarkovDetector, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans into one mask.

    All rows and columns are preserved, and null text stays null. If a text contains a secret, any
    invalid UTF-8 bytes in it become U+FFFD.
    """
    text = col("text")
    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)

    def redact(spans: Column) -> Column:
        masked = bind_once(text_chunks, lambda chunks: _mask_spans(chunks, spans, mask))
        return when(size(spans) > 0, masked).otherwise(text)

    return documents.withColumn(
        "text", bind_once(find_secret_spans(text, detector), redact)
    )


def _mask_spans(chunks: Column, spans: Column, mask: str) -> Column:
    """Rebuild a text from its chunks, replacing the sorted spans with ``mask``.

    Spark resolves an offset by scanning from the start of the string. Each gap between spans is
    therefore sliced from only the chunks that contain it, avoiding quadratic cost on long key lists.
    """

    def slice_text(start: Column, end: Column) -> Column:
        chunk_indices = sequence(
            int_divide(start, _CHUNK_SIZE), int_divide(end, _CHUNK_SIZE)
        )
        joined = array_join(
            transform(chunk_indices, lambda i: get(chunks, i.cast("int"))), ""
        )
        return joined.substr(start % _CHUNK_SIZE + 1, end - start)

    def build_masked_segment(span: Column) -> Column:
        gap = slice_text(span["covered"], span["start"])
        return when(span["start"] >= span["covered"], concat(gap, lit(mask)))

    prefix = array_join(
        transform(_with_covered_offset(spans), build_masked_segment), ""
    )
    return concat(
        prefix, slice_text(array_max(spans["end"]), size(chunks) * _CHUNK_SIZE)
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each character's transition as ``previous_state * _NUM_STATES + state``."""
    chars = F.filter(split(token, ""), lambda char: char != "")
    return bind_once(
        transform(chars, lambda char: instr(lit(_ALPHABET), char)),
        lambda states: transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        ),
    )


def _estimate_transition_probs(counts: Counter) -> list[float]:
    """Return smoothed transition probabilities, using 1 for uninformative ones into state 0."""
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (src, dst), count in counts.items():
        state_totals[src] += count
        class_counts[_CHAR_CLASS_BY_STATE[src], _CHAR_CLASS_BY_STATE[dst]] += count
        class_totals[_CHAR_CLASS_BY_STATE[src]] += count

    def estimate_prob(src: int, dst: int) -> float:
        src_class = _CHAR_CLASS_BY_STATE[src]
        dst_class = _CHAR_CLASS_BY_STATE[dst]
        class_prob = (class_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHAR_CLASSES)
        )
        backoff_prob = class_prob / len(dst_class)
        bigram_prob = (counts[src, dst] + _NUM_STATES * backoff_prob) / (
            state_totals[src] + _NUM_STATES
        )
        return _BACKOFF_WEIGHT * backoff_prob + (1 - _BACKOFF_WEIGHT) * bigram_prob

    return [
        estimate_prob(a, b) if b else 1.0
        for a in range(_NUM_STATES)
        for b in range(_NUM_STATES)
    ]


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Find the secret spans of one kind that match ``pattern``.

    ``length_fn`` returns the length of a match's secret suffix, or null if it is not a secret.
    Spark does not return match offsets, so they are derived from a cumulative sum of match and gap
    lengths, computed only for texts that contain a secret.
    """

    def measure_match(match: Column) -> Column:
        return struct(F.length(match).alias("length"), length_fn(match).alias("secret"))

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - match["secret"]).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("order"),
            end.alias("end"),
            lit(kind).alias("kind"),
        )

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        spans = zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), build_span)
        return when(
            exists(matches, lambda match: match["secret"].isNotNull()),
            F.filter(spans, lambda span: span["start"].isNotNull()),
        ).otherwise(array())

    return bind_once(
        transform(regexp_extract_all(text, lit(pattern), 0), measure_match),
        locate_spans,
    )


def _with_covered_offset(spans: Column) -> Column:
    """Annotate sorted spans with ``covered``, the maximum end offset of all preceding spans."""
    return bind_once(
        _prefix_scan(spans["end"], greatest),
        lambda max_ends: transform(
            spans,
            lambda span, i: struct(
                *(span[field].alias(field) for field in ("kind", "start", "end")),
                coalesce(get(max_ends, i - 1), lit(0)).alias("covered"),
            ),
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        def combine_with_previous(value: Column, i: Column) -> Column:
            previous = get(acc, i - F.pow(2, level).cast("int"))
            return combine(value, coalesce(previous, lit(0)))

        return transform(acc, combine_with_previous)

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    return bind_once(numbers, scan)
