"""Exact joins on edit distance.

``probes`` has a text column ``probe`` and ``targets`` a text column ``target``. Other columns are
passed through. Deduplicate the texts on both sides first, as the cost grows with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    overlay,
    reverse,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from reconflow.functions.columns import is_true, int_divide
from reconflow.functions.json_text import record
from reconflow.functions.similarity import score_from_distance
from reconflow.functions.text import grams
from reconflow.operators.reshape import with_pushdown_barrier, conform, add_columns
from reconflow.operators.signatures import (
    exclude_largest_group_self_pairs,
    filter_after_join,
    all_texts_inlined,
    select_best_per_probe,
    repartition_by_id,
    count_postings,
    missing_tokens_lower_bound,
    is_inlined,
    marks,
    rank_by_rarity,
    materialize_with_features,
    sharded_join,
    target_bucket,
    with_posting_counts,
    with_texts,
)
from reconflow.operators.skew import skew_join
from reconflow.session import materialize


@dataclass(frozen=True)
class EditTolerance:
    """Maximum edit distance between two texts: ``fixed``, plus ``per_200`` per 200 characters."""

    fixed: int
    per_200: int
    widest_chunk: int

    @classmethod
    def of_distance(cls, max_edits: int) -> EditTolerance:
        return cls(fixed=max_edits, per_200=0, widest_chunk=6)

    @classmethod
    def of_score(cls, threshold: int) -> EditTolerance:
        """Create the tolerance that is exactly equivalent to ``edit_score >= threshold``."""
        if not 1 <= threshold <= 100:
            raise ValueError(f"threshold must be from 1 to 100, not {threshold}")
        return cls(fixed=0, per_200=201 - 2 * threshold, widest_chunk=3)

    def edits(self, longer_length: Column) -> Column:
        return int_divide(longer_length * self.per_200, 200).cast("int") + self.fixed

    def distance(self, first: Column, second: Column) -> Column:
        """Return the Levenshtein distance, or stop early with -1 if it exceeds the tolerance."""
        max_edits = self.edits(greatest(F.length(first), F.length(second)))
        return call_function("levenshtein", first, second, max_edits)

    def reach(self, length: Column) -> Column:
        """Return the maximum edit distance between a text of this length and any match."""
        return int_divide(length * self.per_200 + 200 * self.fixed, 200 - self.per_200)

    def chunk_width(self, length: Column) -> Column:
        """Return a width that splits a text into more chunks than its allowed number of edits."""
        max_width = int_divide(length, self.reach(length) + 1)
        return least(max_width, lit(self.widest_chunk)).cast("int")


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    tolerance: EditTolerance,
    exact_on: Sequence[str] = (),
    where: Column | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Return each pair within the tolerance exactly once, with its Levenshtein ``distance``.

    ``exact_on`` lists equi-join keys. ``where`` filters pairs on their ``marks`` columns before
    any text is read. If ``grouped`` is set, pairs whose ``probe_group`` equals their
    ``target_group`` are excluded without computing their distance.

    Given k + 1 disjoint chunks of a probe, k edits leave at least one intact and near its original
    offset. Each probe therefore looks up only its k + 1 rarest chunks among the targets'
    substrings (Qin et al., SIGMOD 2011), which avoids lookups on high-frequency words.
    """
    output_cols = dict.fromkeys([*probes.columns, *targets.columns, "distance"])
    probes, targets = materialize_with_features(probes, targets, bigrams)
    return find_pairs_within_tolerance(
        probes, targets, tolerance, exact_on, where, grouped
    ).select(*output_cols)


def bigrams(text: Column) -> Column:
    return grams(text, 2)


def find_pairs_within_tolerance(
    probes: DataFrame,
    targets: DataFrame,
    tolerance: EditTolerance,
    exact_on: Sequence[str] = (),
    where: Column | None = None,
    grouped: bool = False,
    most_edits: Column | None = None,
    only_best: bool = False,
) -> DataFrame:
    """Find the :func:`edit_distance_join` pairs for inputs that already have ``bigrams`` features.

    ``most_edits`` is evaluated per probe and excludes targets at a greater edit distance.
    ``only_best`` keeps each probe's match with the highest ``edit_score``, breaking ties by lowest
    ID, plus a bounded number of pairs whose texts are too long to compare in the candidate join.
    """

    def build_signatures(df: DataFrame, side: str, *extra_cols: str) -> DataFrame:
        signature = xxhash64(*exact_on, "piece").alias("signature")
        extra_cols = [*extra_cols, f"{side}_group"] if grouped else extra_cols
        return df.select(
            signature, f"{side}_start", f"{side}_edits", *marks(side), *extra_cols
        )

    def index_by_bucket(
        df: DataFrame, side: str, bucket: Column, *extra_cols: str
    ) -> DataFrame:
        bucket_cols = {
            "piece": bucket,
            f"{side}_start": lit(1),
            f"{side}_edits": tolerance.edits(col(f"{side}_length")),
            f"{side}_short": col(side),
        }
        return build_signatures(df.withColumns(bucket_cols), side, *extra_cols)

    edit_limit = (
        tolerance.reach(col("probe_length")) if most_edits is None else most_edits
    )
    bounded_probes = probes.withColumn("probe_reach", edit_limit.cast("int"))
    chunks = _chunks(repartition_by_id(bounded_probes, "probe"), tolerance)
    postings = build_signatures(_explode_substrings(targets, tolerance), "target")
    counts = count_postings(postings)
    chunks = rank_by_rarity(
        build_signatures(chunks, "probe", "probe_reach"), counts, "probe"
    )
    prefix_chunks = chunks.filter("rarity <= probe_reach")
    if grouped:
        prefix_chunks, postings = exclude_largest_group_self_pairs(
            prefix_chunks, postings
        )
        prefix_chunks = with_posting_counts(prefix_chunks, postings)
        is_cross_group = ~is_true(col("probe_group") == col("target_group"))
        where = is_cross_group if where is None else where & is_cross_group

    candidates = _find_candidate_pairs(prefix_chunks, postings, where)
    if only_best:
        candidates = _nearest(candidates)
    if only_best and not all_texts_inlined(probes, targets):
        # If a probe has several unscored candidates in a bucket, shuffle its text there only once.
        first_pass = materialize(candidates)
        unresolved = first_pass.filter(isnull("target_id")).join(
            bounded_probes, "probe_id"
        )
        lookups = index_by_bucket(unresolved, "probe", col("lot"), "probe_reach")
        length = col("target_length")
        long_targets = targets.filter(~is_inlined(length + tolerance.reach(length)))
        buckets = index_by_bucket(long_targets, "target", target_bucket())
        bucket_pairs = _find_candidate_pairs(
            with_posting_counts(add_columns(lookups, rarity=0), buckets), buckets, where
        )
        candidates = first_pass.dropna(subset="target_id").union(_nearest(bucket_pairs))
    pairs = with_texts(candidates, probes, targets, exact_on)
    scored = with_pushdown_barrier(
        pairs, distance=tolerance.distance(col("probe"), col("target"))
    )
    return scored.filter(col("distance") >= 0)


def edit_distance_self_join(
    df: DataFrame, text: str, tolerance: EditTolerance, group: str | None = None
) -> DataFrame:
    """Return unordered pairs of distinct texts within the tolerance, as ``probe`` and ``target``.

    Pairs with the same non-null value in the ``group`` column are excluded.
    """
    longer_first = col("probe_length") >= col("target_length")
    if group:
        # The group is copied to every substring and may be large, so use a numeric surrogate key.
        groups = df.select(group).dropna().distinct()
        group_ids = materialize(
            groups.withColumn("_group", monotonically_increasing_id())
        )
        df, group = skew_join(df, group_ids, group, "left"), "_group"
    probes, targets = (
        conform(df, {side: text, f"{side}_group": group} if group else {side: text})
        for side in ("probe", "target")
    )
    pairs = edit_distance_join(
        probes, targets, tolerance, where=longer_first, grouped=bool(group)
    )
    is_canonical = (F.length("probe") > F.length("target")) | (
        col("probe") > col("target")
    )
    return pairs.filter(is_canonical).select("probe", "target", "distance")


def single_typo_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all pairs in which the probe differs from the target by exactly one typo.

    ``slip`` is the typo type: 'changed', 'dropped', 'added' or 'swapped'. Targets are indexed by
    their full text and each single-character deletion, and probe variants are looked up in that
    index. The join yields no false positives, so codes with a long common prefix add no cost.
    """
    probe = col("probe")
    target = col("target")
    position = col("place")
    no_gap = 0

    def replace_chars(text: Column, width: int, replacement: Column) -> Column:
        return overlay(text, replacement, position, width)

    def delete_char(text: Column) -> Column:
        return replace_chars(text, 1, lit(""))

    index = targets.select(
        "*", explode(sequence(lit(no_gap), F.length(target))).alias("place")
    )
    index = index.withColumns(
        {
            "rest": when(position == no_gap, target).otherwise(delete_char(target)),
            "gap": position,
        }
    )
    transposed = replace_chars(probe, 2, reverse(substring(probe, position, 2)))
    variants = array(
        record(
            slip="changed",
            rest=delete_char(probe),
            gap=when(position <= F.length(probe), position),
        ),
        record(slip="dropped", rest=probe, gap=position),
        record(slip="added", rest=delete_char(probe), gap=no_gap),
        record(slip="swapped", rest=transposed, gap=no_gap),
    )
    max_target_length = targets.select(F.max(F.length(target))).scalar()
    lookups = (
        probes.filter(F.length(probe) <= max_target_length + 1)
        .select("*", explode(sequence(lit(1), F.length(probe) + 1)).alias("place"))
        .select(*probes.columns, inline(variants))
    )
    pairs = (
        lookups.hint("shuffle_hash")
        .join(index, ["rest", "gap"])
        .filter(probe != target)
    )
    return pairs.select(*probes.columns, *targets.columns, "slip").distinct()


def _find_candidate_pairs(
    lookups: DataFrame, postings: DataFrame, where: Column | None
) -> DataFrame:
    """Join on signature and prune candidates, computing ``distance`` if both texts are inlined."""
    max_edits = least(greatest("probe_edits", "target_edits"), "probe_reach")
    distance = call_function(
        "levenshtein", col("probe_short"), col("target_short"), max_edits
    )
    shift = col("target_start") - col("probe_start")
    length_diff = col("target_length") - col("probe_length")
    # The join reads every column in its condition for every pair, so give it only cheap predicates.
    joined = sharded_join(lookups, postings).filter(
        (
            missing_tokens_lower_bound("probe", "target", "letters")
            <= max_edits - greatest(length_diff, lit(0))
        )
        & (F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
    )
    # An edit removes at most two of a text's bigrams, and an insertion at most one.
    is_candidate = (
        (col("rarity") <= max_edits)
        & (
            missing_tokens_lower_bound("probe", "target")
            <= 2 * max_edits - greatest(length_diff, lit(0))
        )
        & (
            missing_tokens_lower_bound("target", "probe")
            <= 2 * max_edits + least(length_diff, lit(0))
        )
        & (lit(True) if where is None else where)
    )
    candidates = with_pushdown_barrier(
        filter_after_join(joined, is_candidate), distance=distance
    )
    return candidates.filter(coalesce("distance", lit(0)) >= 0)


def _nearest(pairs: DataFrame) -> DataFrame:
    distance = col("distance")
    score = score_from_distance(distance, greatest("probe_length", "target_length"))
    return select_best_per_probe(pairs, when(isnotnull(distance), score))


def _chunks(probes: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Explode probes into disjoint chunks. A probe too short to split yields one empty chunk."""
    length = col("probe_length")
    width = col("width")
    disjoint_starts = sequence(lit(1), length - width + 1, width)
    starts = when(width > 0, disjoint_starts).otherwise(lit([1]))
    return (
        probes.withColumn("probe_edits", tolerance.edits(length))
        .withColumn("width", tolerance.chunk_width(length))
        .withColumn("probe_start", explode(starts))
        .withColumn("piece", substring("probe", col("probe_start"), width))
        .drop("width")
    )


def _explode_substrings(targets: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Explode targets into substrings of every chunk width that a matching probe could use."""
    length = col("target_length")
    width = col("width")
    probe_lengths = sequence(
        greatest(length - tolerance.edits(length), lit(0)),
        length + tolerance.reach(length),
    )
    widths = array_distinct(transform(probe_lengths, tolerance.chunk_width))
    starts = when(width > 0, sequence(lit(1), length - width + 1)).otherwise(lit([1]))
    return (
        targets.withColumn("target_edits", tolerance.edits(length))
        .withColumn("width", explode(widths))
        .filter(width <= length)
        .withColumn("target_start", explode(starts))
        .withColumn("piece", substring("target", col("target_start"), width))
        .drop("width")
    )
