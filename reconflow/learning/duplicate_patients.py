"""Unsupervised record linkage of patients across forms, the portal and the marketplace.

Uses the Fellegi-Sunter model (JASA, 1969), fitted by expectation maximization. It accounts for
*all* record pairs without enumerating them: the pairs that agree on a set of fields are counted
from group sizes, and groups that meet the match threshold are linked as a star graph.

Field sets are bit masks over ``COMPARISON_FIELDS``. A record's ``shape`` is its null pattern,
encoded as the mask of its non-null fields.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    when,
)

from reconflow.functions.json_text import record
from reconflow.functions.text import DIGITS, fold, mailbox
from reconflow.functions.times import to_date, read_time
from reconflow.operators.components import label_components
from reconflow.operators.reshape import add_columns, union_all
from reconflow.operators.skew import skew_join
from reconflow.session import materialize, get_num_compute_partitions

# An email's local part usually repeats the name; any digits distinguish people with the same name.
COMPARISON_FIELDS = ("first_name", "last_name", "birth_date", "mailbox_mark")
_FIELD_MASKS = range(1 << len(COMPARISON_FIELDS))
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class MatchModel:
    """Prior match probability and per-field agreement rates for matches (m) and non-matches (u)."""

    match_share: float
    in_matches: np.ndarray
    in_others: np.ndarray

    def probability(self, compared: np.ndarray, agreed: np.ndarray) -> np.ndarray:
        """Return the match probability given the fields both records have and those that agree."""

        def likelihood(rates: np.ndarray) -> np.ndarray:
            field_likelihoods = np.where(_unpack_field_masks(agreed), rates, 1 - rates)
            return np.where(_unpack_field_masks(compared), field_likelihoods, 1).prod(
                axis=-1
            )

        match_joint = self.match_share * likelihood(self.in_matches)
        return match_joint / (
            match_joint + (1 - self.match_share) * likelihood(self.in_others)
        )


def build_patient_records(
    submissions: DataFrame, users: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Union the three sources into rows of ``source``, ``record_id`` and ``COMPARISON_FIELDS``."""
    sources = (
        ("form", submissions, "submission_id"),
        ("portal", users, "id"),
        ("market", registrations, "sheet_row"),
    )
    all_records = union_all(
        *(
            add_columns(df, source=name, record_id=col(id_column).cast("string"))
            for name, df, id_column in sources
        )
    )
    return all_records.select(
        "source",
        "record_id",
        *(
            nullif(fold(name), lit("")).alias(name)
            for name in ("first_name", "last_name")
        ),
        to_date(read_time("dob")).cast("string").alias("birth_date"),
        coalesce(mailbox("email", DIGITS), lower(mailbox("email"))).alias(
            "mailbox_mark"
        ),
    )


def cluster(records: DataFrame, min_probability: float = 0.8) -> DataFrame:
    """Assign each record a ``person_id``, the smallest ``source:record_id`` in its cluster.

    Identical records with more than two non-null fields are deduplicated into one profile. Repeated
    records therefore count once, while name-only matches are left for the model to score.
    """
    record_key = concat_ws(":", "source", "record_id")
    non_null_mask = sum(
        isnotnull(name).cast("int") * (1 << i)
        for i, name in enumerate(COMPARISON_FIELDS)
    )
    fields = array(*COMPARISON_FIELDS)
    profile = record(
        shape=non_null_mask,
        fields=fields,
        alone=when(bit_count(non_null_mask) <= 2, record_key),
    )
    records = materialize(
        records.select("source", "record_id", profile.alias("profile"))
    )
    profiles = materialize(
        records.groupBy("profile").agg(
            F.min(record_key).alias("node"), count("*").alias("n")
        )
    )

    model = fit(count_agreement_patterns(profiles))
    components = label_components(
        profiles,
        "node",
        _build_match_edges(profiles, model, min_probability),
        "person_id",
    )
    cluster_sizes = components.groupBy("person_id").agg(
        F.sum("n").alias("person_records")
    )
    labelled = records.join(
        skew_join(components, cluster_sizes, "person_id"), "profile"
    )
    return labelled.select("source", "record_id", "person_id", "person_records")


def count_agreement_patterns(profiles: DataFrame) -> Counter:
    """Return the exact pair count for each (compared fields, agreeing fields) pattern."""
    null_pattern_counts = collect_list(
        struct("shape", col("count").cast("decimal(18,0)").alias("n"))
    )

    def count_null_patterns(df: DataFrame, *group_keys: str) -> DataFrame:
        return (
            df.groupBy(*group_keys, "shape")
            .count()
            .groupBy(*group_keys)
            .agg(null_pattern_counts.alias("shapes"))
        )

    coarse_masks = [mask for mask in _FIELD_MASKS if mask.bit_count() < 2]
    multi_field_masks = [mask for mask in _FIELD_MASKS if mask not in coarse_masks]
    groups = union_all(
        count_null_patterns(
            _explode_field_sets(profiles, coarse_masks), "on", "values"
        ),
        count_null_patterns(
            _partition_groups_by_block(profiles, multi_field_masks),
            "block",
            "on",
            "values",
        ),
    )
    left, right = col("a"), col("b")
    ordered_pair_count = left.n * when(
        left.shape == right.shape, right.n - 1
    ).otherwise(right.n)
    superset_counts = (
        _pair_null_patterns(groups)
        .groupBy(left.shape.bitwiseAND(right.shape), "on")
        .agg(F.sum(ordered_pair_count))
    )
    # At most 3^4 rows. Inclusion-exclusion converts "agree on at least" to "agree on exactly".
    ordered_counts = Counter()
    for compared, mask, pair_count in superset_counts.collect():
        for agreed in _FIELD_MASKS:
            if agreed & mask == agreed:
                ordered_counts[compared, agreed] += (-1) ** (
                    mask ^ agreed
                ).bit_count() * int(pair_count)
    return Counter(
        {
            pattern: pair_count // 2
            for pattern, pair_count in ordered_counts.items()
            if pair_count
        }
    )


def fit(pattern_counts: Counter) -> MatchModel:
    """Fit the match and non-match classes by EM, initialized with rare, high-agreement matches."""
    compared, agreed = np.array(list(pattern_counts), dtype=int).reshape(-1, 2).T
    pair_counts = np.array(list(pattern_counts.values()), dtype=float)

    def estimate_rates(weights: np.ndarray, prior: float) -> np.ndarray:
        return (weights @ _unpack_field_masks(agreed) + prior) / (
            weights @ _unpack_field_masks(compared) + 1
        )

    model = MatchModel(
        1 / np.sqrt(pair_counts.sum() + 4),
        np.full(len(COMPARISON_FIELDS), 0.9),
        estimate_rates(pair_counts, 0.1),
    )
    for _ in range(_EM_ITERATIONS):
        match_counts = pair_counts * model.probability(compared, agreed)
        match_share = (match_counts.sum() + 0.5) / (pair_counts.sum() + 1)
        model = MatchModel(
            match_share,
            estimate_rates(match_counts, 0.9),
            estimate_rates(pair_counts - match_counts, 0.1),
        )
    return model


def _build_match_edges(
    profiles: DataFrame, model: MatchModel, min_probability: float
) -> DataFrame:
    """Build edges that yield the same connected components as linking every matching pair.

    A match must reach ``min_probability`` and agree on at least two fields. If two null patterns in
    a group match, every profile of one matches every profile of the other, so it is enough to link
    each profile to the other pattern's first profile.
    """
    match_patterns = [
        (compared, agreed)
        for compared in _FIELD_MASKS
        for agreed in _FIELD_MASKS
        if agreed & compared == agreed
        and agreed.bit_count() > 1
        and model.probability(np.array(compared), np.array(agreed)) >= min_probability
    ]
    candidates = _partition_groups_by_block(
        profiles, sorted({agreed for _, agreed in match_patterns})
    )
    group_keys = ["block", "on", "values"]
    other = col("other")
    group_window = Window.partitionBy(*group_keys)
    null_pattern_window = Window.partitionBy(*group_keys, "shape")
    pattern_id = col("shape").bitwiseAND(other.shape) * len(_FIELD_MASKS) + col("on")
    return (
        candidates.withColumn("n", count("*").over(group_window))
        .filter("n > 1")
        .withColumn("first", F.min("node").over(null_pattern_window))
        .withColumn("shapes", collect_set(struct("shape", "first")).over(group_window))
        .withColumn("other", explode("shapes"))
        .filter(
            pattern_id.isin(
                [
                    compared * len(_FIELD_MASKS) + agreed
                    for compared, agreed in match_patterns
                ]
            )
        )
        .select("node", other.first.alias("partner"))
    )


def _explode_field_sets(
    profiles: DataFrame, field_masks: Column | list[int]
) -> DataFrame:
    """Return one row per profile and fully populated field set, with those fields' ``values``."""
    mask = col("on")
    non_null_mask = col("profile.shape")
    selected_values = (
        when(mask.bitwiseAND(1 << index) > 0, col("profile.fields")[index])
        for index in range(len(COMPARISON_FIELDS))
    )
    exploded = profiles.withColumn("on", explode(lit(field_masks).cast("array<int>")))
    populated = exploded.filter(mask.bitwiseAND(non_null_mask) == mask)
    return add_columns(
        populated, values=concat_ws("\n", *selected_values), shape=non_null_mask
    )


def _partition_groups_by_block(
    profiles: DataFrame, field_masks: list[int]
) -> DataFrame:
    """Apply :func:`_explode_field_sets` to sets of two or more fields, partitioned by ``block``.

    Profiles that agree on a set also agree on its last two fields, so blocking on that pair never
    splits a group. Each profile is shuffled once per pair, and only then exploded into every set
    ending in that pair.
    """
    masks_by_pair = [[] for _ in _FIELD_MASKS]
    for mask in field_masks:
        field_bits = [
            1 << index for index in range(len(COMPARISON_FIELDS)) if mask >> index & 1
        ]
        masks_by_pair[sum(field_bits[-2:])].append(mask)
    blocks = _explode_field_sets(
        profiles, [pair for pair in _FIELD_MASKS if masks_by_pair[pair]]
    ).select(
        "node",
        "profile",
        col("on").alias("pair"),
        F.hash("on", "values").alias("block"),
    )
    repartitioned = blocks.repartition(
        get_num_compute_partitions(profiles.sparkSession), "block"
    )
    return _explode_field_sets(repartitioned, lit(masks_by_pair)[col("pair")])


def _pair_null_patterns(groups: DataFrame) -> DataFrame:
    """Return all ordered pairs of each group's null-pattern counts (at most 16 patterns each)."""
    return groups.withColumn("a", explode("shapes")).withColumn("b", explode("shapes"))


def _unpack_field_masks(field_masks: np.ndarray) -> np.ndarray:
    return (field_masks[..., None] >> np.arange(len(COMPARISON_FIELDS))) & 1
