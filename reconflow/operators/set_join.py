"""Set similarity joins on the tokens that two texts share, regardless of position.

``probes`` has a text column ``probe`` and ``targets`` a text column ``target``. Other columns are
passed through. Deduplicate the texts on both sides first, as the cost grows with the row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    least,
    lit,
    max_by,
    pmod,
    size,
)

from reconflow.functions.columns import int_divide
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.reshape import with_pushdown_barrier, add_columns
from reconflow.operators.signatures import (
    repartition_by_id,
    count_postings,
    missing_tokens_lower_bound,
    marks,
    rank_by_rarity,
    materialize_with_features,
    sharded_join,
    with_texts,
)
from reconflow.session import materialize

# Maximum number of seed candidates to score for each requested top match.
_MAX_SEED_CANDIDATES = 4


def jaccard_join(
    probes: DataFrame,
    targets: DataFrame,
    tokenize: Callable[[Column], Column],
    min_percent: int,
    best: int | None = None,
    per: str = "target",
) -> DataFrame:
    """Return each pair with a Jaccard ``similarity`` of at least ``min_percent / 100``, once.

    ``tokenize`` must return an array of distinct tokens. Uses prefix filtering (Xiao et al., WWW
    2008): with both sets sorted by ascending token frequency, a pair can only reach the required
    overlap if its first shared token lies in a prefix of each set. Only prefix tokens are joined.

    Set ``best`` to search for each probe's top ``best`` values of the target column ``per``. Most
    less similar pairs are then pruned, but ties are always kept. A first pass scores a few seed
    candidates with the closest fingerprints, and uses them to raise each probe's threshold.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    output_cols = [*probes.columns, *targets.columns]
    probes, targets = materialize_with_features(probes, targets, tokenize)
    total_size = col("probe_size") + col("target_size")
    num_shared = col("shared")
    threshold = col("probe_bar")
    max_overlap = least(
        col("probe_size") - missing_tokens_lower_bound("probe", "target"),
        col("target_size") - missing_tokens_lower_bound("target", "probe"),
    )

    def explode_tokens(df: DataFrame, side: str) -> DataFrame:
        extra_cols = [*marks(side), threshold] if side == "probe" else marks(side)
        return df.select(*extra_cols, explode(tokenize(col(side))).alias("signature"))

    def get_prefix_tokens(df: DataFrame, side: str, percent: Column | int) -> DataFrame:
        tokens = explode_tokens(repartition_by_id(df, side), side)
        num_remaining = col(f"{side}_size") - col("rarity")
        in_prefix = 100 * num_remaining >= percent * col(f"{side}_size")
        prefix_tokens = rank_by_rarity(tokens, counts, side).filter(in_prefix)
        return prefix_tokens.withColumn(f"{side}_room", num_remaining).drop("rarity")

    def meets_threshold(overlap: Column) -> Column:
        return (100 + threshold) * overlap >= threshold * total_size

    def find_candidates(bounded_probes: DataFrame) -> DataFrame:
        return sharded_join(
            get_prefix_tokens(bounded_probes, "probe", threshold), postings
        ).filter(
            meets_threshold(least("probe_room", "target_room"))
            & meets_threshold(max_overlap)
        )

    def verify_candidates(
        candidates: DataFrame, bounded_probes: DataFrame
    ) -> DataFrame:
        overlap = size(array_intersect(tokenize(col("probe")), tokenize(col("target"))))
        pairs = with_texts(candidates, bounded_probes, targets)
        return with_pushdown_barrier(pairs, shared=overlap).filter(
            meets_threshold(num_shared)
        )

    counts = count_postings(explode_tokens(targets, "target"))
    postings = get_prefix_tokens(targets, "target", min_percent)
    bounded_probes = add_columns(probes, probe_bar=min_percent)
    if best:
        bucket = pmod(F.hash("target_id"), lit(_MAX_SEED_CANDIDATES * best))
        closest_id = max_by("target_id", max_overlap / total_size).alias("target_id")
        seeds = verify_candidates(
            find_candidates(bounded_probes).groupBy("probe_id", bucket).agg(closest_id),
            bounded_probes,
        )
        percent = (
            F.max(int_divide(100 * num_shared, total_size - num_shared))
            .cast("int")
            .alias("probe_bar")
        )
        seed_scores = seeds.groupBy("probe_id", per).agg(percent)
        ranked = top_n_per_group(
            seed_scores, ["probe_id"], [threshold.desc()], best, position="_position"
        )
        thresholds = ranked.filter(col("_position") == best).select(
            "probe_id", threshold
        )
        bounded_probes = probes.join(thresholds, "probe_id", "left").fillna(
            min_percent, "probe_bar"
        )
        bounded_probes = materialize(bounded_probes)
    pairs = verify_candidates(find_candidates(bounded_probes), bounded_probes)
    return pairs.select(
        *output_cols, (num_shared / (total_size - num_shared)).alias("similarity")
    )
