"""Candidate generation for similarity joins.

A similarity join becomes an equi-join once each text is mapped to signatures such that similar texts
must share at least one. Rows here have a ``signature`` column: *postings* on the indexed side and
*probes* on the query side. Each row holds its text's id and fingerprints. Only short texts are
inlined, so the cost of a very long text is linear in its length rather than quadratic.

The number of pairs sharing a signature is quadratic in the number of texts. Pairs are therefore
filtered in the task that generates them, and only those that pass are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    right,
    row_number,
    sequence,
    shiftleft,
    size,
    spark_partition_id,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from reconflow.functions.text import split_words
from reconflow.operators.sieve import bloom_prefilter
from reconflow.session import materialize, run_concurrently, get_num_compute_partitions

# Minimum shard sizes. Shards grow once each core would get more than _CELLS_PER_CORE grid cells.
PROBES_PER_SHARD = 2000
POSTINGS_PER_SHARD = 2000
_CELLS_PER_CORE = 16
# Caps the size of broadcast counts. Any signature past this limit is a tiny share of the work.
MAX_SHARDED_SIGNATURES = 100_000
_FINGERPRINT_WORDS = 4
_LONGEST_CARRIED = 160
# Caps the rows a task shuffles per probe for pairs with a text too long to inline.
_NUM_TARGET_BUCKETS = 16
# An id uses 33 bits for the row number, which leaves room for eight million partitions.
_ID_BITS = 56
# Seed candidates match on word prefixes or suffixes of these widths, up to a maximum target frequency.
_AFFIX_WIDTHS = (5, 8)
_MAX_AFFIX_FREQUENCY = 400


def repartition_for_compute(df: DataFrame, *columns: str) -> DataFrame:
    """Distribute rows across all tasks before a CPU-intensive step."""
    # Hash the columns, as Spark would optimize away a repartition on the preceding grouping keys.
    return df.repartition(
        get_num_compute_partitions(df.sparkSession), xxhash64(*columns)
    )


def repartition_by_id(df: DataFrame, side: str) -> DataFrame:
    """Repartition by text id so that :func:`rank_by_rarity` need not shuffle the signatures."""
    return df.repartition(get_num_compute_partitions(df.sparkSession), f"{side}_id")


def materialize_with_features(
    probes: DataFrame,
    targets: DataFrame,
    tokenize: Callable[[Column], Column],
    target_order: str | None = None,
) -> list[DataFrame]:
    """Materialize both sides with the feature columns listed by :func:`marks`, dropping null texts.

    Target ids increase with the ``target_order`` column, so they can replace it as a tie-breaker.
    """

    def materialize_side(
        df: DataFrame, side: str, order: str | None = None
    ) -> DataFrame:
        tokens = tokenize(col(side))
        token_bits = transform(
            tokens, lambda token: pmod(F.hash(token), 64 * _FINGERPRINT_WORDS)
        )
        characters = array_remove(split(side, ""), "")
        char_offsets = transform(
            characters, lambda char: F.ascii(char) % (8 * _FINGERPRINT_WORDS) * 8
        )
        mask_exprs = {
            "_places": "1L << bit",
            "_tallies": "1L << bit | (held << 1 & 255L << bit)",
        }
        fingerprint_exprs = (
            f"aggregate({source}, 0L, (held, bit) -> if(bit >> 6 = {word}, held | {mask}, held))"
            for source, mask in mask_exprs.items()
            for word in range(_FINGERPRINT_WORDS)
        )
        numeric_features = (
            F.length(side),
            size("_places"),
            *map(expr, fingerprint_exprs),
        )
        features = [
            monotonically_increasing_id(),
            when(is_inlined(F.length(side)), col(side)),
            # Non-nullable features let the joins skip a null check on every pair.
            *(coalesce(feature, lit(0)) for feature in numeric_features),
        ]
        texts = df.filter(isnotnull(side))
        texts = (
            _range_partition_and_sort(texts, order)
            if order
            else repartition_for_compute(texts, side)
        )
        texts = texts.withColumns({"_places": token_bits, "_tallies": char_offsets})
        return materialize(
            texts.withColumns(dict(zip(marks(side), features))).drop(*mask_exprs)
        )

    return run_concurrently(
        lambda: materialize_side(probes, "probe"),
        lambda: materialize_side(targets, "target", target_order),
    )


def marks(side: str) -> list[str]:
    """Return the feature column names: id, inlined text, length, token count and two fingerprints.

    In the ``bits`` fingerprint, each token sets one bit. In ``letters``, each character sets the
    next free bit of its assigned byte, which gives order-independent character counts.
    """
    fingerprints = (
        f"{kind}_{i}" for kind in ("bits", "letters") for i in range(_FINGERPRINT_WORDS)
    )
    return [
        f"{side}_{feature}"
        for feature in ("id", "short", "length", "size", *fingerprints)
    ]


def is_inlined(length: Column) -> Column:
    """True if a text of this length is inlined in its feature columns (see :func:`marks`)."""
    return length <= _LONGEST_CARRIED


def all_texts_inlined(probes: DataFrame, targets: DataFrame) -> bool:
    """True if all texts are inlined, so every pair can be scored directly in the signature join."""
    lengths = (
        probes.select("probe_length")
        .union(targets.select("target_length"))
        .toDF("length")
    )
    return lengths.filter(~is_inlined(col("length"))).count() == 0


def target_bucket() -> Column:
    """Hash targets evenly into a fixed number of buckets."""
    return pmod(xxhash64("target_id"), lit(_NUM_TARGET_BUCKETS))


def with_texts(
    candidates: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
    exact_on: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate candidate pairs and join them to their full probe and target rows."""
    id_cols = ["probe_id", "target_id"]
    num_partitions = get_num_compute_partitions(probes.sparkSession)
    pairs = candidates.select(id_cols).repartition(num_partitions, *id_cols).distinct()
    return pairs.join(probes, "probe_id").join(targets, ["target_id", *exact_on])


def select_best_per_probe(pairs: DataFrame, score: Column) -> DataFrame:
    """Return the ids of each probe's best pair: highest ``score`` (max 100), then lowest target id.

    Pairs with a null score produce one row per target bucket (``lot``), with a null ``target_id``
    if the bucket has several of their targets. Pairs are aggregated map-side, so each task
    shuffles a bounded number of rows per probe, regardless of how many targets match.
    """
    # A single numeric rank keeps this a hash aggregate. A struct would sort and spill every pair.
    score_gap = coalesce(100 - score, lit(0)).cast("bigint")
    rank = shiftleft(score_gap, _ID_BITS) + col("target_id")
    bucket = when(isnull(score), target_bucket()).alias("lot")
    best = pairs.groupBy("probe_id", bucket).agg(
        F.min(rank).alias("rank"), F.max(rank).alias("last")
    )
    is_resolved = isnull("lot") | (col("rank") == col("last"))
    target_id = when(is_resolved, col("rank") % (1 << _ID_BITS))
    return best.select("probe_id", "lot", target_id.alias("target_id"))


def missing_tokens_lower_bound(
    side: str, other_side: str, kind: str = "bits"
) -> Column:
    """Use fingerprints to compute a lower bound on the tokens in ``side`` but not ``other_side``.

    This is the bitmap filter of Sandes, Teodoro and Melo (Information Systems, 2020). With
    ``kind='letters'``, it bounds the missing characters instead, including duplicates.
    """
    counts = (
        f"bit_count({side}_{kind}_{i} & ~{other_side}_{kind}_{i})"
        for i in range(_FINGERPRINT_WORDS)
    )
    return expr(" + ".join(counts))


def find_seed_candidates(
    probes: DataFrame, targets: DataFrame, exact_on: Sequence[str]
) -> DataFrame:
    """Cheaply estimate each probe's best match among targets sharing a rare word prefix or suffix.

    A shorter affix is enough if all other words are equal. Each probe is compared with a bounded
    number of targets and may get a poor match or none. The seed only provides a lower bound on the
    score for the exact search.
    """
    short_affixes = (left, 3), (right, 5)

    def build_affix_signatures(df: DataFrame, side: str) -> DataFrame:
        affixes = (
            extract("_word", lit(width))
            for extract in (left, right)
            for width in _AFFIX_WIDTHS
        )
        words_df = df.withColumn("_word", explode(split_words(side)))
        other_words = replace(col(side), col("_word"))
        keys = [
            *zip(affixes),
            *(
                (other_words, extract("_word", lit(width)))
                for extract, width in short_affixes
            ),
        ]
        signatures = array_distinct(array(*(xxhash64(*exact_on, *key) for key in keys)))
        return words_df.select(explode(signatures).alias("signature"), *marks(side))

    postings = build_affix_signatures(targets, "target")
    frequent_signatures = count_postings(postings).filter(
        col("postings") > _MAX_AFFIX_FREQUENCY
    )
    lookups, postings = (
        df.join(broadcast(frequent_signatures), "signature", "left_anti").repartition(
            get_num_compute_partitions(df.sparkSession), "signature"
        )
        for df in (build_affix_signatures(probes, "probe"), postings)
    )
    missing = missing_tokens_lower_bound("probe", "target"), missing_tokens_lower_bound(
        "target", "probe"
    )
    # A text that contains most of the other is a good seed even if it has extra words.
    closest = min_by("target_id", sum(missing) + 3 * least(*missing)).alias("target_id")
    seeds = (
        lookups.join(postings.hint("merge"), "signature")
        .groupBy("probe_id")
        .agg(closest)
    )
    return seeds.join(probes, "probe_id").join(targets, ["target_id", *exact_on])


def count_postings(postings: DataFrame) -> DataFrame:
    """Count ``postings`` per signature, keeping only the most frequent so they can be broadcast."""
    counts = postings.groupBy("signature").agg(count("*").alias("postings"))
    return materialize(_get_top_signatures(counts, col("postings")))


def rank_by_rarity(
    df: DataFrame, counts: DataFrame, side: str, *within: str
) -> DataFrame:
    """Rank each text's signatures, rarest first, in a zero-based ``rarity`` column.

    Also adds the ``postings`` count, which is 0 for signatures too rare to appear in ``counts``.
    The ranking restarts for each value of the ``within`` columns.
    """
    rarity_window = Window.partitionBy(f"{side}_id", *within).orderBy(
        "postings", "signature"
    )
    return _join_posting_counts(df, counts).withColumn(
        "rarity", row_number().over(rarity_window) - 1
    )


def with_posting_counts(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the number of matching ``postings`` to each probe, or 0 for the rarest signatures."""
    return _join_posting_counts(probes.drop("postings"), count_postings(postings))


def exclude_largest_group_self_pairs(
    probes: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rewrite signatures so that each signature's largest group is never joined to itself.

    That group gets a rehashed signature, which only probes from other groups look up. Pairs within
    smaller groups are still generated, but never outnumber the cross-group pairs. Rows with a null
    group pair with every group. Only the signatures with the largest groups are rewritten.
    """
    group_sizes = (
        postings.dropna(subset="target_group")
        .groupBy("signature", "target_group")
        .count()
    )
    largest_groups = group_sizes.groupBy("signature").agg(
        max_by("target_group", "count").alias("largest"),
        F.max("count").alias("members"),
    )
    largest_groups = broadcast(
        materialize(_get_top_signatures(largest_groups, col("members")).drop("members"))
    )
    probes, postings = (
        df.join(largest_groups, "signature", "left") for df in (probes, postings)
    )
    original = col("signature")
    rehashed = xxhash64("signature")
    is_other_group = isnotnull("largest") & ~equal_null("probe_group", "largest")
    probe_signatures = when(is_other_group, array(original, rehashed)).otherwise(
        array(original)
    )
    posting_signature = when(col("target_group") == col("largest"), rehashed).otherwise(
        original
    )
    return (
        probes.withColumn("signature", explode(probe_signatures)).drop("largest"),
        postings.withColumn("signature", posting_signature).drop("largest"),
    )


def sharded_join(
    probes: DataFrame,
    postings: DataFrame,
    probe_id_col: str = "probe_id",
    posting_id_col: str = "target_id",
) -> DataFrame:
    """Join on ``signature``, splitting each hot signature into a grid of cells.

    The cost of this join depends on the pairs compared rather than the bytes read, so adaptive
    execution would leave hot keys unsplit and coalesce the partitions. Each row is assigned by id
    to one shard of its own side and replicated to every shard of the other side. Each probe must
    include its signature's ``postings`` count, and ``probes`` is read twice.

    Cell size scales with the total workload, because fixed-size cells would make replication
    quadratic in the number of texts. Postings that no probe looks up are dropped before the shuffle.
    """
    signature_counts = materialize(
        probes.groupBy("signature").agg(
            count("*").alias("probes"),
            greatest(F.max("postings"), lit(1)).alias("postings"),
        )
    )
    postings = bloom_prefilter(postings, signature_counts, "signature")
    join_keys = ["signature", "probe_shard", "posting_shard"]
    num_pairs = col("probes") * col("postings")
    num_cells = _CELLS_PER_CORE * probes.sparkSession.sparkContext.defaultParallelism
    shard_size = sqrt(F.sum(num_pairs).over(Window.partitionBy()) / num_cells)
    shard_counts = _get_top_signatures(signature_counts, num_pairs).select(
        "signature",
        ceil(col("probes") / greatest(shard_size, lit(PROBES_PER_SHARD))),
        ceil(col("postings") / greatest(shard_size, lit(POSTINGS_PER_SHARD))),
    )
    shard_counts = broadcast(
        shard_counts.toDF(*join_keys).filter("probe_shard * posting_shard > 1")
    )

    def assign_shards(
        df: DataFrame, id_col: str, shard_col: str, other_shard_col: str
    ) -> DataFrame:
        return (
            df.join(shard_counts, "signature", "left")
            .fillna(1, [shard_col, other_shard_col])
            .withColumn(shard_col, pmod(xxhash64(id_col), shard_col))
            .withColumn(
                other_shard_col, explode(sequence(lit(0), col(other_shard_col) - 1))
            )
            .repartition(get_num_compute_partitions(df.sparkSession), *join_keys)
        )

    probes = assign_shards(
        probes.drop("postings"), probe_id_col, "probe_shard", "posting_shard"
    )
    postings = assign_shards(postings, posting_id_col, "posting_shard", "probe_shard")
    # Force a sort-merge join: Spark's size estimates ignore explode, so it could broadcast the postings.
    return probes.join(postings.hint("merge"), join_keys).drop(
        "probe_shard", "posting_shard"
    )


def filter_after_join(pairs: DataFrame, condition: Column) -> DataFrame:
    """Filter pairs in the join's task without pushing the predicate into the join condition."""
    # Spark does not push down filters that reference the partition id, which is never negative.
    return pairs.filter(condition | (spark_partition_id() < 0))


def _range_partition_and_sort(df: DataFrame, order: str) -> DataFrame:
    partitioned = df.repartitionByRange(
        get_num_compute_partitions(df.sparkSession), order
    )
    return partitioned.sortWithinPartitions(order)


def _get_top_signatures(signatures: DataFrame, weight: Column) -> DataFrame:
    return signatures.orderBy(weight.desc(), "signature").limit(MAX_SHARDED_SIGNATURES)


def _join_posting_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    return df.join(broadcast(counts), "signature", "left").fillna(0, "postings")
