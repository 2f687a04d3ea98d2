"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets can reach similarity ``t`` only if their first ``n - ceil(t * n) + 1`` shingles overlap
under *any* global ordering. The first ordering (ascending frequency) generates candidates. Random
orderings then prune them, and only pairs passing all filters are verified (Rong et al., TKDE 2013).

1. Split the distinct texts into blocks and compute each shingle's corpus-wide document frequency.
   Shingles unique to one text cannot be in an intersection, so only their count is kept. Most
   texts have only unique shingles in their prefix and need no further processing.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Group representatives that share a prefix shingle and compare each group within a task. The task
   skips already connected pairs and returns a spanning forest, so pairs are never materialized.
4. Salt oversized groups, replicating the pivot (the most typical member) to every subgroup. Only
   members left outside the group's largest component are then compared across subgroups.

Shingles are compared by their 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    substring,
    unhex,
    when,
    xxhash64,
)

from reconflow.functions.columns import int_divide
from reconflow.llm import tiles
from reconflow.llm.arrays import (
    lengths_to_offsets,
    combine_chunks,
    from_binary,
    from_list_array,
    hash_uint64,
    parent_indices,
    concat_ranges,
    run_starts,
    to_binary,
    to_list_array,
)
from reconflow.llm.frames import (
    compute_num_blocks,
    select_id_and_text,
    quoted_col,
    estimate_row_bytes,
    materialize_to_parquet,
    unique_column_name,
)
from reconflow.llm.words import blank_separated, split_words, text_slices
from reconflow.operators.components import label_components
from reconflow.operators.ranking import top_n_per_group
from reconflow.operators.skew import skew_join
from reconflow.session import get_num_compute_partitions

_LOW_32_BITS_MASK = (1 << 32) - 1
_BLOCKS_PER_TASK = 2
# Caps the members per tile: each member weighs at least the task limit divided by this value.
_MEMBERS_PER_TASK = 1000


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_bytes: int = 4 << 20,
    task_shingles: int = 1 << 20,
) -> DataFrame:
    """Cluster similar documents and return their ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace and A-Z are lowercased. Each document becomes a set of
    ``shingle_words``-word shingles; a shorter document yields a single shingle. Documents are
    linked if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component. ``orders`` is the number of global orderings.
    ``block_bytes`` (text per block) and ``task_shingles`` (approximate shingles per subgroup) bound
    task memory. These three tuning parameters do not affect the result.

    Null or blank texts have empty sets and are never linked. Rows with a null id are not linked
    either and get a null component. Rows are deduplicated on id and text, and rows with the same id
    but different texts share a component. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, orders) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words and orders be positive"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    text = coalesce("text", lit(""))
    texts = select_id_and_text(documents).withColumns(
        {"text": text, "text_key": _content_hash(text)}
    )
    text_keys = materialize_to_parquet(
        texts.select("doc_id", "text_key", estimate_row_bytes().alias("bytes")),
        "text-keys",
    )
    num_blocks = compute_num_blocks(text_keys, col("bytes"), block_bytes)
    shingle_sets = _find_shared_shingles(
        texts.select("text_key", "text"), shingle_words, threshold_fraction, num_blocks
    )

    set_key = when(col("n_shingles") > 0, coalesce("digest", "text_key")).alias(
        "set_key"
    )
    doc_sets = text_keys.drop("bytes").distinct().join(shingle_sets, "text_key")
    doc_sets = materialize_to_parquet(
        doc_sets.select("doc_id", "n_shingles", "text_key", set_key), "set-sizes"
    )
    representatives = doc_sets.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key")
    )
    representatives = materialize_to_parquet(representatives.dropna(), "equal-sets")
    representative_ids = representatives.select(
        "set_key", col("doc_id").alias("linked_id")
    )
    duplicate_edges = doc_sets.join(representative_ids, "set_key").select(
        "doc_id", "linked_id"
    )
    similarity_edges = _link_similar_sets(
        shingle_sets,
        representatives.drop("set_key"),
        threshold_fraction,
        orders,
        task_shingles,
    )
    set_sizes = doc_sets.select("doc_id", "n_shingles")
    return label_components(
        set_sizes, "doc_id", duplicate_edges.union(similarity_edges), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows are also deduplicated on id and text. Rows with no words or a null id are never linked.
    """
    components = jaccard_components(documents, shingle_words, threshold)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    retained_docs = documents.join(
        materialize_to_parquet(duplicate_ids, "near-duplicates"), "doc_id", "left_anti"
    )
    columns = [quoted_col(name) for name in documents.columns]
    tie_breakers = [
        quoted_col(name).cast("string") for name in documents.columns if name != "text"
    ]
    dedup_keys = ["doc_id", xxhash64("text"), col("text").isNull()]
    rank_col = unique_column_name(documents, "rank")
    return top_n_per_group(
        retained_docs, dedup_keys, tie_breakers, position=rank_col
    ).select(*columns)


def _content_hash(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, num_blocks: int
) -> DataFrame:
    """Return each distinct text's set size and, for join candidates, its shared shingles.

    Each block pre-aggregates its shingle counts before they are shuffled to hash buckets, so very
    common shingles do not become hot keys. The totals are returned to the block in the same order.
    """
    bucket_bits = min(30, max(1, math.ceil(math.log2(num_blocks))))
    num_partitions = max(
        get_num_compute_partitions(texts.sparkSession), num_blocks // _BLOCKS_PER_TASK
    )
    texts_by_block = (
        texts.mapInArrow(_deduplicate_partition, texts.schema)
        .withColumn("block", pmod(xxhash64("text_key"), lit(num_blocks)))
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    shingle_counts = texts_by_block.applyInArrow(
        lambda block: _count_shingles(block, shingle_words, bucket_bits),
        "bucket long, block long, marks binary, counts binary",
    )
    frequency_levels = (
        shingle_counts.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequency_levels, "block long, bucket long, levels binary"
        )
    )
    shingle_sets = texts_by_block.cogroup(
        frequency_levels.groupBy("block")
    ).applyInArrow(
        lambda block, block_levels: _order_shingles(
            block, block_levels, shingle_words, threshold
        ),
        "text_key binary, n_shingles long, digest binary, priority long, shared array<long>",
    )
    return materialize_to_parquet(shingle_sets, "shingle-sets")


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition, since all copies would be shuffled to one block."""
    seen_keys = set()
    for batch in batches:
        new_key_indices = {
            key: idx
            for idx, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen_keys
        }
        seen_keys.update(new_key_indices)
        yield batch.take(np.fromiter(new_key_indices.values(), np.int64))


def _deduplicate_block(block: pa.Table) -> pa.Table:
    """Deduplicate and sort a block by ``text_key``."""
    return block.take(np.unique(block["text_key"].to_numpy(), return_index=True)[1])


def _build_shingle_sets(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted shingle vocabulary and distinct (row, shingle) indices, sorted by row."""
    texts = combine_chunks(block["text"])
    row_indices = []
    hashes = []
    for text_slice in text_slices(texts):
        words = split_words(texts[text_slice], blank_separated)
        shingle_starts, shingles = words.ngrams(shingle_words)
        row_indices.append(words.row[shingle_starts] + text_slice.start)
        hashes.append(shingles)
    vocabulary, shingle_ids = np.unique(np.concatenate(hashes), return_inverse=True)
    packed_pairs = np.sort(np.concatenate(row_indices) << 32 | shingle_ids)
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return vocabulary, packed_pairs >> 32, packed_pairs & _LOW_32_BITS_MASK


def _count_shingles(block: pa.Table, shingle_words: int, bucket_bits: int) -> pa.Table:
    """Compute each shingle's document frequency within a block, returning one row per bucket.

    Only the 32 hash bits after the bucket bits are shuffled. A rare collision overestimates the
    frequency of both shingles, which affects the ordering but not the result.
    """
    vocabulary, _, shingle_ids = _build_shingle_sets(
        _deduplicate_block(block), shingle_words
    )
    buckets, lengths = np.unique(vocabulary >> (64 - bucket_bits), return_counts=True)
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "block": pa.repeat(block["block"][0], len(buckets)),
            "marks": to_binary(
                (vocabulary >> (32 - bucket_bits)).astype("<u4"), lengths
            ),
            "counts": to_binary(
                np.bincount(shingle_ids).clip(max=0xFFFF).astype("<u2"), lengths
            ),
        }
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return log-scaled document frequencies for each block's shingles; level 0 means unique."""
    fingerprints, lengths = from_binary(bucket["marks"], "<u4")
    shingle_ids = np.unique(fingerprints, return_inverse=True)[1]
    doc_frequencies = np.bincount(shingle_ids, from_binary(bucket["counts"], "<u2")[0])
    levels = np.ceil(2 * np.log2(doc_frequencies)).astype(np.uint8)[shingle_ids]
    return bucket.select(["block", "bucket"]).append_column(
        "levels", to_binary(levels, lengths)
    )


def _order_shingles(
    block: pa.Table, block_levels: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Sort each text's shared shingles by frequency level and compute its set metadata.

    ``digest`` identifies the set and is null if no other text can match. ``shared`` lists the
    shingles above level 0, rarest first, and is populated for one row per digest. ``priority``
    increases with the frequency of the rarest shingles, so the most typical member of a group of
    near-duplicates ranks highest.
    """
    block = _deduplicate_block(block)
    vocabulary, row_indices, shingle_ids = _build_shingle_sets(block, shingle_words)
    levels = from_binary(block_levels.sort_by("bucket")["levels"], "u1")[0].astype(
        np.int64
    )[shingle_ids]
    set_sizes = np.bincount(row_indices, minlength=block.num_rows)
    n_shared = np.bincount(row_indices[levels > 0], minlength=block.num_rows)
    prefix_lengths = _prefix_lengths(set_sizes, n_shared, threshold)
    is_candidate = (set_sizes > 0) & (prefix_lengths > 0)

    digests = [None] * block.num_rows
    first_row_by_digest = {}
    offsets = lengths_to_offsets(set_sizes)
    for idx in np.flatnonzero(is_candidate):
        shingles = vocabulary[shingle_ids[offsets[idx] : offsets[idx + 1]]]
        digests[idx] = hashlib.blake2b(shingles, digest_size=16).digest()
        first_row_by_digest.setdefault(digests[idx], idx)
    is_representative = np.isin(
        np.arange(block.num_rows), list(first_row_by_digest.values())
    )

    sorted_keys = np.sort(
        (row_indices << 40 | levels << 32 | shingle_ids)[
            is_representative[row_indices] & (levels > 0)
        ]
    )
    lengths = n_shared * is_representative
    prefix_lengths = prefix_lengths * is_representative
    prefix_keys = sorted_keys[
        concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)
    ]
    level_sum = np.bincount(
        prefix_keys >> 40, prefix_keys >> 32 & 0xFF, minlength=block.num_rows
    )
    mean_level = level_sum / _prefix_lengths(set_sizes, set_sizes, threshold)
    tie_breakers = from_binary(block["text_key"], "<u8")[0][::2] >> 14
    shared_shingles = vocabulary[sorted_keys & _LOW_32_BITS_MASK].view(np.int64)
    return pa.table(
        {
            "text_key": block["text_key"],
            "n_shingles": set_sizes,
            "digest": pa.array(digests, pa.binary()),
            "priority": (32 * mean_level).astype(np.int64) << 50
            | tie_breakers.view(np.int64),
            "shared": to_list_array(
                shared_shingles, lengths, pa.array(~is_representative)
            ),
        }
    )


def _prefix_lengths(
    set_sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared shingles in each set's prefix; unique shingles sort first."""
    return n_shared + set_sizes * threshold.numerator // -threshold.denominator + 1


def _build_candidate_groups(
    shingle_sets: DataFrame, representatives: DataFrame, threshold: Fraction
) -> DataFrame:
    """Group sets so that every potential match sharing a prefix shingle is in a common group.

    All sets in a shingle's posting list are assigned to the group of its highest-priority set, the
    pivot. Near-duplicates share many shingles with the same pivot, so they form a few groups rather
    than one per shingle. A posting's ``reach`` is the size of the largest set it could match if
    this were their first common shingle (positional filtering).
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    set_size = col("n_shingles")
    n_shared = col("n_shared")
    prefix_length = (
        size("shared")
        - int_divide(set_size * numerator + denominator - 1, denominator)
        + 1
    )
    prefixes = shingle_sets.filter(col("digest").isNotNull()).select(
        "text_key",
        "n_shingles",
        "priority",
        size("shared").cast("long").alias("n_shared"),
        F.slice("shared", 1, prefix_length.cast("int")).alias("prefix"),
    )
    postings = (
        materialize_to_parquet(prefixes.join(representatives, "text_key"), "prefixes")
        .select("*", posexplode("prefix").alias("position", "shingle"))
        .withColumn(
            "reach",
            int_divide(
                (n_shared - col("position")) * (numerator + denominator), numerator
            )
            - set_size,
        )
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.max("priority").alias("group"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("longest_reach"),
    )
    members = (
        skew_join(postings, shingle_stats.filter(col("holders") > 1), "shingle")
        .filter((col("reach") >= col("smallest")) & (set_size <= col("longest_reach")))
        .withColumn("pivot", col("priority") == col("group"))
        .select("group", "doc_id", "text_key", "n_shared", "pivot")
    )
    return materialize_to_parquet(members.distinct(), "candidate-groups")


def _link_similar_sets(
    shingle_sets: DataFrame,
    representatives: DataFrame,
    threshold: Fraction,
    orders: int,
    task_shingles: int,
) -> DataFrame:
    """Return edges with the same connected components as all similar pairs of representatives."""

    def compute_edges(assignments: DataFrame, tile_keys: list[str]) -> DataFrame:
        candidate_sets = shingle_sets.filter(col("digest").isNotNull()).drop("digest")
        tile_members = assignments.select(
            "group", *tile_keys, "text_key", "label", "probes"
        )
        tile_sets = tile_members.join(candidate_sets, "text_key")
        spanning_forest = tile_sets.groupBy("group", *tile_keys).applyInArrow(
            lambda tile: _link_tile(tile, threshold, orders),
            "doc_id long, linked_id long",
        )
        return materialize_to_parquet(spanning_forest, "shingle-links")

    members = _build_candidate_groups(shingle_sets, representatives, threshold)
    weight = greatest("n_shared", lit(task_shingles // _MEMBERS_PER_TASK))
    oversized_groups = tiles.find_oversized_groups(
        members, ["group"], task_shingles, parts=weight
    )
    member_salt = array(tiles.compute_salt(col("doc_id"), "parts"))
    salts = when(col("pivot"), tiles.all_salts("parts")).otherwise(member_salt)
    salted_members = tiles.with_salt_counts(
        members, oversized_groups, ["group"]
    ).withColumn("part", explode(salts))
    edges = compute_edges(
        salted_members.withColumns({"label": col("doc_id"), "probes": lit(True)}),
        ["part"],
    )
    if oversized_groups.isEmpty():
        return edges

    labeled_members = label_components(
        members.join(oversized_groups, "group", "left_semi"), "doc_id", edges, "label"
    )
    labeled_members = materialize_to_parquet(labeled_members, "crowded-groups")
    largest_components = top_n_per_group(
        labeled_members.groupBy("group", "label").count(),
        ["group"],
        [desc("count"), "label"],
    )
    probe_side = materialize_to_parquet(
        labeled_members.join(largest_components, ["group", "label"], "left_anti"),
        "outsiders",
    )
    build_side = labeled_members.join(
        probe_side.select("group").distinct(), "group", "left_semi"
    )
    join_inputs = probe_side.withColumn("probes", lit(True)).unionByName(
        build_side.withColumn("probes", lit(False))
    )
    tiled_inputs = tiles.assign_cross_join_tiles(
        join_inputs, ["group"], col("probes"), col("doc_id"), weight, task_shingles
    )
    return edges.union(compute_edges(tiled_inputs, tiles.TILE_KEYS))


class _TileSets(NamedTuple):
    """One set of dense integer ids per tile member, stored as a flat array with offsets."""

    items: np.ndarray
    bounds: np.ndarray

    def overlaps(
        self, member: int, candidates: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Return the size of the member's intersection with each candidate."""
        member_items = self.items[self.bounds[member] : self.bounds[member + 1]]
        lengths = self.bounds[candidates + 1] - self.bounds[candidates]
        scratch[member_items] = True
        in_intersection = scratch[
            self.items[concat_ranges(self.bounds[candidates], lengths)]
        ]
        scratch[member_items] = False
        return np.add.reduceat(
            in_intersection, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


class _PrefixJoin:
    """A tile's prefixes under each global ordering, with an inverted index on the first."""

    def __init__(self, tile: pa.Table, threshold: Fraction, orders: int):
        shingles, lengths = from_list_array(tile["shared"])
        vocabulary, shingle_ids = np.unique(
            shingles.view(np.uint64), return_inverse=True
        )
        self.over = threshold.numerator
        self.both = threshold.numerator + threshold.denominator
        self.sizes = tile["n_shingles"].to_numpy()
        self.sets = _TileSets(shingle_ids, lengths_to_offsets(lengths))
        self.scratch = np.zeros(len(vocabulary), bool)

        prefix_lengths = _prefix_lengths(self.sizes, lengths, threshold)
        prefix_indices = concat_ranges(self.sets.bounds[:-1], prefix_lengths)
        offsets = lengths_to_offsets(prefix_lengths)
        self.prefixes = [_TileSets(shingle_ids[prefix_indices], offsets)]
        for _ in range(1, orders):
            vocabulary = hash_uint64(vocabulary)
            sorted_keys = np.sort(
                parent_indices(lengths) << 32
                | vocabulary.argsort().argsort()[shingle_ids]
            )
            self.prefixes.append(
                _TileSets(sorted_keys[prefix_indices] & _LOW_32_BITS_MASK, offsets)
            )

        self.holder = parent_indices(prefix_lengths)
        suffix_lengths = lengths[self.holder] - concat_ranges(0, prefix_lengths)
        self.reach = suffix_lengths * self.both // self.over - self.sizes[self.holder]
        self.postings = np.argsort(shingle_ids[prefix_indices])
        self.n_postings = np.bincount(shingle_ids[prefix_indices])
        self.first_posting = lengths_to_offsets(self.n_postings)

    def candidates(self, member: int) -> np.ndarray:
        """Return the members that pass the first ordering's prefix and positional filters."""
        shingle_ids, offsets = self.prefixes[0]
        member_slice = slice(offsets[member], offsets[member + 1])
        posting_counts = self.n_postings[shingle_ids[member_slice]]
        hits = self.postings[
            concat_ranges(self.first_posting[shingle_ids[member_slice]], posting_counts)
        ]
        candidates = self.holder[hits]
        passes_filter = (self.reach[hits] >= self.sizes[member]) & (
            np.repeat(self.reach[member_slice], posting_counts)
            >= self.sizes[candidates]
        )
        return np.flatnonzero(np.bincount(candidates[passes_filter]))

    def similar(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that pass the remaining prefix filters and the exact Jaccard check."""
        for prefixes in self.prefixes[1:]:
            candidates = candidates[
                prefixes.overlaps(member, candidates, self.scratch) > 0
            ]
        intersection_sizes = self.sets.overlaps(member, candidates, self.scratch)
        return candidates[
            intersection_sizes * self.both
            >= (self.sizes[member] + self.sizes[candidates]) * self.over
        ]


def _link_tile(tile: pa.Table, threshold: Fraction, orders: int) -> pa.Table:
    """Merge each probe row's component with those of similar members and return the new edges.

    Candidates are checked by descending priority in batches of increasing size, because a single
    match with a component lets all its other members be skipped.
    """
    tile = tile.sort_by([("priority", "descending")])
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    is_pending = np.ones(tile.num_rows, bool)
    prefix_join = _PrefixJoin(tile, threshold, orders) if tile.num_rows > 1 else None
    for member in np.flatnonzero(tile["probes"].to_numpy()):
        is_pending[member] = False
        needs_comparison = is_pending & (labels != labels[member])
        if not needs_comparison.any():
            continue
        candidates = prefix_join.candidates(member)
        batch_size = 8
        candidates = candidates[needs_comparison[candidates]]
        while len(candidates):
            labels_to_merge = labels[
                np.append(prefix_join.similar(member, candidates[:batch_size]), member)
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            candidates = candidates[batch_size:][
                labels[candidates[batch_size:]] != labels[member]
            ]
            batch_size *= 8
    changed_labels, first_indices = np.unique(
        initial_labels[initial_labels != labels], return_index=True
    )
    return pa.table(
        {
            "doc_id": changed_labels,
            "linked_id": labels[initial_labels != labels][first_indices],
        }
    )
