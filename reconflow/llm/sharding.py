"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child of the current node is scored as ``ln(u) / weight``, where ``u`` is a
hash of the row's key and the child's name. The highest score is selected, so each child is chosen
in proportion to its weight (Weil et al., SC 2006; Schindelhauer and Schomaker, SPAA 2005). A
child's score is independent of its siblings. When the tree changes, a row's path therefore diverges
only where it enters a subtree that gained weight or leaves one that lost weight.

The tree is embedded in the query plan as a single literal, so the expression does not grow with the
number of shards. Each row scores only the children of the three nodes on its path.
"""

import json
import math
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    from_json,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from reconflow.functions.columns import ColumnOrName, column, bind_once
from reconflow.llm.frames import quoted_col, materialize_to_parquet, unique_column_name

TOPOLOGY_LEVELS = ("region", "rack", "shard")
# Approximate number of hash buckets, across all shards, used to assign slot numbers.
SLOT_RANGES = 1 << 17

_NODE_TYPE = (
    "struct<path string, weight double, first int, last int, "
    "place struct<region string, rack string, shard int>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf node. Racks and regions sum their shards' weights; a zero-weight shard gets no rows."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases that region's weight, so rows also move to its other shards, but nowhere else.
    """
    racks = [shard // shards_per_rack for shard in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def compute_placement(
    key: ColumnOrName, tree: Sequence[Shard], seed: int = 0
) -> Column:
    """Return a key's (``region``, ``rack``, ``shard``) struct. Null is treated as a regular key."""
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("shard numbers must be unique")
    if not all(0 <= leaf.weight < math.inf for leaf in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    nodes_json = json.dumps(
        _flatten_tree([leaf for leaf in tree if leaf.weight]), default=int
    )
    nodes = from_json(lit(nodes_json), f"array<{_NODE_TYPE}>")
    return bind_once(
        xxhash64(lit(seed), column(key)), lambda key_hash: _select_leaf(key_hash, nodes)
    )


def assign_shards(
    df: DataFrame, key: ColumnOrName, tree: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index per shard.

    For a given seed, the shard depends only on the key and the tree. Slots are ordered by a hash of
    the whole row, so each shard is read in shuffled order. To avoid loading a whole shard into one
    task, rows are numbered within hash buckets and offset by the cumulative bucket counts.

    Rows with equal or null keys share a shard, and duplicate rows get distinct slots. Existing
    columns with these four names are replaced and all others preserved. Empty input yields no rows.
    """
    placement_col, hash_col, bucket_col, offset_col = (
        unique_column_name(df, n) for n in ("place", "draw", "part", "shift")
    )
    data_cols = [quoted_col(name) for name in df.drop(*TOPOLOGY_LEVELS, "slot").columns]
    sharded_df = df.select(
        *data_cols,
        compute_placement(key, tree, seed).alias(placement_col),
        xxhash64(lit(seed), *(quoted_col(n).cast("string") for n in df.columns)).alias(
            hash_col
        ),
    )
    buckets_per_shard = max(1, SLOT_RANGES // len(tree))
    sharded_df = sharded_df.select(*data_cols, f"{placement_col}.*", hash_col)
    sharded_df = materialize_to_parquet(
        sharded_df.withColumn(bucket_col, pmod(hash_col, lit(buckets_per_shard))),
        "placed-rows",
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - col("count")
    offsets_df = (
        sharded_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, bucket_offset.alias(offset_col))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", bucket_col).orderBy(hash_col)) - 1
    )
    return sharded_df.join(offsets_df, ["shard", bucket_col]).select(
        *data_cols, *TOPOLOGY_LEVELS, (col(offset_col) + index_in_bucket).alias("slot")
    )


def _flatten_tree(leaves: list[Shard]) -> list[dict]:
    """Flatten the tree breadth-first. A node's children are at indices ``first`` through ``last``."""
    nodes, queue = [], deque([("", 0, leaves)])
    while queue:
        path, depth, subtree_leaves = queue.popleft()
        node = {
            "path": path,
            "weight": sum(float(leaf.weight) for leaf in subtree_leaves),
        }
        nodes.append(node)
        if depth == len(TOPOLOGY_LEVELS):
            node["place"] = {
                level: getattr(subtree_leaves[0], level) for level in TOPOLOGY_LEVELS
            }
            continue
        children = defaultdict(list)
        for leaf in subtree_leaves:
            names = (
                str(getattr(leaf, level)) for level in TOPOLOGY_LEVELS[: depth + 1]
            )
            children["/".join(names)].append(leaf)
        node["first"] = len(nodes) + len(queue)
        node["last"] = node["first"] + len(children) - 1
        queue.extend((child, depth + 1, children[child]) for child in sorted(children))
    return nodes


def _select_leaf(key_hash: Column, nodes: Column) -> Column:
    """Descend from the root via the highest-scoring child, breaking ties by lowest index."""

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, nodes[child]["path"]), 11)
        score = log((bits + 1) / 2.0**53) / nodes[child]["weight"]
        return struct((-score).alias("cost"), child.alias("child"))

    def select_child(parent: Column, _level: Column) -> Column:
        children = sequence(nodes[parent]["first"], nodes[parent]["last"])
        return array_min(transform(children, score_child))["child"]

    return nodes[aggregate(lit(list(TOPOLOGY_LEVELS)), lit(0), select_child)]["place"]
