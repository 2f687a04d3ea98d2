"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reconflow.operators.skew import skew_join
from reconflow.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)


def label_components(
    nodes: DataFrame, id_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Label each node with the smallest node ID in its connected component, in ``label_col``.

    ``edges`` has two node ID columns; direction is ignored and duplicates are allowed. Applies the
    large-star and small-star steps of Kiveris et al. (SoCC 2014) until every component is a star
    centred on its smallest node. The number of iterations is logarithmic in the path length, and
    no task ever collects a node's adjacency list.
    """
    edge_cols = edges.columns
    graph = edges.select(
        greatest(*edge_cols).alias("high"), least(*edge_cols).alias("low")
    )
    graph = graph.where(col("high") != col("low"))
    graph = materialize(graph.mapInPandas(_sparsify_edges, graph.schema).distinct())
    while not _has_converged(graph):
        graph = materialize(_small_star(_large_star(graph)))
    labels = graph.select(col("high").alias(id_col), col("low").alias(label_col))
    return nodes.join(labels, id_col, "left").withColumn(
        label_col, coalesce(label_col, id_col)
    )


def find_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given an in-memory 2 x N edge array."""
    parent = np.arange(num_nodes)
    while (parent[edges[0]] != parent[edges[1]]).any():
        np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    leaf = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _min_neighbours(edges), "high")
    return joined.select(leaf.alias("high"), col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.where((col("end") == 0) & (col("degree") > 1)).isEmpty()


def _sparsify_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce each batch's edge count before the first shuffle, preserving connectivity."""
    for edges in batches:
        codes, node_ids = pd.factorize(
            pd.concat([edges["high"], edges["low"]]), sort=True
        )
        roots = find_local_components(codes.reshape(2, -1), len(node_ids))
        is_leaf = roots != np.arange(len(node_ids))
        yield pd.DataFrame({"high": node_ids[is_leaf], "low": node_ids[roots[is_leaf]]})
