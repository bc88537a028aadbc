"""Distributed connected components using star contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalsieve.llm import corpus

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return edges linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
    return pa.table({"node": nodes, "parent": nodes[root]}).filter(nodes != nodes[root])


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, as ``parent``.

    Root nodes are omitted. Each iteration shards the edges by their larger endpoint, contracts
    each shard into stars, and applies pointer jumping to replace parents with grandparents.
    Iterations are materialized and stop once all edges form stars. A high-degree node is the
    smaller endpoint of its edges, so it does not cause task skew.
    """

    def contract_shard(shard: pa.Table) -> pa.Table:
        return build_star_edges(shard["node"].to_numpy(), shard["parent"].to_numpy())

    edges_df = corpus.stored(edges_df.toDF("node", "parent"), "edges")
    # Shard on both endpoints at first, since either may be a high-degree node before contraction.
    shard_keys = ["node", "parent"]
    while True:
        n_shards = max(math.ceil(edges_df.count() / edges_per_task), 1)
        grouped_edges = edges_df.withColumn(
            "shard", corpus.shard_id(n_shards, *shard_keys)
        ).groupBy("shard")
        edges_df = corpus.stored(
            grouped_edges.applyInArrow(contract_shard, EDGE_SCHEMA), "stars"
        )
        if n_shards == 1:
            return edges_df
        grandparents_df = corpus.stored(_with_grandparents(edges_df), "jumps")
        edges_df = grandparents_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        ).distinct()
        pointer_count = F.count("grandparent") + F.count_distinct("node", "parent")
        if grandparents_df.agg(pointer_count == F.count_distinct("node")).first()[0]:
            return edges_df
        shard_keys = ["node"]


def _with_grandparents(edges_df: DataFrame) -> DataFrame:
    """Add ``grandparent``: the smallest parent of each edge's parent, or null if there is none."""
    parent_edges_df = edges_df.selectExpr("node AS parent", "parent AS above")
    combined_df = edges_df.unionByName(parent_edges_df, allowMissingColumns=True)
    joined_df = corpus.with_group_minimum(
        combined_df, "parent", "above", "grandparent", spread_by="node"
    )
    return joined_df.filter("node IS NOT NULL").select("node", "parent", "grandparent")
