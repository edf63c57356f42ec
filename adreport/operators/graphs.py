"""Connected components and shortest paths, with iteration counts that grow slowly with graph size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from adreport.folders import materialize
from adreport.operators.keys import join_on
from adreport.operators.ordering import max_group_rows
from adreport.workers.graphs import merge_nearby


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        F.least(F.min("neighbor"), F.col("node")).alias("least")
    )
    return join_on(edges, min_neighbors, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )
    larger_neighbors = _with_min_neighbor(symmetric_edges).where("neighbor > node")
    return larger_neighbors.selectExpr(
        "neighbor AS node", "least AS neighbor"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    edge_exprs = ("IF(neighbor = least, node, neighbor) AS node", "least AS neighbor")
    return _with_min_neighbor(edges).selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either one outgoing edge and no others, or only incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbor, false) AS (node, has_link)"
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("has_link") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.where("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it.

    ``edges`` has two columns of strings or IDs. The smallest node of a component has no output row.

    Each task first merges its local edges, which resolves most components if related edges share a
    partition. The rest use the alternating star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). It aggregates the minimum neighbor without collecting adjacency
    lists, so it is safe for high-degree nodes.
    """
    edges = edges.toDF("node", "neighbor")
    node_type = to_arrow_type(edges.schema["node"].dataType)
    merge_partition = partial(
        merge_nearby, node_type=node_type, max_nodes=max_group_rows(edges.sparkSession)
    )
    merged_edges = materialize(edges.mapInArrow(merge_partition, edges.schema))
    while not _is_star_forest(merged_edges):
        merged_edges = materialize(_small_star(_large_star(merged_edges)))
    return merged_edges.withColumnRenamed("neighbor", "component")


def _relax(depths: DataFrame, edges: DataFrame, edge_length: int) -> DataFrame:
    """Set each target's depth to the minimum of its current depth and source depth plus ``edge_length``."""
    candidates = join_on(edges, depths, ["node"]).selectExpr(
        "target AS node", f"depth + {edge_length} AS depth", "true AS improved"
    )
    min_depths = candidates.union(depths.selectExpr("node", "depth", "false")).groupBy(
        "node"
    )
    min_depths = min_depths.agg(F.min(F.struct("depth", "improved")).alias("best"))
    return materialize(min_depths.select("node", "best.*"))


def shortest_depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``depth``, its shortest distance from any root along (``node``, ``target``) edges.

    Designed for graphs with long paths and few branches. After relaxing all edges, it uses pointer
    jumping (2, 4, 8, ... hops) along one chosen edge per node, so a path of n nodes takes about log n
    iterations. It stops when relaxing all edges improves nothing, which proves the depths are minimal.
    """
    edges = materialize(edges)
    jump_tables = [edges.groupBy("node").agg(F.min("target").alias("target"))]
    depths = roots.withColumn("depth", F.lit(0))
    level = 0
    while True:
        if level == len(jump_tables):
            first_jumps = jump_tables[-1].selectExpr("node AS origin", "target AS node")
            doubled_jumps = join_on(first_jumps, jump_tables[-1], ["node"]).selectExpr(
                "origin AS node", "target"
            )
            jump_tables.append(materialize(doubled_jumps))
        depths = _relax(depths, jump_tables[level] if level else edges, 2**level)
        if not depths.where("improved").isEmpty():
            level += 1
        elif level:
            level = 0
        else:
            return depths.drop("improved")
