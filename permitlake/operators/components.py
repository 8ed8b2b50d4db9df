"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration every node merges into the node with the lowest pseudo-random priority within two hops. Stars
and cliques collapse in one iteration and chains shrink geometrically, so the iteration count is logarithmic in the
graph's size and each processes fewer edges than the last. No step collects a node's full adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, xxhash64

from permitlake.operators.joins import join_dimension
from permitlake.storage.scratch import materialize


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    both_directions = expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return edges.filter("src != dst").select(both_directions).distinct()


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` that has an edge to the `leader` that it merges into."""

    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    one_hop = edges.groupBy("dst").agg(
        F.min(least(priority("src"), priority("dst"))).alias("best")
    )
    two_hops = (
        join_dimension(edges, one_hop, "dst")
        .groupBy("src")
        .agg(F.min("best").alias("best"))
    )
    return two_hops.selectExpr("src AS node", "best.node AS leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges.filter("src != dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` with an undirected edge (`src`, `dst`) to another node to its `component` representative."""
    remaining_edges = materialize(_symmetrise_edges(edges))
    leader_mappings = []
    while not leader_mappings or not remaining_edges.isEmpty():
        leader_mappings.append(
            materialize(_assign_leaders(remaining_edges, seed=len(leader_mappings)))
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = join_dimension(
            leaders, components.toDF("leader", "component"), "leader"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return join_dimension(df, components, node_col).withColumn(
        "component", coalesce("component", node_col)
    )
