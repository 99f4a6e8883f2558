"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour, shrinking the graph by a constant fraction.
A chain of any length therefore takes a logarithmic number of iterations, and the total work is linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from martflow.operators.joins import skew_join
from martflow.sources.storage import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node"), col("neighbour"))
    backward = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's `leader`: the node with the lowest hash among itself and its neighbours."""

    def hash_priority(col_name: str):
        return struct(
            xxhash64(lit(seed), col_name).alias("draw"), col(col_name).alias("leader")
        )

    min_priority = F.min(least(hash_priority("node"), hash_priority("neighbour")))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_priority["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their leaders, dropping self-loops and duplicates."""
    neighbour_leaders = leaders.select(
        col("node").alias("neighbour"), col("leader").alias("other")
    )
    return (
        skew_join(skew_join(edges, leaders, "node"), neighbour_leaders, "neighbour")
        .filter(col("leader") != col("other"))
        .select(
            least("leader", "other").alias("node"),
            greatest("leader", "other").alias("neighbour"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in an undirected edge list (`node`, `neighbour`) with its `component`.

    The component ID is the ID of an arbitrary node in that component.
    """
    leader_mappings: list[DataFrame] = []
    edges = materialize(edges.select("node", "neighbour"))
    while True:
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        if edges.isEmpty():
            break

    # Propagate labels from the final, smallest graph back to the original one.
    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = skew_join(leaders, leader_labels, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels
