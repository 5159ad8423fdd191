"""Connected components by randomised contraction.

The method follows Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration rehashes the nodes and contracts every node into the nearby node with the lowest hash.
The graph shrinks by a constant factor per iteration regardless of topology, so even a chain needs
only O(log n) iterations, and the total cost is dominated by the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from chatyard.staging import Staging


def connected_components(edge_list: DataFrame, staging: Staging) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by a member node.

    The result reads from ``staging``. Staging each step truncates the lineage, and lets Spark
    broadcast a join side once it is small, or else split the skewed partitions of high-degree nodes.
    """
    src, dst = edge_list.columns
    both_directions = array(array(src, dst), array(dst, src))
    endpoints = edge_list.select(explode(both_directions).alias("ends"))
    edges = endpoints.select(
        col("ends")[0].alias("node"), col("ends")[1].alias("neighbour")
    )

    contractions: list[DataFrame] = []
    while True:
        edges, metrics = staging.keep_and_measure(
            edges.filter(col("node") != col("neighbour")).distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            break
        contractions.append(
            _find_leaders(edges, seed=len(contractions), staging=staging)
        )
        # Relabelling one endpoint turns a star's edges into duplicates; deduplicate to avoid skew.
        partially_relabelled = _relabel_edges(
            edges, "node", contractions[-1]
        ).distinct()
        edges = _relabel_edges(partially_relabelled, "neighbour", contractions[-1])

    components = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _relabel_edges(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    """Replace the given endpoint of each edge with its leader."""
    joined = edges.join(leaders.toDF(endpoint, "leader"), endpoint)
    return joined.withColumn(endpoint, col("leader")).drop("leader")


def _find_leaders(edges: DataFrame, seed: int, staging: Staging) -> DataFrame:
    """Map each ``node`` to its ``leader``, the node with the lowest hash within two hops.

    Searching two hops rather than one contracts a star of any size in a single iteration.
    """

    def select_min_by_hash(pairs: DataFrame, candidate_column: str) -> DataFrame:
        sort_key = struct(
            xxhash64(lit(seed), candidate_column), col(candidate_column).alias("leader")
        )
        return staging.keep(
            pairs.groupBy("node").agg(F.min(sort_key)["leader"].alias("leader"))
        )

    one_hop_pairs = edges.select(
        "node", explode(array("node", "neighbour")).alias("near")
    )
    one_hop_leaders = select_min_by_hash(one_hop_pairs, "near")
    return select_min_by_hash(
        edges.join(one_hop_leaders.toDF("neighbour", "far"), "neighbour"), "far"
    )
