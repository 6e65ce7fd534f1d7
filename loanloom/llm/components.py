"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each round, every node selects a leader: the node with the minimum hash among itself and its
neighbours, using a new hash seed per round. Nodes that share a leader are contracted into one. Each
round is expected to eliminate a constant fraction of the nodes, so even long chains converge fast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.skew import JoinEstimate, estimate_join, lookup_join
from loanloom.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and its component ``label`` for every node with an edge to another node.

    ``edge_list`` has two bigint columns. Two nodes share a label if and only if they are connected,
    and each label is the id of a node in that component. Every round is materialized to the shared
    workspace, and high-degree nodes are spread across tasks to mitigate skew.
    """
    bidirectional_expr = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = materialize(
        edge_list.toDF("a", "b").filter("a != b").selectExpr(bidirectional_expr),
        "edges",
    )
    rounds = []
    while (join_estimate := estimate_join([edges], "node")).input_rows:
        rounds.append(materialize(_select_leaders(edges, seed=len(rounds)), "leaders"))
        edges = materialize(_contract_edges(edges, rounds[-1], join_estimate), "edges")

    labels = (rounds.pop() if rounds else edges).toDF("node", "label")
    for leaders in reversed(rounds):
        labelled = lookup_join(leaders, labels.toDF("leader", "label"), "leader")
        labels = labelled.select("node", F.coalesce("label", "leader").alias("label"))
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "other")
    )
    candidate = F.when(neighbour_hash < node_hash, F.col("other")).otherwise(
        F.col("node")
    )
    return edges.groupBy("node").agg(
        F.min_by(candidate, F.least(node_hash, neighbour_hash)).alias("leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, join_estimate: JoinEstimate
) -> DataFrame:
    """Map both endpoints to their leaders, then drop self-loops and duplicate edges.

    Both endpoint columns have the same hot keys, so one estimate serves both joins.
    """
    for _ in ("one end", "the other end"):
        edges = lookup_join(edges, leaders, "node", join_estimate)
        edges = edges.selectExpr("other AS node", "leader AS other")
    return edges.filter("node != other").distinct()
