"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage.scratch import stage


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("choice", F.xxhash64("choice", F.lit(seed))).alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edge list (``a``, ``b``) with its component's ``leader``.

    Each iteration merges nodes into their neighbours, shrinking the graph by a constant factor. Even a long
    chain takes a logarithmic number of iterations, and the total work is linear in the number of edges.
    """
    leader_dfs = []
    edges_df = stage(edges_df)
    while not edges_df.isEmpty():
        leader_dfs.append(stage(_select_leaders(edges_df, seed=len(leader_dfs))))
        edges_df = stage(_contract_edges(edges_df, leader_dfs[-1]))

    # Compose the mappings from the smallest graph back to the original, to avoid a skewed join on a component label.
    labels_df = edges_df.toDF("node", "leader")
    for leaders_df in reversed(leader_dfs):
        joined_df = leaders_df.join(labels_df.toDF("leader", "final"), "leader", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return labels_df
