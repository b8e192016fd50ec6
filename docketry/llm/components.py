"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from docketry.llm.staging import Workspace
from docketry.operators.combine import skew_join


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with its component's representative node.

    Each round ranks the nodes with a new random hash, assigns every node to the lowest-ranked node
    within two hops, and passes the edges between the resulting groups to the next round. Stars and
    cliques converge in one round, chains in O(log n). High-degree nodes need only aggregations and
    joins that can be split across tasks.
    """
    symmetric_edges = input_edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    edges, edge_stats = workspace.measured(symmetric_edges.filter("a != b"))
    labels_by_round: list[DataFrame] = []
    while edge_stats["count"]:
        lowest_ranked = min_by(
            "component", xxhash64(lit(len(labels_by_round)), "component")
        )
        candidates = edges.selectExpr("a AS b", "explode(array(a, b)) AS component")
        one_hop_labels = candidates.groupBy("b").agg(lowest_ranked.alias("component"))
        two_hop_candidates = skew_join(edges, one_hop_labels, ["b"]).groupBy(
            col("a").alias("node")
        )
        labels_by_round.append(
            workspace.table(two_hop_candidates.agg(lowest_ranked.alias("component")))
        )
        contracted = relabel(
            relabel(edges, "a", labels_by_round[-1]), "b", labels_by_round[-1]
        )
        edges, edge_stats = workspace.measured(contracted.filter("a != b").distinct())

    labels = (
        labels_by_round.pop() if labels_by_round else edges.toDF("node", "component")
    )
    for previous_labels in reversed(labels_by_round):
        labels = relabel(previous_labels, "component", labels)
    return workspace.table(labels) if labels_by_round else labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with component labels, leaving unmatched nodes unchanged."""
    joined = df.join(
        labels.toDF("_node", "_label"), col(column) == col("_node"), "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_node", "_label")
