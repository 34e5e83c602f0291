"""Connected components of a graph given as tables of nodes and edges.

Every node points to a smaller node of its component. In each round the nodes
that an edge's end points to are offered the smallest node known at the other
end (hooking), and every pointer skips one step (shortcutting). Because whole
trees are hooked, not single nodes, the number of rounds grows with the
logarithm of a component's size, whatever the order of its nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polytally.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node of each node's component.

    ``nodes`` has a distinct ``node`` per row and ``edges`` the columns ``a``
    and ``b``, both of them nodes. Each round is checkpointed; the loop ends
    when no pointer moves.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    both = both.select("e.a", "e.b").checkpoint()
    labels = nodes.select("node", F.col("node").alias("parent")).checkpoint()
    while True:
        parents = labels.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        jumped = labels.join(parents, "parent")
        offers = both.join(jumped.select(F.col("node").alias("b"), "grand"), "b").groupBy("a").agg(F.min("grand").alias("offer"))
        offered = jumped.join(offers.withColumnRenamed("a", "node"), "node", "left")
        hooks = offered.groupBy(F.col("parent").alias("node")).agg(F.min("offer").alias("hook"))
        smallest = F.coalesce(F.least("grand", "offer", "hook"), "grand")
        labels = (
            offered.join(hooks, "node", "left")
            .select("node", smallest.alias("new"), "parent")
            .select("node", F.col("new").alias("parent"), (F.col("new") != F.col("parent")).alias("moved"))
            .checkpoint()
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", F.col("parent").alias("component"))
        labels = labels.drop("moved")
