"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.llm.frames import checkpointed


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``node_pairs`` is a two-column edge list. In each iteration, a node's parent is its smallest
    neighbour. The edge to the parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints (Liu and Tarjan, 2019), halving paths until each component is a star.
    Parents are aggregated before the shuffle and joined from a checkpointed table, which lets
    adaptive query execution split the skewed partitions of high-degree nodes.
    """
    input_edges = node_pairs.toDF("one", "other").filter("one != other")
    edges = checkpointed(
        input_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        parents = checkpointed(edges.groupBy("node").agg(F.min("root").alias("parent")))
        updated_edges = checkpointed(
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "coalesce(above, root) AS other",
                "root != parent OR above IS NOT NULL AS moved",
            )
            .filter("one != other")
            .groupBy(
                F.expr("greatest(one, other) AS node"),
                F.expr("least(one, other) AS root"),
            )
            .agg(F.max("moved").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges
