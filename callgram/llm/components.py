"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``parent``.

    The minimum node itself gets no row. Each iteration links a node's other parents to its minimum parent and points
    every node at its grandparent, which halves path lengths. Adjacency lists are never collected: the aggregates are
    partial, and the joins read stored tables on both sides, which lets Spark split the skewed partitions of
    high-degree nodes.
    """
    while True:
        edges = stored(edges, "links")
        endpoints = edges.select("node", "parent").union(
            edges.selectExpr("parent", "NULL")
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"),
            F.expr("min(parent) < max(parent) OR any(parent IS NULL) AS unsettled"),
        )
        nodes = stored(nodes.filter("least IS NOT NULL"), "components")
        forest = nodes.selectExpr("node", "least AS parent")
        active = nodes.filter("unsettled")
        if active.isEmpty():
            return forest
        relinked = (
            edges.join(active, "node")
            .filter("parent > least")
            .selectExpr("parent AS node", "least AS parent")
        )
        with_grandparents = forest.join(
            active.selectExpr("node AS parent", "least"), "parent", "left"
        )
        edges = relinked.union(
            with_grandparents.select("node", F.coalesce("least", "parent"))
        )
