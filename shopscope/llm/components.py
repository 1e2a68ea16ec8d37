"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, label) for every id in links(a, b); label is the smallest id of its component.

    Each pass points every node at the neighbour, or itself, that comes first
    in a hash order drawn anew for the pass, and contracts the graph along
    these pointers. A constant share of the nodes disappears per pass, for long
    chains as for stars. No component is gathered in one task.
    """
    labels = None
    edges = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    turn = 0
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = F.xxhash64("b", F.lit(turn))
        first = F.min(F.struct(order.alias("order"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("order"), F.col("a").alias("node"))
        points = materialize(both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["node"].alias("target")), "pointers")
        if labels is None:
            labels = points.select(F.col("node").alias("id"), F.col("target").alias("label"))
        else:
            moved = labels.join(points.withColumnRenamed("node", "label"), "label", "left")
            labels = materialize(moved.select("id", F.coalesce("target", "label").alias("label")), "labels")
        head, tail = points.toDF("a", "to_a"), points.toDF("b", "to_b")
        moved = edges.join(head, "a").join(tail, "b").where("to_a <> to_b")
        edges = materialize(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("id").alias("smallest"))
    return materialize(labels.join(smallest, "label").select("id", F.col("smallest").alias("label")), "components")
