"""Connected components of a graph of links, as DataFrame joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zscorer.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, itself included: (node, root).

    ``links`` has the columns ``a`` and ``b``. Each turn hangs every node's
    larger neighbours, then its smaller ones, on the smallest node around it,
    until each node has links to larger nodes only or a single link to a smaller
    one; the number of turns grows with the logarithm of the longest chain. A node is only ever reduced to its minimum, so a node with
    very many links costs no task more than others.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("low")), F.struct(F.col("b").alias("node"), F.lit(0).alias("low")))).alias("end"))
        around = ends.groupBy("end.node").agg(F.min("end.low").alias("x"), F.max("end.low").alias("y"), F.sum("end.low").alias("smaller"))
        if around.where("x < y or smaller > 1").isEmpty():
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = written(smaller.union(root).distinct(), "components")
