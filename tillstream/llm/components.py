"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of links (a, b), the component being its smallest node.

    Nodes are whole numbers; links with a null end are left out. Each round hangs the neighbours of every node on the
    smallest of them, first those above the node and then those below. Paths shorten about by half each time, and
    there are never more links than at first.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = hung.groupBy("a").agg(F.min("b").alias("least"))
        links = materialize(hung.join(below, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")).select("link.*").where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
