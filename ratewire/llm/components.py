"""Connected components of a link table, without bringing the links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewire.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b): root is the smallest node of
    its component.

    Each round ties the larger neighbours of every node to its smallest one, then the smaller
    ones, until every node hangs on its root. Every round is stored in the shared folder.
    """

    def tied(pairs: DataFrame, onto: DataFrame) -> DataFrame:
        least = onto.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = tied(both, both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        ).distinct()
        # Every pair now points from the larger to the smaller node.
        small = tied(large, large).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("pair")).select("pair.*").where("a <> b").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
