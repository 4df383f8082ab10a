"""Connected components of links, as Spark joins."""

from pyspark.sql import DataFrame, functions as F

from cargolens.sources.locations import materialize


def _towards_least(edges: DataFrame, keep: str) -> DataFrame:
    """Tie the neighbours of every node that satisfy `keep` to the node's least neighbour, itself included."""
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return edges.join(least, "a").where(keep)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node of its component.

    links: pairs (a, b). Stars grow around small nodes, first towards larger
    neighbours and then among smaller ones, until nothing changes; the number
    of rounds grows with the logarithm of the longest chain. No node's
    neighbours are ever gathered in one row.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_towards_least(both, "b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = materialize(large)
        small = _towards_least(large, "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tops = large.groupBy("a").agg(F.min("b").alias("b"))
        edges = materialize(small.unionByName(tops).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
