"""Connected components of a link table, as joins and aggregations that halve paths each round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewatch.llm.shared import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, root) per linked node with the smallest node it can reach.

    Each round, every node's neighbours are tied to the smallest of them, first for larger
    neighbours and then for smaller ones. It ends when a round changes nothing.
    """
    def tied(both: DataFrame, larger: bool) -> DataFrame:
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        joined = both.join(least, "u")
        if larger:
            return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        return (joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
                .union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a != b").distinct())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == before or not summary[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b")).groupBy("node").agg(F.min("root").alias("root"))
        before = summary
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = tied(both, larger=True)
        edges = stored(tied(large.select(F.col("a").alias("u"), F.col("b").alias("v")), larger=False), "links")
