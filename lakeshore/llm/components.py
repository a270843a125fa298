"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """Columns (node, component) of every node in ``links`` (columns a, b of one type).

    ``component`` is the smallest node reachable.  Every pass first hangs the
    larger neighbours of a node under its smallest neighbour, then the smaller
    ones, until all groups are stars; the passes grow with the logarithm of the
    longest chain.  Minima are combined before the shuffle, so a node with very
    many links costs one row for each task.
    """
    edges = staged(_directed(links.select("a", "b")), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _directed(large)
        parent = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(parent, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(_directed(small.unionByName(parent.withColumnRenamed("m", "b"))), "components")
        after = tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one, loops dropped."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
