"""Connected components of a graph that only exists as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_mart.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of `links` (a, b) but the roots; the root is the least node of its component.

    Every round, each node hands the least node it knows to all its neighbours, and the links
    then lead there. Paths shrink by a constant factor a round, so rounds grow with the
    logarithm of the longest path. No node comes to the driver.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while True:
        both = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        known = both.join(least, "a").selectExpr("inline(array(struct(a AS x, m), struct(b AS x, m)))").filter("x != m")
        links = written(known.select(F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b")).distinct())
        # Done when each node has one link, to a node that has none to a smaller one.
        ends = links.selectExpr("inline(array(struct(a AS node, 1 AS up), struct(b AS node, 0 AS up)))")
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).filter("up > 0 AND n > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
