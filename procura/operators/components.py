"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.sources.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of one ordered type, such as longs or strings.  In every round each node hangs its
    larger neighbours, and then its smaller ones, on the smallest node it
    knows, until the links are stars.  The number of rounds grows with the
    logarithm of a component's size, links never outgrow those given, and a
    node with very many links is only aggregated and joined, never collected.
    """
    a, b = links.columns
    edges = store(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .where("hi != lo").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root")).select(
            "node", F.least("node", "root").alias("root"))
        large = (both.join(least, both.hi == least.node).where("lo > hi")
                 .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi != lo").distinct())
        low = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
        small = large.join(low, large.hi == low.node)
        edges = store(small.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi != lo")
                      .unionByName(low.select(F.col("node").alias("hi"), F.col("root").alias("lo"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
