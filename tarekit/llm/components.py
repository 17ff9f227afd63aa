"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarekit.session import stored


def label_components(links: DataFrame) -> DataFrame:
    """One row (`node`, `component`) for each node of `links` (`a`, `b`); a component is named after its smallest node.

    Alternates two star operations until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of links never grows, and chains shrink by a constant factor in
    each turn. Nothing but the number of changed links reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).filter("node <> component").distinct()
    links = stored(links, "links")
    while True:
        both = links.union(links.select(F.col("component"), F.col("node"))).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
        large = both.filter("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("lowest").alias("other")).filter("node <> other").distinct()
        smallest = large.groupBy("node").agg(F.min("other").alias("lowest"))
        small = large.join(smallest, "node").select(F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(F.col("other")).alias("node"), F.col("lowest").alias("component"))
        after = stored(small.filter("node <> component").distinct(), "links")
        changed = after.join(links, ["node", "component"], "left_anti").limit(1).count() + links.join(after, ["node", "component"], "left_anti").limit(1).count()
        links = after
        if not changed:
            break
    return links.union(links.select("component", "component").distinct())
