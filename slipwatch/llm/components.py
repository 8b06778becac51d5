"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each component, for every node that has an edge.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and ``root``; a root is listed
    too.  Neighbours are moved to the smallest node in sight, first those above a node and then those
    below it, until every component is a star.  Only minima are gathered per node, so a node with
    millions of edges needs no task of its own, and each step is a reliable checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct()
    links = links.checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                links.select("lo", "lo").distinct())
        seen = state
        both = links.union(links.select("lo", "hi")).toDF("at", "to")
        least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("root"))
        large = both.where("to > at").join(least, "at").select(F.col("to").alias("hi"), F.col("root").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi > lo")
        links = small.union(least).distinct().checkpoint()
