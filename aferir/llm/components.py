"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aferir.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``a``-``b`` links.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its
    smallest neighbour, then its smaller neighbours too. Components end as stars. Only
    minima are gathered per node, so a node with very many links is no burden.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = checkpointed(edges), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("to"))
        tied = large.join(smallest, "a")
        small = tied.select(F.when(F.col("b") == F.col("to"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("to").alias("b"))
        edges = checkpointed(small.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
