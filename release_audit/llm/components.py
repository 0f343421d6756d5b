"""Connected components of a graph given as links between numbered things.

Large-star and small-star steps alternate (Kiveris et al., "Connected Components in
MapReduce and Beyond"): each step hangs the neighbours of a node on the smallest one,
until the graph is a set of stars. A step is one map-side combined minimum and one
equi-join, so a node with very many neighbours is combined before it is shuffled. Every
step is checkpointed to the cluster's shared folder: a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _hang(links: DataFrame) -> DataFrame:
    """Links each ``v`` and ``u`` itself to the smallest of ``u`` and its neighbours ``v``."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u").select("u", "v", "m")


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node that has a link.

    ``links`` has two bigint columns; direction, repeats, self-links and nulls do not matter.
    """
    a, b = links.columns
    stars = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        large = (_hang(both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u > v").distinct())
        hung = _hang(large)
        stars = (hung.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(hung.select("u", F.col("m").alias("v"))).filter("u > v").distinct().checkpoint())
        # The same set of links twice in a row: nothing moves any more.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
