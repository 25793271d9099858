"""Connected components of a link table, with all links kept in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.session import materialize


def _least(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each ``u``, or itself."""
    return links.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest one; every ``u`` exceeds its ``v``."""
    least = _least(links)
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node it is linked with.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``root`` for each node that has a link to another. Links are rewired to
    ever smaller neighbours until nothing changes; the number of steps grows
    with the logarithm of the longest chain. Each step is a written table, so
    a lost executor repeats one step at most.
    """
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct())
        state = seen
        now = materialize(_small_star(_large_star(now)), "links")
