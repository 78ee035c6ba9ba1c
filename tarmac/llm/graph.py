"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import fresh_dir


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has a and b (bigint, not null). Every round points each node's
    neighbours at the smallest node around it and then does the same from the
    other side, until nothing but stars is left; long chains halve in every
    round. Returns node and component for all nodes of links between two
    different nodes.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    small = F.least("a", "b"), F.greatest("a", "b")
    edges = _written(links.where("a <> b").select(small[0].alias("a"), small[1].alias("b")).distinct(), f"{folder}/0")
    state = None
    for step in range(1, 1000):
        # Large star: neighbours above a node link to the smallest one around it.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        # Small star: a node and its smaller neighbours link to the smallest.
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        moved = large.join(least, "b")
        edges = _written(moved.select(F.col("m").alias("a"), "b").union(
            moved.where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError("components did not settle")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())
