"""Connected components of links between ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.session import gathered, materialize


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in the links (columns a and b); a component is named by its smallest id.

    Each pass points neighbours at the smallest id around them and writes the new
    links to the shared folder.  Passes grow with the logarithm of a component's size.
    Few links stay in one partition, so that their passes need fewer shuffles.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges, before = materialize(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .union(edges.select("v", "v")).distinct()
        before, edges = now, gathered(edges, now[0])
        both = edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # The link to the smallest neighbour itself becomes the one of the node in the middle.
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")), "m")
        edges = materialize(small.toDF("u", "v").distinct())
