"""Top-k with explicit ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.session import materialize


def top_n(df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ranks 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows),
    so the numbering window only ever sees ``n`` rows.  ``n=None`` ranks all
    rows with :func:`rank_all`.
    """
    if n is None:
        return rank_all(df, order, rank_col)
    limited = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row 1..N in ``order`` without funnelling rows through one task.

    The frame is range-partitioned by the sort; each partition numbers its own
    rows, and a partition's offset is the running total of the row counts of
    the partitions before it (one row per partition, so that window is tiny).
    The partitioned rows are written once: planned anew, the sort could draw
    its boundaries elsewhere, and rows and offsets would no longer belong together.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
