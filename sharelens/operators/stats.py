"""Distribution summaries: exact quartiles, box-plot numbers, equal-width histograms.

Quantiles interpolate linearly at position (n - 1) p between order
statistics.  Values are combined into (value, frequency) pairs before the
exact percentile, so the work grows with the number of distinct values
(small for per-user counts and ratios), not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.session import materialize


QUARTILES = [0.25, 0.5, 0.75]


def value_frequencies(values: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` as ``(_v, _n)`` pairs, written once to the checkpoint folder.

    The pairs are combined on the map side, so a distribution over billions
    of rows becomes one row per distinct value; the summaries below read
    them twice (once for edges or quartiles, once for the rest), and the
    checkpoint keeps the plan that produced the values from running twice.
    """
    freq = (values.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
            .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    return materialize(freq)


def quantiles_of_frequencies(freq: DataFrame, probs: list[float]) -> DataFrame:
    """One row ``q0, q1, ...`` of linearly interpolated quantiles from ``(_v, _n)`` pairs.

    The final task holds one counter per distinct value, not one per row.
    No pairs give one row of NULLs.
    """
    q = F.percentile(F.col("_v").cast("double"), F.array(*[F.lit(p) for p in probs]), F.col("_n"))
    return freq.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """One row with ``q0, q1, ...``: linearly interpolated quantiles of the non-NULL ``col``."""
    return quantiles_of_frequencies(value_frequencies(values, col), probs)


def describe(df: DataFrame, measures: list[str]) -> DataFrame:
    """One row per measure: count, mean, sample std, min, q25, median, q75, max (NULLs ignored).

    The measure columns are written once, so the plan behind ``df`` runs
    once however many measures and passes follow.
    """
    staged = materialize(df.select(*[F.col(m).cast("double").alias(m) for m in measures]))
    out = None
    for m in measures:
        v = F.col(m)
        moments = staged.agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                             F.min(v).alias("min"), F.max(v).alias("max"))
        freq = staged.filter(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        q = quantiles_of_frequencies(freq, QUARTILES).select(F.struct("q0", "q1", "q2")).scalar()
        row = moments.select(
            F.lit(m).alias("measure"), "count", "mean", "std", "min",
            q.getField("q0").alias("q25"), q.getField("q1").alias("median"),
            q.getField("q2").alias("q75"), "max")
        out = row if out is None else out.unionByName(row)
    return out


def box_stats(values: DataFrame, col: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier count.

    Everything is computed from the value frequencies: the quartiles once,
    then compared against every distinct value through a scalar subquery,
    so nothing is collected to the driver and the values are produced once.
    """
    freq = value_frequencies(values, col)
    quart = quantiles_of_frequencies(freq, QUARTILES).select(F.struct("q0", "q1", "q2")).scalar()
    q1, med, q3 = quart.getField("q0"), quart.getField("q1"), quart.getField("q2")
    # The quartiles enter as projected columns, so the aggregate below reads
    # plain attributes.
    staged = freq.select("_v", "_n", q1.alias("_q1"), med.alias("_med"), q3.alias("_q3"))
    v, n = F.col("_v"), F.col("_n")
    iqr = F.col("_q3") - F.col("_q1")
    low_fence = F.col("_q1") - 1.5 * iqr
    high_fence = F.col("_q3") + 1.5 * iqr
    return staged.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("users"),
        F.min(v).alias("min"),
        F.first("_q1").alias("q1"),
        F.first("_med").alias("median"),
        F.first("_q3").alias("q3"),
        F.max(v).alias("max"),
        F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < low_fence) | (v > high_fence), n)), F.lit(0)).cast("long").alias("outliers"),
    )


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int = 30,
              count_name: str = "count") -> DataFrame:
    """Equal-width bins 1..bins from min to max; the maximum falls in the last bin.

    Empty bins are kept with 0.  When min = max the range is widened by 0.5
    on each side.  No values gives no rows.  Edges and counts both come from
    the value frequencies, so the values are produced once.
    """
    freq = value_frequencies(values.select(F.col(col).cast("double").alias("_x")), "_x")
    bounds = freq.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    bounds = bounds.filter(F.col("lo").isNotNull()).select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    edges = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = edges.getField("lo"), edges.getField("hi")
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((F.col("_v") - lo) / width) + 1, F.lit(bins)).cast("int")
    # The bin is projected first, so the grouping key is a plain column and
    # not an expression holding the edge subqueries.
    counts = freq.select(bin_of.alias("bin"), "_n").groupBy("bin").agg(F.sum("_n").alias(count_name))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .filter(lo.isNotNull()))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                    F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("bin_high"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))
