"""Interval joins with an equality key.

A condition such as ``start2 < end1`` alone would make Spark compare every
pair of rows of a user (or plan a nested-loop join).  Time is cut into
buckets: an interval is exploded over the buckets it touches, and a point
(an event time, or another interval's start) sits in exactly one bucket.
Joining on ``(key, width, bucket)`` then only compares rows that are close in
time, each qualifying pair is produced exactly once, and a heavy user's work
is spread over as many tasks as it has busy buckets.

Each interval takes the narrowest of a few bucket widths, 16 times apart, of
which it touches at most 17, so one that lasts for years is a few rows too.
Points are indexed under the widths that intervals take, mostly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions.time import MICROS_PER_HOUR

DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR
#: Each width is 2**WIDTH_BITS times the one before; the last spans all timestamps.
WIDTH_BITS, WIDTHS = 4, 8


def bucket_of(ts: Column, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("long")


def widened(bucket: Column, width: Column) -> Column:
    """Index of the bucket of the ``width``-th width that holds a narrowest bucket."""
    return F.call_function("shiftright", bucket, width * WIDTH_BITS)


def interval_width(start: Column, end: Column, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    """Which width an interval takes; NULL for NULL or reversed ends."""
    first, last = bucket_of(start, bucket_micros), bucket_of(end, bucket_micros)
    fits = [F.when((last >= first) & (widened(last, F.lit(w)) - widened(first, F.lit(w)) <= 1 << WIDTH_BITS), F.lit(w))
            for w in range(WIDTHS)]
    return F.coalesce(*fits)


def explode_buckets(df: DataFrame, start: str, end: str,
                    bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """One row per bucket touched by ``[start, end]``; rows with NULL or reversed ends vanish."""
    wide = df.withColumn("_width", interval_width(F.col(start), F.col(end), bucket_micros)).filter("_width is not null")
    first, last = (widened(bucket_of(F.col(c), bucket_micros), F.col("_width")) for c in (start, end))
    return wide.withColumn("_bucket", F.explode(F.sequence(first, last)))


def index_points(points: DataFrame, ts: str, intervals: DataFrame, start: str, end: str,
                 bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Points with their bucket under each width that ``intervals`` take (at most WIDTHS)."""
    widths = intervals.agg(F.collect_set(interval_width(F.col(start), F.col(end), bucket_micros))).scalar()
    return (points.withColumn("_width", F.explode(widths))
            .withColumn("_bucket", widened(bucket_of(F.col(ts), bucket_micros), F.col("_width"))))


def points_in_intervals(points: DataFrame, intervals: DataFrame, key: str, ts: str,
                        start: str, end: str,
                        bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Inner join of points to every interval of the same key with ``start <= ts <= end``.

    Column names of the two sides must not clash apart from ``key``.
    """
    p = index_points(points, ts, intervals, start, end, bucket_micros)
    i = explode_buckets(intervals, start, end, bucket_micros)
    joined = p.join(i, [key, "_width", "_bucket"])
    return joined.filter((F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))).drop("_width", "_bucket")


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str, start: str, end: str,
                      bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Pairs (i, j) of one key with (start_i, id_i) < (start_j, id_j) and start_j < end_i.

    Returns ``key`` and every other column twice, suffixed ``1`` (earlier)
    and ``2`` (later).  A NULL ``end_i`` gives no pair with i first.
    """
    cols = [c for c in intervals.columns if c != key]
    first = explode_buckets(intervals.select(key, *[F.col(c).alias(c + "1") for c in cols]),
                            start + "1", end + "1", bucket_micros)
    second = index_points(intervals.select(key, *[F.col(c).alias(c + "2") for c in cols]), start + "2",
                          intervals, start, end, bucket_micros)
    s1, s2, e1 = F.col(start + "1"), F.col(start + "2"), F.col(end + "1")
    before = (s1 < s2) | ((s1 == s2) & (F.col(id_col + "1") < F.col(id_col + "2")))
    return first.join(second, [key, "_width", "_bucket"]).filter(before & (s2 < e1)).drop("_width", "_bucket")
