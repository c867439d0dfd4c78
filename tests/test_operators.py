"""Operators that replace naive plans agree with brute force on random inputs."""

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sharelens.functions.time import utc_date
from sharelens.operators.intervals import overlapping_pairs, points_in_intervals
from sharelens.operators.ranking import rank_all
from sharelens.operators.sequence import with_previous
from sharelens.operators.stats import histogram

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 11, 1, tzinfo=UTC)


def random_intervals(rng, n):
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(minutes=rng.randrange(0, 3000))
        end = None if rng.random() < 0.1 else start + dt.timedelta(minutes=rng.randrange(-30, 400))
        rows.append((f"u{rng.randrange(4)}", i, start, end))
    return rows


def test_overlapping_pairs_brute_force(spark):
    rng = random.Random(7)
    rows = random_intervals(rng, 120)
    df = spark.createDataFrame(rows, "user string, id long, s timestamp, e timestamp")
    got = {(r.id1, r.id2) for r in overlapping_pairs(df, "user", "id", "s", "e").collect()}
    want = set()
    for u1, i1, s1, e1 in rows:
        for u2, i2, s2, e2 in rows:
            if u1 == u2 and (s1, i1) < (s2, i2) and e1 is not None and s2 < e1:
                want.add((i1, i2))
    assert got == want


def test_points_in_intervals_brute_force(spark):
    rng = random.Random(11)
    intervals = [r for r in random_intervals(rng, 60) if r[3] is not None]
    points = [(f"u{rng.randrange(4)}", BASE + dt.timedelta(minutes=rng.randrange(0, 3400)), k) for k in range(400)]
    pdf = spark.createDataFrame(points, "user string, t timestamp, k long")
    idf = spark.createDataFrame(intervals, "user string, id long, s timestamp, e timestamp")
    got = sorted((r.k, r.id) for r in points_in_intervals(pdf, idf, "user", "t", "s", "e").collect())
    want = sorted((k, i) for u, t, k in points for u2, i, s, e in intervals if u == u2 and s <= t <= e)
    assert got == want


def test_with_previous_matches_plain_window(spark):
    rng = random.Random(3)
    rows = []
    for k in range(500):
        t = BASE + dt.timedelta(minutes=rng.randrange(0, 20000))
        rows.append((f"u{rng.randrange(5)}", t, rng.choice(["a", "b", None]), k))
    df = spark.createDataFrame(rows, "user string, t timestamp, tag string, k long")
    order = ["t", "tag", "k"]
    got = {r.k: r.prev_k for r in with_previous(df, "user", order, ["k"], utc_date(F.col("t"))).collect()}
    w = Window.partitionBy("user").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = {r.k: r.p for r in df.select("k", F.lag("k").over(w).alias("p")).collect()}
    assert got == want


def test_rank_all_is_dense_sequence(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(50), f"x{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "v int, name string").repartition(7)
    ranked = rank_all(df, [F.desc("v"), F.asc("name")]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r["rank"], r.v, r.name) for r in ranked) == [(i + 1, v, n) for i, (v, n) in enumerate(expected)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (4.0,)], "v double")
    rows = histogram(spark, df, "v", bins=3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 2]
    assert rows[-1].bin_high == 4.0
    single = histogram(spark, spark.createDataFrame([(5.0,)], "v double"), "v", bins=30).collect()
    assert len(single) == 30 and sum(r["count"] for r in single) == 1
    assert min(r.bin_low for r in single) == 4.5
    assert histogram(spark, spark.createDataFrame([], "v double"), "v").count() == 0


def brute_force_histogram(values, bins):
    """Equal-width bins computed row by row, as the histogram operator defines them."""
    values = [v for v in values if v is not None]
    if not values:
        return []
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = [0] * bins
    for v in values:
        counts[min(int(math.floor((v - lo) / width)) + 1, bins) - 1] += 1
    return counts


def test_histogram_matches_brute_force(spark):
    rng = random.Random(29)
    values = [rng.choice([None, 0.0, 1.0, 2.5, rng.random() * 10]) for _ in range(500)] + [10.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["count"] for r in histogram(spark, df, "v", bins=7).orderBy("bin").collect()]
    assert got == brute_force_histogram(values, 7)


def test_travel_histogram_matches_its_report(spark):
    from sharelens import jobs
    from tests.conftest import data_folder
    base = data_folder("sf0.001")
    scores = [r.confidence_score for r in jobs.impossible_travel_report(spark, base).collect()
              if r.confidence_score is not None and r.confidence_score > 0]
    got = [r["count"] for r in jobs.travel_confidence_histogram(spark, base).orderBy("bin").collect()]
    assert got == brute_force_histogram(scores, 30)


def test_summaries_without_adaptive_execution(spark):
    from sharelens.operators.stats import box_stats, describe
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (4.0,), (None,)], "v double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert [r["count"] for r in histogram(spark, df, "v", bins=3).orderBy("bin").collect()] == [1, 1, 2]
        assert box_stats(df, "v").collect()[0].users == 4
        assert describe(df, ["v"]).collect()[0].median == 3.0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
