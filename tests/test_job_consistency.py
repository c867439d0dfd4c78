"""Jobs without a SQL restatement checked against exact computations on the stored tables."""

from pyspark.sql import functions as F

from sharelens import jobs
from tests.compare import duck
from tests.conftest import data_folder


def test_table_profile_counts(spark):
    base = data_folder("sf0.001")
    con = duck(base)
    for r in jobs.table_profile(spark, base).collect():
        rows, nulls = con.execute(
            f'SELECT count(*), count(*) FILTER (WHERE "{r.column_name}" IS NULL) FROM {r.table_name}').fetchone()
        assert (r.rows, r.nulls) == (rows, nulls), (r.table_name, r.column_name)
    types = {(r.table_name, r.column_name): r.data_type for r in jobs.table_profile(spark, base).collect()}
    assert types[("export_lines", "raw")] == "binary"
    assert types[("auth_events", "event_timestamp")] == "timestamp"


def test_stream_equals_batch_ingest(spark):
    base = data_folder("sf0.001")
    streamed = jobs.stream_export_ingest(spark, base)
    auth = jobs.ingest_auth_export(spark, base).select(
        F.lit("auth").alias("source"), "file_name", "line_number", "user_id", "event_type",
        F.col("event_timestamp").alias("ts"), "ip_address", "user_agent")
    content = jobs.ingest_content_export(spark, base).select(
        F.lit("content").alias("source"), "file_name", "line_number", "user_id",
        F.lit(None).cast("string").alias("event_type"), F.col("activity_timestamp").alias("ts"),
        "ip_address", "user_agent")
    batch = auth.unionByName(content)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_refresh_adds_exactly_the_uncached(spark):
    base = data_folder("sf0.001")
    current = jobs.read_geo_cache(spark, base)
    refreshed = jobs.refresh_geo_cache(spark, base)
    new = jobs.uncached_ips(spark, base)
    assert refreshed.count() == current.count() + new.count()
    assert refreshed.select("ip").distinct().count() == refreshed.count()
    assert refreshed.join(new, "ip", "left_semi").filter(F.col("cached_at").isNull()).count() == 0


def test_new_device_marks(spark):
    base = data_folder("sf0.001")
    marked = jobs.new_device_events(spark, base)
    assert marked.count() == spark.read.parquet(f"{base}/content_activity.parquet").count()
    firsts = (marked.filter("new_device").select("user_id", "device").distinct().count())
    pairs = (marked.filter(F.col("user_id").isNotNull() & F.col("activity_timestamp").isNotNull())
             .select("user_id", "device").distinct().count())
    assert firsts == pairs


def test_approximations_are_close(spark):
    base = data_folder("sf0.01")
    approx = {r.user_id: r.approx_ips for r in jobs.approx_ips_per_user(spark, base).collect()}
    con = duck(base)
    exact = dict(con.execute("""
        SELECT user_id, count(DISTINCT split_part(ip_address, '|', 1)) FROM (
          SELECT user_id, ip_address FROM auth_events UNION ALL SELECT user_id, ip_address FROM content_activity)
        WHERE user_id IS NOT NULL GROUP BY 1""").fetchall())
    assert set(approx) == set(exact)
    big = [u for u, n in exact.items() if n >= 20]
    assert all(abs(approx[u] - exact[u]) <= 0.2 * exact[u] for u in big)
    for r in jobs.approx_event_quantiles(spark, base).collect():
        table = "auth_events" if r.source == "auth" else "content_activity"
        counts = sorted(n for (n,) in con.execute(
            f"SELECT count(*) FROM {table} WHERE user_id IS NOT NULL GROUP BY user_id").fetchall())
        assert r.users == len(counts)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = counts[max(0, int((p - 0.01) * len(counts)) - 1)]
            hi = counts[min(len(counts) - 1, int((p + 0.01) * len(counts)) + 1)]
            assert lo <= v <= hi, (r.source, p)
