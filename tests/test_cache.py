"""Location cache: current view, refresh idempotence, response decoding."""

import datetime as dt

from pyspark.sql import functions as F

from sharelens.plans import geo_cache

UTC = dt.timezone.utc
CACHE_SCHEMA = "ip string, lat double, lon double, city string, country string, success boolean, cached_at timestamp"
AUTH_SCHEMA = "user_id string, event_type string, event_timestamp timestamp, ip_address string, user_agent string"
CONTENT_SCHEMA = "user_id string, activity_timestamp timestamp, ip_address string, user_agent string"
BLOCK_SCHEMA = "network string, country string, city string, lat double, lon double"
T1 = dt.datetime(2025, 11, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 11, 2, tzinfo=UTC)


def test_read_geo_cache(spark):
    cache = spark.createDataFrame([
        ("8.8.8.8", 1.0, 2.0, "Old", "US", True, T1), ("8.8.8.8", 3.0, 4.0, "New", "NA", True, T2),
        ("9.9.9.9", None, None, None, None, None, T1),
    ], CACHE_SCHEMA)
    got = {r.ip: r for r in geo_cache.read_geo_cache(cache).collect()}
    assert got["8.8.8.8"].city == "New" and got["8.8.8.8"].country == "NA"
    assert got["9.9.9.9"].success is False


def test_refresh_is_idempotent(spark):
    cache = spark.createDataFrame([("20.0.0.1", None, None, None, None, False, T1)], CACHE_SCHEMA)
    auth = spark.createDataFrame([("u", "signIn", T1, " 20.0.0.1|10.0.0.1", "a"),
                                  ("u", "signIn", T1, "20.0.0.2:443", "a"),
                                  ("u", "signIn", T1, "10.0.0.5", "a")], AUTH_SCHEMA)
    content = spark.createDataFrame([("u", T1, "21.0.0.1", "a"), ("u", T1, "none", "a")], CONTENT_SCHEMA)
    blocks = spark.createDataFrame([("20.0.0.0/8", "NA", None, None, None)], BLOCK_SCHEMA)
    first = geo_cache.refresh_geo_cache(auth, content, cache, blocks, run_time="2025-12-01 00:00:00Z")
    rows = {r.ip: r for r in first.collect()}
    assert set(rows) == {"20.0.0.1", "20.0.0.2", "21.0.0.1"}
    assert rows["20.0.0.1"].success is False
    assert rows["20.0.0.2"].success is True and rows["20.0.0.2"].country == "NA"
    assert rows["21.0.0.1"].success is False
    frozen = spark.createDataFrame(first.collect(), first.schema)
    second = geo_cache.refresh_geo_cache(auth, content, frozen, blocks, run_time="2026-01-01 00:00:00Z")
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, frozen.collect()))


def test_sample_is_seeded_and_bounded(spark):
    ips = spark.createDataFrame([(f"1.1.{i // 256}.{i % 256}",) for i in range(500)], "ip string")
    a = {r.ip for r in geo_cache.sample_uncached_ips(ips, 50, seed=3).collect()}
    b = {r.ip for r in geo_cache.sample_uncached_ips(ips, 50, seed=3).collect()}
    c = {r.ip for r in geo_cache.sample_uncached_ips(ips, 50, seed=4).collect()}
    assert a == b and len(a) == 50 and a != c
    assert geo_cache.sample_uncached_ips(ips, 0).count() == 500


def test_decode_responses(spark):
    # Made-up stored responses: one good batch, a failure, an object and a cut-off body.
    bodies = [
        (1, T1, '[{"status":"success","query":"8.8.8.8","countryCode":"US","city":"X","lat":1.5,"lon":2.5},'
                '{"status":"fail","message":"private range","query":"10.0.0.1"}]'),
        (2, T1, '{"status":"success","query":"1.1.1.1"}'),
        (3, T1, '[{"status":"success","query":"9.9.9.9"'),
        (4, T1, ''),
    ]
    df = spark.createDataFrame(bodies, "response_id long, requested_at timestamp, body string")
    rows = {r.ip: r for r in geo_cache.decode_geo_responses(df).collect()}
    assert set(rows) == {"8.8.8.8", "10.0.0.1"}
    assert rows["8.8.8.8"].country == "US" and rows["8.8.8.8"].success
    assert rows["10.0.0.1"].success is False and rows["10.0.0.1"].lat is None
    assert geo_cache.undecodable_responses(df).collect()[0][0] == 3
