import datetime as dt

from pyspark.sql import functions as F

from sharelens.functions.ip import public_address
from sharelens.operators.intervals import explode_buckets, points_in_intervals
from sharelens.plans import address_sharing, geo_cache

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
AUTH = "user_id string, event_timestamp timestamp, event_type string, ip_address string, user_agent string"


def test_public_address(spark):
    cases = {
        " 8.8.8.8 |10.0.0.1": "8.8.8.8", "8.8.8.8:443": "8.8.8.8", "8.8.8.8": "8.8.8.8", "10.0.0.1": None, "null": None,
        "None |1.1.1.1": None, "": None, "2A00:1450::5": "2a00:1450::5", "2001:db8::1": None, "fe80::1": None,
        "2a00:1:2:3:4:5::6:7:8": None, "8.8.8.8\n|": "8.8.8.8", "junk": None,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "ip string").select("ip", public_address(F.col("ip")).alias("a"))
    assert {r.ip: r.a for r in rows.collect()} == cases


def test_one_address_written_in_two_ways_is_shared(spark):
    auth = spark.createDataFrame([("a", NOON, "signIn", "8.8.8.8:1", None), ("c", NOON, "signIn", "null", None)], AUTH)
    content = spark.createDataFrame([("b", NOON, " 8.8.8.8|10.0.0.1")], "user_id string, activity_timestamp timestamp, ip_address string")
    got = address_sharing.address_sharing_users(auth, content).collect()
    assert sorted(map(tuple, got)) == [("a", 1, 1, 1), ("b", 1, 1, 1)]


def test_an_interval_of_fifty_years_is_a_few_rows(spark):
    spans = spark.createDataFrame([("u", 1, NOON, NOON.replace(year=2075)), ("u", 2, NOON, NOON + dt.timedelta(hours=2))],
                                  "user string, id int, s timestamp, e timestamp")
    assert explode_buckets(spans, "s", "e").count() < 25
    points = spark.createDataFrame([("u", NOON + dt.timedelta(hours=1)), ("u", NOON.replace(year=2060))], "user string, t timestamp")
    got = points_in_intervals(points, spans, "user", "t", "s", "e")
    assert sorted((r.id, r.t.year) for r in got.collect()) == [(1, 2025), (1, 2060), (2, 2025)]


def test_newer_answers_replace_cached_locations(spark):
    later = NOON + dt.timedelta(days=1)
    cache = spark.createDataFrame([("1.1.1.1", 1.0, 1.0, "old", "AU", True, NOON), ("2.2.2.2", 2.0, 2.0, "new", "FR", True, later)],
                                  "ip string, lat double, lon double, city string, country string, success boolean, cached_at timestamp")
    body = '\n [{"query": "1.1.1.1", "status": "fail"}, {"query": "2.2.2.2", "status": "success", "city": "x"}, {"query": 5, "status": "fail"}]'
    responses = spark.createDataFrame([(1, NOON, body), (2, NOON, "[{")], "response_id long, requested_at timestamp, body string")
    merged = geo_cache.merge_geo_responses(responses, cache)
    assert {r.ip: (r.city, r.success) for r in merged.collect()} == {"1.1.1.1": (None, False), "2.2.2.2": ("new", True)}
    assert sorted(map(tuple, geo_cache.merge_geo_responses(responses, merged).collect())) == sorted(map(tuple, merged.collect()))


def test_merged_cache_is_written_as_a_new_snapshot(spark, scratch):
    cache = spark.createDataFrame([], "ip string, lat double, lon double, city string, country string, success boolean, cached_at timestamp")
    responses = spark.createDataFrame([(1, NOON, '[{"query": "1.1.1.1", "status": "success"}]'), (2, NOON, "cut")],
                                      "response_id long, requested_at timestamp, body string")
    row = geo_cache.run_response_merge(spark, responses, cache, scratch).first()
    assert (row.cached, row.succeeded, row.undecodable) == (1, 1, 1)
    assert spark.read.parquet(geo_cache.latest_snapshot(spark, scratch)).count() == 1
