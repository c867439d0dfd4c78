"""Rows at the edges of what the jobs must handle, with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sharelens.functions.ip import ip_family, is_public_ipv4
from sharelens.operators.ranking import rank_all
from sharelens.plans.auth_profile import daily_event_counts
from sharelens.plans.geo_cache import decode_geo_responses, latest_snapshot, run_cache_refresh
from sharelens.sources.exports import decoded_text

T0 = dt.datetime(2025, 10, 1, 8)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_every_row_is_ranked_once(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(0, 300_000, 1, 16).select(F.xxhash64("id").alias("v"), "id", F.repeat(F.lit("x"), 20).alias("other"))
        ranked = rank_all(rows, [F.desc("v")]).agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count_distinct("id")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert tuple(ranked) == (300_000, 300_000, 1, 300_000, 300_000)


def test_cache_refresh_runs_again_and_takes_newer_entries(spark, scratch):
    log = "user_id string, {} timestamp, ip_address string"
    auth = spark.createDataFrame([("u", T0, "8.8.8.8")], log.format("event_timestamp"))
    content = spark.createDataFrame([("u", T0, "9.9.9.9")], log.format("activity_timestamp"))
    cache = spark.createDataFrame([("9.9.9.9", None, None, None, None, False, T0)],
                                  "ip string, lat double, lon double, city string, country string, success boolean, cached_at timestamp")
    blocks = spark.createDataFrame([("8.8.0.0/16", "US", "Reno", 1.0, 2.0)], "network string, country string, city string, lat double, lon double")
    assert latest_snapshot(spark, scratch) is None
    run_cache_refresh(spark, auth, content, cache, blocks, scratch)
    first = latest_snapshot(spark, scratch)
    run_cache_refresh(spark, auth, content, cache, blocks, scratch)
    second = latest_snapshot(spark, scratch)
    assert first != second
    for folder in (first, second):
        assert {(r.ip, r.country) for r in spark.read.parquet(folder).collect()} == {("8.8.8.8", "US"), ("9.9.9.9", None)}


def test_addresses_with_line_breaks_or_too_many_groups_are_none(spark):
    texts = spark.createDataFrame([("8.8.8.8",), ("8.8.8.8\n",), ("2001:db8:1:2:3:4:5::1:2",), ("2001:db8::1",)], "a string")
    got = texts.select(F.coalesce(is_public_ipv4(F.col("a")), F.lit(False)), ip_family(F.col("a"))).collect()
    assert [tuple(r) for r in got] == [(True, 4), (False, None), (False, None), (False, 6)]


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([(bytearray(b"a\r\r"),), (bytearray(b"a\r"),)], "raw binary")
    assert [r[0] for r in lines.select(decoded_text(F.col("raw"))).collect()] == ["a\r", "a"]


def test_responses_may_begin_with_a_line_break(spark):
    body = '\n[{"status": "success", "query": "8.8.8.8", "countryCode": "US"}]'
    rows = decode_geo_responses(spark.createDataFrame([(1, T0, body)], "response_id long, requested_at timestamp, body string")).collect()
    assert [(r.ip, r.country) for r in rows] == [("8.8.8.8", "US")]


def test_types_seen_only_without_a_time_get_zero_rows(spark):
    auth = spark.createDataFrame([("signIn", T0), ("signOut", None)], "event_type string, event_timestamp timestamp")
    got = {(r.event_type, r["count"]) for r in daily_event_counts(auth).collect()}
    assert got == {("signIn", 1), ("signOut", 0)}
