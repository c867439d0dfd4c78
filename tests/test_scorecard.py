"""The scorecard agrees with the individual detector outputs on the stored tables."""

from datetime import datetime, timezone

from sharelens import jobs
from tests.conftest import data_folder


def test_scorecard_matches_detectors(spark):
    base = data_folder("sf0.001")
    card = {r.user_id: r for r in jobs.account_sharing_scorecard(spark, base).collect()}
    geo = {r.user_id for r in jobs.geo_entropy_features(spark, base).collect() if r.geo_flag}
    travel = {}
    for r in jobs.impossible_travel_report(spark, base).collect():
        travel[r.user_id] = max(travel.get(r.user_id, 0.0), r.confidence_score)
    concurrent = {r.user_id for r in jobs.concurrent_activity_report(spark, base).collect()}
    turnover = {r.user_id for r in jobs.high_turnover_users(spark, base).collect()}
    many = {r.user_id for r in jobs.many_device_users(spark, base).collect()}
    handoff = {r.user_id for r in jobs.handoff_risk_report(spark, base).collect() if r.is_suspicious}
    zombie = {r.USER_ID for r in jobs.zombie_report(spark, base).collect()}
    users = set()
    for name in ("auth_events", "content_activity"):
        users |= {r.user_id for r in spark.read.parquet(f"{base}/{name}.parquet").select("user_id").collect()}
    for name in ("exam_sessions", "study_plans"):
        users |= {r.user_id.strip(" \t\n\r\f\v") or None
                  for r in spark.read.parquet(f"{base}/{name}.parquet").select("user_id").collect() if r.user_id}
    users.discard(None)
    assert set(card) == users
    for u, r in card.items():
        flags = [u in geo, u in travel, u in concurrent, u in turnover, u in many, u in handoff, u in zombie]
        assert [r.geo, r.travel, r.concurrent, r.turnover, r.many_devices, r.handoff, r.zombie] == flags, u
        assert r.n_flags == sum(flags)
        assert abs(r.max_travel_confidence - travel.get(u, 0.0)) < 1e-9


def test_flag_rates_move_no_user_ids(spark, scratch):
    at = [datetime(2025, 3, day, 12, tzinfo=timezone.utc) for day in range(1, 5)]
    tables = {
        "auth_events": ("user_id string, event_type string, event_timestamp timestamp, ip_address string, user_agent string",
                        [("b", "signIn", at[0], "8.8.8.8", "phone"), (None, "signIn", at[0], "8.8.8.8", "phone")]),
        "content_activity": ("user_id string, activity_timestamp timestamp, ip_address string, user_agent string",
                             [("a", at[0], "8.8.8.8", f"device {i}") for i in range(7)]),
        "exam_sessions": ("exam_session_id long, user_id string, status string, started_at timestamp, finished_at timestamp, score double",
                          [(1, " c", "finished", at[0], at[1], 0.1), (2, "c", "finished", at[2], at[3], 0.9)]),
        "study_plans": ("plan_id long, user_id string, target_exam_date date, created_at timestamp", [(1, "c ", at[3].date(), at[0])]),
        "user_metadata": ("user_id string, registered_at timestamp, registration_lat string, registration_lng string, signup_channel string",
                          [(user, at[0], None, None, channel) for user, channel in (("a", "web"), ("b", "ios"), ("c", "web"), ("d", None))]),
        "geo_blocks": ("network string, country string, city string, lat double, lon double", [("8.0.0.0/8", "US", "X", 1.0, 2.0)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    rates = jobs.flag_rates_by_channel(spark, scratch)
    assert "hex(xxhash64(user_id" in rates._jdf.queryExecution().executedPlan().toString()
    assert {(r.signup_channel, r.users, r.flagged_users, r.many_devices_users, r.handoff_users) for r in rates.collect()} \
        == {("web", 2, 2, 1, 1), ("ios", 1, 0, 0, 0), (None, 1, 0, 0, 0)}


def _later(a, b):
    """Struct order with NULLs first, as Spark compares (registered_at, signup_channel)."""
    def key(v):
        return tuple((x is not None, x) for x in v)
    return key(a) > key(b)
