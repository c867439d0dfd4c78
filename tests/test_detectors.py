"""Detector semantics on small hand-built tables, including boundary and odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from sharelens.plans import geo_entropy, handoff

UTC = dt.timezone.utc
AUTH_SCHEMA = "user_id string, event_type string, event_timestamp timestamp, ip_address string, user_agent string"
CONTENT_SCHEMA = "user_id string, activity_timestamp timestamp, ip_address string, user_agent string"
BLOCK_SCHEMA = "network string, country string, city string, lat double, lon double"
EXAM_SCHEMA = ("exam_session_id bigint, user_id string, status string, started_at timestamp, "
               "finished_at timestamp, score double")
PLAN_SCHEMA = "plan_id bigint, user_id string, target_exam_date date, created_at timestamp"


def ts(day, hour=12, minute=0, second=0):
    return dt.datetime(2025, 11, day, hour, minute, second, tzinfo=UTC)


# Countries A, B, C live in three made-up networks.
NETS = {"A": "20.0.0.0/8", "B": "21.0.0.0/8", "C": "22.0.0.0/8"}
ADDR = {"A": "20.0.0.1", "B": "21.0.0.1", "C": "22.0.0.1"}

GOLDEN = [
    ("AB", 1.0, 2.0, 1.0, 0.0),
    ("ABAB", 1.0, 2.0, 1.0, 1.0),
    ("ABBAB", 0.9709505945, 1.9601317042, 0.75, 1 / 3),
    ("AABBC", 0.9602297179, 2.8717458875, 0.5, 0.0),
    ("ABA", 0.9182958341, 1.8898815748, 1.0, 1.0),
    ("AABAC", 0.8649735207, 2.5864092899, 0.75, 1 / 3),
    ("AAAA", 0.0, 1.0, 0.0, 0.0),
]


def test_entropy_golden_values(spark):
    blocks = spark.createDataFrame([(n, c, None, None, None) for c, n in NETS.items()], BLOCK_SCHEMA)
    rows = []
    for seq, *_ in GOLDEN:
        for i, c in enumerate(seq):
            rows.append((f"user-{seq}", ts(i + 1), f" {ADDR[c]}|10.0.0.1", "agent"))
    content = spark.createDataFrame(rows, CONTENT_SCHEMA)
    auth = spark.createDataFrame([], AUTH_SCHEMA)
    got = {r.user_id: r for r in geo_entropy.geo_entropy_features(auth, content, blocks).collect()}
    for seq, norm, eff, sw, alt in GOLDEN:
        r = got[f"user-{seq}"]
        assert math.isclose(r.geo_entropy_norm, norm, abs_tol=1e-9), seq
        assert math.isclose(r.effective_countries, eff, abs_tol=1e-9), seq
        assert math.isclose(r.country_switch_rate, sw, abs_tol=1e-12), seq
        assert math.isclose(r.country_alternation_rate, alt, abs_tol=1e-12), seq
        assert r.geo_flag == (seq != "AAAA")


def test_tied_day_counts_both_and_picks_alphabetical(spark):
    blocks = spark.createDataFrame([("20.0.0.0/8", "US", None, None, None), ("21.0.0.0/8", "CA", None, None, None)],
                                   BLOCK_SCHEMA)
    content = spark.createDataFrame([("u", ts(1, 9), "20.0.0.1", "a"), ("u", ts(1, 10), "21.0.0.1", "a")],
                                    CONTENT_SCHEMA)
    auth = spark.createDataFrame([], AUTH_SCHEMA)
    days = geo_entropy.country_days(auth, content, blocks)
    dom = geo_entropy.dominant_daily_country(days).collect()
    assert [(r.country, r.countries_that_day) for r in dom] == [("CA", 2)]
    feats = geo_entropy.geo_entropy_features(auth, content, blocks).collect()[0]
    assert feats.total_country_days == 2 and feats.unique_countries == 2


def session_rows():
    # (session, user, start, end); every user has a 10:00-11:00 first session.
    return [
        (1, "touch", ts(3, 10), ts(3, 11)), (2, "touch", ts(3, 10, 10), ts(3, 10, 40)),
        (3, "late", ts(3, 10), ts(3, 11)), (4, "late", ts(3, 10, 10, 1), ts(3, 10, 40)),
        (5, "comma", ts(3, 10), ts(3, 11)), (6, "comma", ts(3, 10, 5), ts(3, 10, 40)),
        (7, "noend", ts(3, 10), ts(3, 11)), (8, "noend", ts(3, 10, 5), None),
        (9, "after", ts(3, 10), ts(3, 11)), (10, "after", ts(3, 11), ts(3, 12)),
    ]


def test_handoff_cases(spark):
    target = dt.date(2025, 10, 1)
    plans = spark.createDataFrame([
        (1, " days61", target, ts(1)), (2, "days30", target, ts(1)), (3, "days31", target, ts(1)),
        (4, "scores", target, ts(1)), (5, "scores", dt.date(2025, 10, 11), ts(1)), (6, "gap", None, ts(1)),
    ], PLAN_SCHEMA)
    acts = []
    for user, n in (("days61", 61), ("days30", 30), ("days31", 31)):
        for i in range(n):
            acts.append((user, dt.datetime(2025, 10, 2, tzinfo=UTC) + dt.timedelta(days=i), None, None))
    acts.append(("days30", dt.datetime(2025, 10, 1, 23, tzinfo=UTC), None, None))
    activity = spark.createDataFrame(acts, CONTENT_SCHEMA)
    exams = spark.createDataFrame([
        (10, "scores", "finished", ts(1), ts(1, 13), 0.2), (11, "scores ", "finished", ts(2), ts(2, 13), None),
        (12, "scores", "finished", ts(3), ts(3, 13), 0.9), (13, "gap", "finished", ts(3), ts(3, 13), 0.5),
    ], EXAM_SCHEMA)
    report = handoff.handoff_risk_report(activity, exams, plans)
    rows = {r.plan_id: r for r in report.collect()}
    assert rows[1].activity_days_after_exam == 61 and rows[1].is_suspicious
    assert rows[2].activity_days_after_exam == 30
    assert rows[4].max_score_jump == 0.0 and math.isclose(rows[4].score_std, 0.4949747468, abs_tol=1e-9)
    assert rows[4].is_suspicious and rows[5].is_suspicious
    assert rows[6].score_std == 0.0 and rows[6].target_exam_date is None
    zombies = {r.USER_ID for r in handoff.zombie_report(report).collect()}
    assert zombies == {"days61", "days31"}
    exported = handoff.handoff_report(report).collect()
    assert sorted(r.USER_ID for r in exported) == ["days61", "scores"]
    assert [r.target_exam_date for r in exported if r.USER_ID == "scores"] == [target]


@pytest.mark.parametrize("scores,std,jump,suspicious", [
    ([0.25, 0.75, 0.5, 0.5], 0.2041241452, 0.5, False),
    ([0.2, 0.9], 0.4949747468, 0.7, True),
])
def test_score_volatility(spark, scores, std, jump, suspicious):
    exams = spark.createDataFrame([(i, "u", "finished", ts(i + 1), ts(i + 1, 13), s) for i, s in enumerate(scores)],
                                  EXAM_SCHEMA)
    stats = handoff.user_score_stats(exams).collect()[0]
    assert math.isclose(stats.score_std, std, abs_tol=1e-9)
    assert math.isclose(stats.max_score_jump, jump, abs_tol=1e-12)
    plans = spark.createDataFrame([(1, "u", dt.date(2026, 1, 1), ts(1))], PLAN_SCHEMA)
    activity = spark.createDataFrame([], CONTENT_SCHEMA)
    assert handoff.handoff_risk_report(activity, exams, plans).collect()[0].is_suspicious == suspicious


def test_score_jumps_match_a_plain_ordering(spark):
    import random
    rng = random.Random(17)
    rows = []
    for k in range(400):
        sid = rng.choice([k, 4000 + k, 9000 + k])
        user = rng.choice(["heavy", "heavy", "heavy", " light\t", "other", None])
        start = None if rng.random() < 0.2 else ts(1 + rng.randrange(20), rng.randrange(24), rng.choice([0, 0, 30]))
        score = None if rng.random() < 0.15 else round(rng.random(), 3)
        rows.append((sid, user, "finished", start, None, score))
    rows = list({r[0]: r for r in rows}.values())
    exams = spark.createDataFrame(rows, EXAM_SCHEMA)
    got = {r.exam_session_id: (r.user_id, r.prev_score, r.score_jump) for r in handoff.score_jumps(exams).collect()}

    want = {}
    by_user = {}
    for sid, user, _, start, _, score in rows:
        if user is not None and user.strip():
            by_user.setdefault(user.strip(), []).append((start is None, start, sid, score))
    for user, exams_of_user in by_user.items():
        exams_of_user.sort(key=lambda e: (e[0], e[1] or ts(1), e[2]))
        prev = None
        for _, _, sid, score in exams_of_user:
            jump = None if score is None or prev is None else abs(score - prev)
            want[sid] = (user, prev, jump)
            prev = score
    assert got.keys() == want.keys()
    for sid, (user, prev, jump) in want.items():
        assert got[sid][0] == user and got[sid][1] == prev
        assert (got[sid][2] is None and jump is None) or math.isclose(got[sid][2], jump, abs_tol=1e-12)
