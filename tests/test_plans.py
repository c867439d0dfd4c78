"""Physical plans of every job stay on the JVM and never compare all pairs of rows."""

import pytest

from sharelens import jobs
from tests.conftest import data_folder

JOB_NAMES = [
    "geo_entropy_features", "geo_score_top", "dominant_daily_country", "locate_countries", "travel_legs",
    "travel_confidence_histogram", "overlapping_exam_pairs", "session_activity_features",
    "overlap_many_device_count", "device_turnover", "new_device_events", "handoff_risk_report",
    "handoff_health_check", "rank_suspicious", "daily_event_counts", "peak_failure_day_hours",
    "describe_ip_ratios", "rank_ip_users", "activity_by_weekday", "addresses_per_user_histogram",
    "events_per_user_box_stats", "approx_event_quantiles", "registration_density", "table_profile",
    "locate_cities", "refresh_geo_cache", "decode_geo_responses", "ingest_auth_export",
    "export_header_check", "account_sharing_scorecard", "session_address_overlap", "address_sharing_users",
    "registration_travel_gap", "score_jumps", "flag_rates_by_channel",
]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_pairwise_join_or_python(spark, name):
    base = data_folder("sf0.001")
    df = getattr(jobs, name)(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
