"""Table-level entry points: each job reads the stored tables below a folder.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
``<table>.parquet`` files, and returns the job's result as a lazy DataFrame.
Thresholds and parameters keep their documented defaults; call the plan
functions in :mod:`sharelens.plans` directly to change them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.plans import account_links
from sharelens.plans import address_sharing as share
from sharelens.plans import auth_profile as auth_p
from sharelens.plans import content_profile as content_p
from sharelens.plans import day_features
from sharelens.plans import device_sessions
from sharelens.plans import devices as dev
from sharelens.plans import exam_identity
from sharelens.plans import geo_cache as cache
from sharelens.plans import geo_entropy as geo
from sharelens.plans import handoff as ho
from sharelens.plans import handoff_review
from sharelens.plans import password_resets
from sharelens.plans import registration as reg
from sharelens.plans import scorecard as sc
from sharelens.plans import sessions as ses
from sharelens.plans import sharing_risk
from sharelens.plans import signin_surges
from sharelens.plans import table_profile as tp
from sharelens.plans import timeline
from sharelens.plans import travel as tr
from sharelens.functions.keys import clean_user_id, user_digest
from sharelens.functions.time import utc_date
from sharelens.session import ensure_utc, is_file, materialize, new_run_dir
from sharelens.sources import exports, table_exports
from sharelens.sources.tables import PROJECT_TABLES, Tables, table_path
from sharelens.streaming import country_clashes, export_stream


def _tables(spark: SparkSession, base: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, base)


# Geographic entropy -------------------------------------------------------

def geo_entropy_features(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return geo.geo_entropy_features(t.auth_events, t.content_activity, t.geo_blocks)


def geo_entropy_report(spark: SparkSession, base: str) -> DataFrame:
    return geo.geo_entropy_report(geo_entropy_features(spark, base))


def geo_flag_summary(spark: SparkSession, base: str) -> DataFrame:
    return geo.geo_flag_summary(geo_entropy_features(spark, base))


def geo_score_top(spark: SparkSession, base: str) -> DataFrame:
    return geo.geo_score_top(geo_entropy_features(spark, base))


def geo_entropy_top(spark: SparkSession, base: str) -> DataFrame:
    return geo.geo_entropy_top(geo_entropy_features(spark, base))


def countries_per_user_counts(spark: SparkSession, base: str) -> DataFrame:
    return geo.countries_per_user_counts(geo_entropy_features(spark, base))


def user_country_breakdown(spark: SparkSession, base: str, k: int = 9) -> DataFrame:
    t = _tables(spark, base)
    # The located country-days feed both the features and the breakdown: written once.
    days = materialize(geo.country_days(t.auth_events, t.content_activity, t.geo_blocks))
    return geo.user_country_breakdown(days, geo.features_from_country_days(days), k)


def dominant_daily_country(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return geo.dominant_daily_country(geo.country_days(t.auth_events, t.content_activity, t.geo_blocks))


def locate_countries(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return geo.locate_countries(geo.log_addresses(t.auth_events, t.content_activity), t.geo_blocks)


def address_sharing_users(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return share.address_sharing_users(t.auth_events, t.content_activity)


# Impossible travel --------------------------------------------------------

def travel_legs(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return tr.travel_legs(t.auth_events, t.geo_blocks)


def impossible_travel_report(spark: SparkSession, base: str) -> DataFrame:
    return tr.impossible_travel_report(travel_legs(spark, base))


def travel_confidence_histogram(spark: SparkSession, base: str) -> DataFrame:
    return tr.travel_confidence_histogram(spark, impossible_travel_report(spark, base))


def registration_travel_gap(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return tr.registration_travel_gap(t.auth_events, t.user_metadata, t.geo_blocks)


# Concurrent exams and devices ---------------------------------------------

def overlapping_exam_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ses.overlapping_exam_pairs(t.exam_sessions, t.content_activity)


def session_activity_features(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ses.session_activity_features(t.exam_sessions, t.content_activity)


def session_address_overlap(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ses.session_address_overlap(t.exam_sessions, t.content_activity)


def concurrent_activity_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ses.concurrent_activity_report(t.exam_sessions, t.content_activity)


def overlap_many_device_count(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ses.overlap_many_device_count(t.exam_sessions, t.content_activity)


def overlapping_user_footprint(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ses.overlapping_user_footprint(t.exam_sessions, t.content_activity)


def exam_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return ses.exam_status_counts(_tables(spark, base).exam_sessions)


def device_turnover(spark: SparkSession, base: str) -> DataFrame:
    return dev.device_turnover(_tables(spark, base).content_activity)


def high_turnover_users(spark: SparkSession, base: str) -> DataFrame:
    return dev.high_turnover_users(device_turnover(spark, base))


def many_device_users(spark: SparkSession, base: str) -> DataFrame:
    return dev.many_device_users(_tables(spark, base).content_activity)


def new_device_events(spark: SparkSession, base: str) -> DataFrame:
    return dev.new_device_events(_tables(spark, base).content_activity)


# Handoff ------------------------------------------------------------------

def clean_exam_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ho.clean_exam_sessions(_tables(spark, base).exam_sessions)


def clean_study_plans(spark: SparkSession, base: str) -> DataFrame:
    return ho.clean_study_plans(_tables(spark, base).study_plans)


def score_jumps(spark: SparkSession, base: str) -> DataFrame:
    return ho.score_jumps(_tables(spark, base).exam_sessions)


def user_score_stats(spark: SparkSession, base: str) -> DataFrame:
    return ho.user_score_stats(_tables(spark, base).exam_sessions)


def post_exam_activity_days(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ho.post_exam_activity_days(t.content_activity, t.study_plans)


def handoff_risk_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ho.handoff_risk_report(t.content_activity, t.exam_sessions, t.study_plans)


def handoff_report(spark: SparkSession, base: str) -> DataFrame:
    return ho.handoff_report(handoff_risk_report(spark, base))


def zombie_report(spark: SparkSession, base: str) -> DataFrame:
    return ho.zombie_report(handoff_risk_report(spark, base))


def volatility_report(spark: SparkSession, base: str) -> DataFrame:
    return ho.volatility_report(handoff_risk_report(spark, base))


def handoff_health_check(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ho.handoff_health_check(t.content_activity, t.study_plans, handoff_risk_report(spark, base))


def rank_suspicious(spark: SparkSession, base: str) -> DataFrame:
    return ho.rank_suspicious(handoff_risk_report(spark, base))


# Sign-in profiling --------------------------------------------------------

def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.event_type_counts(_tables(spark, base).auth_events)


def daily_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.daily_event_counts(_tables(spark, base).auth_events)


def failed_signin_reach(spark: SparkSession, base: str, year: int = 2025, month: int = 11) -> DataFrame:
    return auth_p.failed_signin_reach(_tables(spark, base).auth_events, year, month)


def top_failure_days(spark: SparkSession, base: str, year: int = 2025, month: int = 11) -> DataFrame:
    return auth_p.top_failure_days(_tables(spark, base).auth_events, year, month)


def peak_failure_day_hours(spark: SparkSession, base: str, year: int = 2025, month: int = 11) -> DataFrame:
    return auth_p.peak_failure_day_hours(_tables(spark, base).auth_events, year, month)


def top_failure_users(spark: SparkSession, base: str, year: int = 2025, month: int = 11) -> DataFrame:
    return auth_p.top_failure_users(_tables(spark, base).auth_events, year, month)


def recovery_trend(spark: SparkSession, base: str, year: int = 2025, month: int = 11) -> DataFrame:
    return auth_p.recovery_trend(_tables(spark, base).auth_events, year, month)


def user_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.user_lifecycle(_tables(spark, base).auth_events)


def ip_format_coverage(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.ip_format_coverage(_tables(spark, base).auth_events)


def ip_ratios(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.ip_ratios(_tables(spark, base).auth_events)


def describe_ip_ratios(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.describe_ip_ratios(ip_ratios(spark, base))


def rank_ip_users(spark: SparkSession, base: str) -> DataFrame:
    return auth_p.rank_ip_users(ip_ratios(spark, base))


# Study-activity profiling -------------------------------------------------

def activity_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return content_p.activity_by_hour(_tables(spark, base).content_activity)


def activity_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    return content_p.activity_by_weekday(spark, _tables(spark, base).content_activity)


def ips_per_user(spark: SparkSession, base: str) -> DataFrame:
    return content_p.ips_per_user(_tables(spark, base).content_activity)


def ips_per_user_summary(spark: SparkSession, base: str) -> DataFrame:
    return content_p.ips_per_user_summary(ips_per_user(spark, base))


def addresses_per_user_histogram(spark: SparkSession, base: str) -> DataFrame:
    return content_p.addresses_per_user_histogram(spark, ips_per_user(spark, base))


def events_per_user_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return content_p.events_per_user_box_stats(_tables(spark, base).content_activity)


def devices_per_user_distribution(spark: SparkSession, base: str) -> DataFrame:
    return content_p.devices_per_user_distribution(_tables(spark, base).content_activity)


def approx_ips_per_user(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return content_p.approx_ips_per_user(t.auth_events, t.content_activity)


def approx_event_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return content_p.approx_event_quantiles(t.auth_events, t.content_activity)


# Registrations and profiles -----------------------------------------------

def registration_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return reg.registration_coordinates(_tables(spark, base).user_metadata)


def registration_centroid(spark: SparkSession, base: str) -> DataFrame:
    return reg.registration_centroid(registration_coordinates(spark, base))


def registration_density(spark: SparkSession, base: str) -> DataFrame:
    return reg.registration_density(registration_coordinates(spark, base))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return tp.table_profile({name: getattr(t, name) for name in PROJECT_TABLES})


# Location cache -----------------------------------------------------------

def normalize_ip_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cache.normalize_ip_addresses(t.auth_events, t.content_activity)


def unique_public_ips(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cache.unique_public_ips(t.auth_events, t.content_activity)


def uncached_ips(spark: SparkSession, base: str) -> DataFrame:
    return cache.uncached_ips(unique_public_ips(spark, base), _tables(spark, base).ip_geo_cache)


def sample_uncached_ips(spark: SparkSession, base: str, n: int = 1000, seed: int = 0) -> DataFrame:
    return cache.sample_uncached_ips(uncached_ips(spark, base), n, seed)


def read_geo_cache(spark: SparkSession, base: str) -> DataFrame:
    return cache.read_geo_cache(_tables(spark, base).ip_geo_cache)


def geo_cache_summary(spark: SparkSession, base: str) -> DataFrame:
    return cache.geo_cache_summary(read_geo_cache(spark, base))


def locate_cities(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cache.locate_cities(t.auth_events, t.content_activity, t.geo_blocks)


def decode_geo_responses(spark: SparkSession, base: str) -> DataFrame:
    return cache.decode_geo_responses(_tables(spark, base).geo_responses)


def merge_geo_responses(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cache.merge_geo_responses(t.geo_responses, t.ip_geo_cache)


def refresh_geo_cache(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cache.refresh_geo_cache(t.auth_events, t.content_activity, t.ip_geo_cache, t.geo_blocks)


# Export ingest ------------------------------------------------------------

def export_header_check(spark: SparkSession, base: str) -> DataFrame:
    return exports.export_header_check(_tables(spark, base).export_lines)


def ingest_auth_export(spark: SparkSession, base: str) -> DataFrame:
    return exports.ingest_auth_export(_tables(spark, base).export_lines)


def ingest_content_export(spark: SparkSession, base: str) -> DataFrame:
    return exports.ingest_content_export(_tables(spark, base).export_lines)


def ingest_table_exports(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the headed exports of exams, plans and registrations."""
    return table_exports.ingest_table_exports(_tables(spark, base).table_export_lines)["rows"]


def stream_export_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the export stream once over everything present and return the typed rows.

    Output and checkpoint go to a fresh folder below the shared checkpoint folder.
    """
    ensure_utc(spark)
    run = new_run_dir(spark, "export_stream")
    source = table_path(base, "export_lines")
    if is_file(spark, source):
        query = export_stream.start_export_stream(
            spark, os.path.dirname(source), os.path.join(run, "out"), os.path.join(run, "checkpoint"),
            path_glob=os.path.basename(source))
    else:
        query = export_stream.start_export_stream(
            spark, source, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return export_stream.ingested_events(spark, os.path.join(run, "out"))


# Triage -------------------------------------------------------------------

def account_sharing_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Every detector's verdict per user.

    Each detector reads from the logs only the columns it needs.  A common summary by
    day, address and device would hold nearly as many rows as the logs, and wider ones.
    """
    t = _tables(spark, base)
    return _scorecard(t.auth_events, t.content_activity, t.exam_sessions, t.study_plans, t.geo_blocks)


def _scorecard(auth: DataFrame, content: DataFrame, exams: DataFrame, plans: DataFrame, blocks: DataFrame) -> DataFrame:
    # Not summed up per address: the sums per country come right after the lookup.
    daily = (geo.unify_events(auth, content)
             .select("user_id", utc_date(F.col("ts")).alias("day"), "public_ip", F.lit(1).cast("long").alias("events")))
    features = geo.features_from_country_days(geo.country_days_from_address_days(daily, blocks))
    devices = materialize(dev.user_device_summary(content))
    return sc.account_sharing_scorecard(
        sc.all_users(auth, content, exams, plans),
        features,
        tr.impossible_travel_report(tr.travel_legs(auth, blocks)),
        ses.concurrent_activity_report(exams, content),
        dev.device_turnover(content, summary=devices),
        dev.many_device_users(content, summary=devices),
        ho.handoff_risk_report(content, exams, plans),
    )


def flag_rates_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """How often each signup channel's users are flagged, overall and per detector.

    Users are counted and not named, so short hashes stand in for their ids, which
    otherwise make up most of what is moved between tasks.
    """
    t = _tables(spark, base)
    user = F.col("user_id")
    auth, content, registrations = [x.withColumn("user_id", user_digest(user)) for x in (t.auth_events, t.content_activity, t.user_metadata)]
    exams, plans = [x.withColumn("user_id", user_digest(clean_user_id(user))) for x in (t.exam_sessions, t.study_plans)]
    return sc.flag_rates_by_channel(_scorecard(auth, content, exams, plans, t.geo_blocks), registrations)


def flagged_account_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Where and on which device every flagged account was used, as evidence for a decision."""
    t = _tables(spark, base)
    flagged = account_sharing_scorecard(spark, base).filter(F.col("n_flags") >= 1).select("user_id")
    return timeline.account_timeline(flagged, t.auth_events, t.content_activity, t.geo_blocks)


# Who uses the account ------------------------------------------------------

def peak_device_concurrency(spark: SparkSession, base: str) -> DataFrame:
    return device_sessions.peak_device_concurrency(_tables(spark, base).content_activity)


def password_reset_review(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return password_resets.password_reset_review(t.auth_events, t.geo_blocks)


def exam_identity_review(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return exam_identity.exam_identity_review(t.exam_sessions, t.content_activity, t.geo_blocks)


def linked_account_groups(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return account_links.linked_account_groups(t.auth_events, t.content_activity)


def people_per_account(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return account_links.people_per_account(t.auth_events, t.content_activity)


def signin_surge_accounts(spark: SparkSession, base: str) -> DataFrame:
    return signin_surges.signin_surge_accounts(_tables(spark, base).auth_events)


def unexplained_post_exam_activity(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return handoff_review.unexplained_post_exam_activity(t.content_activity, t.study_plans, t.plan_changes)


def handoff_behaviour_shift(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return handoff_review.handoff_behaviour_shift(t.content_activity, t.study_plans, t.geo_blocks)


def user_day_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily features of every user, written by day below the shared folder and read back."""
    t = _tables(spark, base)
    path = new_run_dir(spark, "user_day_features")
    day_features.write_day_features(day_features.user_day_features(t.auth_events, t.content_activity, t.geo_blocks), path)
    return day_features.read_day_features(spark, path)


def early_sharing_risk(spark: SparkSession, base: str) -> DataFrame:
    """Risk of later use across countries, each account scored by what others teach.

    The model for new accounts, learned from all, is saved below the shared folder.
    """
    t = _tables(spark, base)
    accounts = materialize(sharing_risk.account_beginnings(t.auth_events, t.content_activity, t.geo_blocks))
    if not accounts.isEmpty():
        sharing_risk.learn_risk(accounts).write().save(new_run_dir(spark, "sharing_risk_model"))
    return sharing_risk.cross_scored(accounts).select("user_id", "early_countries", "risk", "flagged_later")


def stream_country_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Run the clash stream once over everything present in both logs and return all clashes."""
    ensure_utc(spark)
    run = new_run_dir(spark, "country_clashes")
    out = os.path.join(run, "out")
    country_clashes.start_clash_stream(spark, base, out, os.path.join(run, "checkpoint")).awaitTermination()
    return country_clashes.country_clashes(spark, out)
