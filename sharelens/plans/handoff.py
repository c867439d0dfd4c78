"""Account handoff: does activity outlive the exam date, or do scores swing?

Activity is first reduced to distinct ``(user, UTC date)`` pairs, which the
map side combines, so the join to study plans sees at most one row per active
day per user however heavy the account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.keys import clean_user_id
from sharelens.functions.time import MICROS_PER_DAY, utc_date
from sharelens.operators.intervals import bucket_of
from sharelens.operators.ranking import rank_all
from sharelens.operators.sequence import with_previous

RISK_COLUMNS = [
    "plan_id", "user_id", "target_exam_date", "activity_days_after_exam",
    "score_std", "score_mean", "max_score_jump", "is_suspicious",
]
EXPORT_LABELS = {
    "user_id": "USER_ID",
    "activity_days_after_exam": "DAYS_ACTIVE_POST_EXAM",
    "score_std": "PERFORMANCE_VOLATILITY_SIGMA",
    "max_score_jump": "MAX_SCORE_JUMP_DELTA",
}
# Exams without a start time are windowed in blocks of this many session ids.
NO_START_ID_BLOCK = 4096

EXPORT_COLUMNS = [
    "USER_ID", "target_exam_date", "DAYS_ACTIVE_POST_EXAM", "PERFORMANCE_VOLATILITY_SIGMA",
    "score_mean", "MAX_SCORE_JUMP_DELTA", "is_suspicious",
]


def clean_exam_sessions(exams: DataFrame) -> DataFrame:
    """Exam rows with outer whitespace stripped from user ids; rows without a user dropped."""
    return (exams.withColumn("user_id", clean_user_id(F.col("user_id")))
            .filter(F.col("user_id").isNotNull())
            .select("exam_session_id", "user_id", "status", "started_at", "finished_at", "score"))


def clean_study_plans(plans: DataFrame) -> DataFrame:
    """Every plan with a cleaned, non-empty user id; repeated plans per user stay."""
    return (plans.withColumn("user_id", clean_user_id(F.col("user_id")))
            .filter(F.col("user_id").isNotNull())
            .select("plan_id", "user_id", "target_exam_date", "created_at"))


def score_jumps(exams: DataFrame) -> DataFrame:
    """Previous score and absolute jump per exam, in start order (missing starts last).

    The previous exam is found by :func:`with_previous`, windowed per
    ``(user, bucket)``: exams with a start are bucketed by UTC start day,
    exams without one (they sort last, by id) by blocks of session ids.  A
    shared account with a large share of all exams is thus spread over many
    tasks instead of one window per user.
    """
    clean = clean_exam_sessions(exams)
    no_start = F.col("started_at").isNull()
    bucket = F.struct(
        no_start.cast("int").alias("no_start"),
        F.when(no_start, F.floor(F.col("exam_session_id") / F.lit(NO_START_ID_BLOCK)).cast("long"))
        .otherwise(bucket_of(F.col("started_at"), MICROS_PER_DAY)).alias("block"))
    ordered = with_previous(clean, "user_id", ["started_at", "exam_session_id"], ["score"], bucket)
    return (ordered.withColumn("score_jump", F.abs(F.col("score") - F.col("prev_score")))
            .select("exam_session_id", "user_id", "started_at", "score", "prev_score", "score_jump"))


def user_score_stats(exams: DataFrame) -> DataFrame:
    """Per user: scores counted, mean, sample deviation (NULL below 2) and largest jump (NULL if none)."""
    return (score_jumps(exams).groupBy("user_id")
            .agg(F.count("score").alias("n_scores"),
                 F.avg("score").alias("score_mean"),
                 F.stddev_samp("score").alias("score_std"),
                 F.max("score_jump").alias("max_score_jump")))


def earliest_targets(plans: DataFrame) -> DataFrame:
    """Per planned user the earliest non-NULL target date."""
    return (clean_study_plans(plans).filter(F.col("target_exam_date").isNotNull())
            .groupBy("user_id").agg(F.min("target_exam_date").alias("target_exam_date")))


def active_dates(activity: DataFrame) -> DataFrame:
    """Distinct ``(user_id, date)`` of activity (user ids as stored)."""
    return (activity.filter(F.col("user_id").isNotNull() & F.col("activity_timestamp").isNotNull())
            .select("user_id", utc_date(F.col("activity_timestamp")).alias("date"))
            .distinct())


def post_exam_activity_days(activity: DataFrame, plans: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Distinct active dates strictly after each planned user's earliest target date.

    ``dates`` may pass precomputed distinct ``(user_id, date)`` of the activity.
    """
    targets = earliest_targets(plans)
    dates = dates if dates is not None else active_dates(activity)
    after = (dates.join(targets, "user_id")
             .filter(F.col("date") > F.col("target_exam_date"))
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("activity_days_after_exam"),
                  F.max("date").alias("last_activity_date")))
    return (targets.join(after, "user_id", "left")
            .select("user_id", "target_exam_date",
                    F.coalesce(F.col("activity_days_after_exam"), F.lit(0)).cast("long")
                    .alias("activity_days_after_exam"),
                    "last_activity_date"))


def handoff_risk_report(activity: DataFrame, exams: DataFrame, plans: DataFrame,
                        days: int = 60, std: float = 0.25, jump: float = 0.5,
                        dates: DataFrame | None = None) -> DataFrame:
    """One row per plan: post-exam active days, score spread and jumps, and the suspicion flag."""
    post = post_exam_activity_days(activity, plans, dates).select("user_id", "activity_days_after_exam")
    scores = user_score_stats(exams)
    report = (clean_study_plans(plans)
              .join(post, "user_id", "left")
              .join(scores, "user_id", "left"))
    report = report.select(
        "plan_id", "user_id", "target_exam_date",
        F.coalesce(F.col("activity_days_after_exam"), F.lit(0)).cast("long").alias("activity_days_after_exam"),
        F.when(F.coalesce(F.col("n_scores"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.coalesce(F.col("score_std"), F.lit(0.0))).alias("score_std"),
        F.coalesce(F.col("score_mean"), F.lit(0.0)).alias("score_mean"),
        F.coalesce(F.col("max_score_jump"), F.lit(0.0)).alias("max_score_jump"))
    suspicious = ((F.col("activity_days_after_exam") > days) | (F.col("score_std") > std)
                  | (F.col("max_score_jump") > jump))
    return report.withColumn("is_suspicious", suspicious).select(*RISK_COLUMNS)


def first_plan_per_user(report: DataFrame) -> DataFrame:
    """Each user's plan with the earliest target date (missing last), then the smallest plan id."""
    order = F.struct(F.col("target_exam_date").isNull().alias("a"), F.col("target_exam_date").alias("b"),
                     F.col("plan_id").alias("c"))
    picked = report.groupBy("user_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in RISK_COLUMNS]), order).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in RISK_COLUMNS])


def relabel(report: DataFrame) -> DataFrame:
    """Export labels for the risk columns."""
    return report.withColumnsRenamed(EXPORT_LABELS).select(*EXPORT_COLUMNS)


def handoff_report(report: DataFrame) -> DataFrame:
    """Suspicious users, one row each, with export labels."""
    return relabel(first_plan_per_user(report.filter(F.col("is_suspicious"))))


def zombie_report(report: DataFrame, days: int = 30) -> DataFrame:
    """Users active on more than ``days`` distinct dates after the exam, suspicious or not."""
    return relabel(first_plan_per_user(report).filter(F.col("activity_days_after_exam") > days))


def volatility_report(report: DataFrame, std: float = 0.25, jump: float = 0.5) -> DataFrame:
    """Users whose scores swing: sample deviation above ``std`` or a jump above ``jump``."""
    first = first_plan_per_user(report)
    return relabel(first.filter((F.col("score_std") > std) | (F.col("max_score_jump") > jump)))


def handoff_health_check(activity: DataFrame, plans: DataFrame, report: DataFrame) -> DataFrame:
    """Plan coverage by activity, feature maxima and missing target dates, as one row."""
    plan_users = clean_study_plans(plans).select("user_id").distinct()
    active_users = activity.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    covered = plan_users.join(active_users, "user_id", "left_semi")
    counts = plan_users.agg(F.count(F.lit(1)).alias("plan_users"))
    active = covered.agg(F.count(F.lit(1)).alias("active_plan_users"))
    maxima = report.agg(
        F.coalesce(F.max("activity_days_after_exam"), F.lit(0)).cast("long").alias("max_days"),
        F.coalesce(F.max("score_std"), F.lit(0.0)).alias("max_std"),
        F.coalesce(F.max("max_score_jump"), F.lit(0.0)).alias("max_jump"),
        F.count_if(F.col("target_exam_date").isNull()).alias("missing_target_dates"))
    n_plan = counts.select("plan_users").scalar()
    n_active = active.select("active_plan_users").scalar()
    pct = F.when(n_plan > 0, n_active * 100.0 / n_plan).otherwise(F.lit(0.0))
    status = F.when(pct == 0, "CRITICAL").when(pct < 10, "WARNING").otherwise("SUCCESS")
    return maxima.select(n_plan.alias("plan_users"), n_active.alias("active_plan_users"),
                         pct.alias("coverage_pct"), status.alias("status"),
                         "max_days", "max_std", "max_jump", "missing_target_dates")


def rank_suspicious(report: DataFrame) -> DataFrame:
    """All suspicious plan rows ranked by score jump, then post-exam days (both descending)."""
    rows = report.filter(F.col("is_suspicious")).select(
        "user_id", "plan_id", "activity_days_after_exam", "score_std", "max_score_jump")
    order = [F.desc("max_score_jump"), F.desc("activity_days_after_exam"), F.asc("user_id"), F.asc("plan_id")]
    return rank_all(rows, order).select("rank", "user_id", "plan_id", "activity_days_after_exam",
                                        "score_std", "max_score_jump")
