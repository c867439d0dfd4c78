"""Sign-in profiling: failure spikes, recovery, user lifetimes and address diversity.

All inputs are the ``auth_events`` columns; months are half-open UTC ranges
written as plain timestamp comparisons so Parquet prunes row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.ip import has_internal, internal_part, public_part
from sharelens.functions.time import in_month, utc_date, utc_hour, whole_days
from sharelens.operators.ranking import top_n
from sharelens.operators.stats import describe
from sharelens.session import materialize

FAILED = "signInFailed"
FORGOT = "forgotPassword"
RESET = "resetPassword"


def event_type_counts(auth: DataFrame) -> DataFrame:
    """Rows per non-NULL event type, as stored."""
    return (auth.filter(F.col("event_type").isNotNull())
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("count")))


def daily_event_counts(auth: DataFrame) -> DataFrame:
    """Events per UTC date and event type, zero-filled over the types seen anywhere.

    Event types form a small fixed vocabulary, so their sorted set is one
    scalar value that each date row expands; no join enumerates pairs.  The
    per-date counts are read three times (types, dates, values), so they are
    written once and the log is scanned once.
    """
    rows = auth.filter(F.col("event_type").isNotNull())
    counts = materialize(rows.groupBy(utc_date(F.col("event_timestamp")).alias("date"), "event_type")
                         .agg(F.count(F.lit(1)).alias("count")))
    all_types = counts.agg(F.array_sort(F.collect_set("event_type"))).scalar()
    grid = counts.select("date").filter(F.col("date").isNotNull()).distinct().select("date", F.explode(all_types).alias("event_type"))
    return (grid.join(counts, ["date", "event_type"], "left")
            .select("date", "event_type", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def month_failures(auth: DataFrame, year: int, month: int) -> DataFrame:
    return auth.filter((F.col("event_type") == FAILED) & in_month(F.col("event_timestamp"), year, month))


def failed_signin_reach(auth: DataFrame, year: int = 2025, month: int = 11) -> DataFrame:
    """Failures in the month, with distinct users and distinct raw address texts."""
    return month_failures(auth, year, month).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ip_address").alias("raw_ips"))


def failures_per_day(auth: DataFrame, year: int, month: int) -> DataFrame:
    return (month_failures(auth, year, month)
            .groupBy(utc_date(F.col("event_timestamp")).alias("date"))
            .agg(F.count(F.lit(1)).alias("failures")))


def top_failure_days(auth: DataFrame, year: int = 2025, month: int = 11, n: int = 10) -> DataFrame:
    """The n dates with most failed sign-ins, ties to the earlier date."""
    ranked = top_n(failures_per_day(auth, year, month), [F.desc("failures"), F.asc("date")], n)
    return ranked.select("rank", "date", "failures")


def peak_failure_day_hours(auth: DataFrame, year: int = 2025, month: int = 11) -> DataFrame:
    """Failures per UTC hour on the month's worst day (most failures, ties to the earlier date).

    The month's failures are counted once per (date, hour), at most 31 x 24
    rows written once; the worst day and its hours both come from them.
    """
    ts = F.col("event_timestamp")
    hourly = materialize(month_failures(auth, year, month)
                         .groupBy(utc_date(ts).alias("date"), utc_hour(ts).alias("hour"))
                         .agg(F.count(F.lit(1)).alias("failures")))
    per_day = hourly.groupBy("date").agg(F.sum("failures").alias("failures"))
    worst = top_n(per_day, [F.desc("failures"), F.asc("date")], 1).select("date")
    return hourly.join(F.broadcast(worst), "date", "left_semi").select("date", "hour", "failures")


def top_failure_users(auth: DataFrame, year: int = 2025, month: int = 11, n: int = 20) -> DataFrame:
    """The n users with most failed sign-ins in the month, ties by user id."""
    per_user = (month_failures(auth, year, month).filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("failures")))
    return top_n(per_user, [F.desc("failures"), F.asc("user_id")], n).select("rank", "user_id", "failures")


def recovery_trend(auth: DataFrame, year: int = 2025, month: int = 11, n: int = 20) -> DataFrame:
    """For the month's n latest active dates: failed sign-ins, forgotten and reset passwords."""
    et = F.col("event_type")
    per_day = (auth.filter(in_month(F.col("event_timestamp"), year, month))
               .groupBy(utc_date(F.col("event_timestamp")).alias("date"))
               .agg(F.count_if(et == FAILED).alias("signin_failed"),
                    F.count_if(et == FORGOT).alias("forgot_password"),
                    F.count_if(et == RESET).alias("reset_password")))
    return per_day.orderBy(F.desc("date")).limit(n).orderBy("date")


def user_lifecycle(auth: DataFrame) -> DataFrame:
    """First and last event, typed-event count and whole 24-hour days between, per user."""
    agg = (auth.filter(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.min("event_timestamp").alias("first_event"),
                F.max("event_timestamp").alias("last_event"),
                F.count("event_type").alias("n_events")))
    return agg.withColumn("active_days", whole_days(F.col("first_event"), F.col("last_event")))


def ip_format_coverage(auth: DataFrame) -> DataFrame:
    """Share of rows whose address carries an internal part."""
    agg = auth.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(has_internal(F.col("ip_address"))).alias("with_internal"))
    return agg.select("rows", "with_internal",
                      (F.col("with_internal") == F.col("rows")).alias("all_have_internal"),
                      F.try_divide(F.col("with_internal").cast("double"),
                                   F.col("rows").cast("double")).alias("share_with_internal"))


def ip_ratios(auth: DataFrame) -> DataFrame:
    """Per user, over rows with both address parts: diversity of public and internal parts."""
    paired = auth.filter(F.col("user_id").isNotNull() & has_internal(F.col("ip_address")))
    agg = (paired.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("n_events"),
                F.count_distinct(public_part(F.col("ip_address"))).alias("n_public_ips"),
                F.count_distinct(internal_part(F.col("ip_address"))).alias("n_internal_ips")))
    return agg.select(
        "user_id", "n_events", "n_public_ips", "n_internal_ips",
        F.try_divide(F.col("n_public_ips").cast("double"), F.col("n_events").cast("double")).alias("ip_per_event"),
        F.try_divide(F.col("n_internal_ips").cast("double"),
                     F.col("n_public_ips").cast("double")).alias("internal_to_public_ratio"))


RATIO_MEASURES = ["n_public_ips", "n_internal_ips", "ip_per_event", "internal_to_public_ratio"]


def describe_ip_ratios(ratios: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each ratio measure."""
    return describe(ratios, RATIO_MEASURES)


def rank_ip_users(ratios: DataFrame) -> DataFrame:
    """Four ranked lists: most public addresses, most addresses per event, highest and lowest ratio."""
    lists = [
        ("most_public_ips", "n_public_ips", False, 20),
        ("most_ips_per_event", "ip_per_event", False, 20),
        ("highest_internal_ratio", "internal_to_public_ratio", False, 10),
        ("lowest_internal_ratio", "internal_to_public_ratio", True, 10),
    ]
    # Four rankings read the per-user ratios: written once, so the log is scanned once.
    ratios = materialize(ratios)
    out = None
    for name, measure, ascending, n in lists:
        v = F.col(measure).cast("double")
        base = ratios.filter(F.col(measure).isNotNull()).select("user_id", v.alias("value"))
        order = [F.asc("value") if ascending else F.desc("value"), F.asc("user_id")]
        ranked = top_n(base, order, n).select(F.lit(name).alias("list"), "rank", "user_id", "value")
        out = ranked if out is None else out.unionByName(ranked)
    return out
