"""Days on which failed sign-ins surge, and what became of the accounts that were hit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.ip import normalize_ip
from sharelens.functions.time import utc_date
from sharelens.session import materialize


def surge_dates(auth: DataFrame, least: int = 10, times: float = 3.0, window: int = 28) -> DataFrame:
    """Dates with at least ``least`` failures and over ``times`` the median of the ``window`` dates before.

    Dates without failures count as 0.  The first ``window`` dates of the log have no baseline.
    """
    day = utc_date(F.col("event_timestamp"))
    daily = materialize(auth.filter(F.col("event_timestamp").isNotNull()).groupBy(day.alias("date"))
                        .agg(F.count_if(F.col("event_type") == "signInFailed").alias("failures")))
    begin = daily.agg(F.min("date")).scalar()
    # Each date hands its count to the dates that look back on it; those without a row are zeros.
    before = (daily.select("failures", F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", window))).alias("date"))
              .groupBy("date").agg(F.array_sort(F.collect_list("failures")).alias("counts")))
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(window) - F.size("counts"))
    counts = F.concat(zeros, F.col("counts"))
    median = (F.get(counts, F.lit((window - 1) // 2)) + F.get(counts, F.lit(window // 2))) / 2
    return (daily.join(before, "date")
            .filter((F.col("failures") >= least) & (F.col("failures") > times * median) & (F.date_sub("date", window) >= begin))
            .select("date"))


def signin_surge_accounts(auth: DataFrame, days_after: int = 7, **rule) -> DataFrame:
    """Per surge date and account with failures on it: failures from new addresses, a later entry from one, and a reset.

    An address is new to an account that never signed in from it before that date.
    """
    surges = F.broadcast(surge_dates(auth, **rule))  # a row per calendar date at most
    events = (auth.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
                          & F.col("event_type").isin("signIn", "signInFailed", "resetPassword"))
              .select("user_id", F.col("event_timestamp").alias("ts"), "event_type", "ip_address"))
    failures = (events.filter(F.col("event_type") == "signInFailed").withColumn("date", utc_date(F.col("ts"))).join(surges, "date")
                .groupBy("date", "user_id", normalize_ip(F.col("ip_address")).alias("address"))
                .agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("failed_at")))
    failures = materialize(failures)
    hit = failures.select("user_id").distinct()
    later = materialize(events.filter(F.col("event_type") != "signInFailed").join(hit, "user_id", "left_semi")
                        .select("user_id", "ts", "event_type", normalize_ip(F.col("ip_address")).alias("address")))
    signins = later.filter((F.col("event_type") == "signIn") & F.col("address").isNotNull()).select("user_id", "address", "ts")
    in_time = (F.col("ts") > F.col("failed_at")) & (utc_date(F.col("ts")) <= F.date_add("date", days_after))

    since = signins.groupBy("user_id", "address").agg(F.min("ts").alias("since"))
    new = F.col("address").isNotNull() & (F.col("since").isNull() | (utc_date(F.col("since")) >= F.col("date")))
    failures = materialize(failures.join(since, ["user_id", "address"], "left").withColumn("new", new).drop("since"))
    entered = (failures.filter("new").join(signins, ["user_id", "address"]).filter(in_time)
               .groupBy("date", "user_id").agg(F.min("ts").alias("entered_at")))
    accounts = failures.groupBy("date", "user_id").agg(
        F.sum("failures").alias("failures"), F.sum(F.when(F.col("new"), F.col("failures")).otherwise(0)).alias("new_address_failures"),
        F.min("failed_at").alias("failed_at"))
    reset = (accounts.join(later.filter(F.col("event_type") == "resetPassword").select("user_id", "ts"), "user_id").filter(in_time)
             .groupBy("date", "user_id").agg(F.min("ts").alias("reset_at")))
    return (accounts.join(entered, ["date", "user_id"], "left").join(reset, ["date", "user_id"], "left")
            .select("date", "user_id", "failures", "new_address_failures", "entered_at", "reset_at"))
