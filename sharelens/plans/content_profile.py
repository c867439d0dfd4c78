"""Study-activity profiling: time of day, weekday, volume and address spread per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions.ip import public_part
from sharelens.functions.time import utc_day_index, utc_hour, weekday_name
from sharelens.operators.stats import box_stats, histogram


def activity_by_hour(activity: DataFrame) -> DataFrame:
    """Events per UTC hour of day (hours without events are absent)."""
    ts = F.col("activity_timestamp")
    return (activity.filter(ts.isNotNull())
            .groupBy(utc_hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("events")))


def activity_by_weekday(spark: SparkSession, activity: DataFrame) -> DataFrame:
    """Events per UTC weekday, all seven days, Monday = 1."""
    ts = F.col("activity_timestamp")
    counts = (activity.filter(ts.isNotNull())
              .groupBy(utc_day_index(ts).alias("day_index")).agg(F.count(F.lit(1)).alias("events")))
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("day_index"))
    return (days.join(counts, "day_index", "left")
            .select("day_index", weekday_name(F.col("day_index")).alias("weekday"),
                    F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")))


def ips_per_user(activity: DataFrame) -> DataFrame:
    """Distinct public address texts per user (untrimmed; empty text counts; 0 when none)."""
    return (activity.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct(public_part(F.col("ip_address"))).alias("n_ips")))


def ips_per_user_summary(per_user: DataFrame) -> DataFrame:
    """Users, mean and maximum of distinct addresses per user."""
    return per_user.agg(F.count(F.lit(1)).alias("users"),
                        F.avg(F.col("n_ips").cast("double")).alias("mean_ips"),
                        F.max("n_ips").alias("max_ips"))


def addresses_per_user_histogram(spark: SparkSession, per_user: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of distinct addresses per user."""
    return histogram(spark, per_user, "n_ips", bins, count_name="users")


def events_per_user(activity: DataFrame) -> DataFrame:
    return (activity.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count")))


def events_per_user_box_stats(activity: DataFrame) -> DataFrame:
    """Box-plot numbers of content events per user."""
    return box_stats(events_per_user(activity), "event_count")


def devices_per_user_distribution(activity: DataFrame) -> DataFrame:
    """Users per number of distinct whole-agent devices (NULL agents are no device)."""
    per_user = (activity.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count_distinct("user_agent").alias("n_devices")))
    return per_user.groupBy("n_devices").agg(F.count(F.lit(1)).alias("users"))


def approx_ips_per_user(auth: DataFrame, content: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct public addresses per user over both logs.

    ``approx_count_distinct`` keeps a fixed-size sketch per user instead of
    shuffling every (user, address) pair, so heavy users cost no more memory.
    """
    a = auth.select("user_id", public_part(F.col("ip_address")).alias("public_ip"))
    c = content.select("user_id", public_part(F.col("ip_address")).alias("public_ip"))
    return (a.unionByName(c).filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.approx_count_distinct("public_ip", rsd).alias("approx_ips")))


def approx_event_quantiles(auth: DataFrame, content: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of events per user in each log (rank error under 1 / accuracy)."""
    pct = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    out = None
    for name, df in (("auth", auth), ("content", content)):
        per_user = (df.filter(F.col("user_id").isNotNull())
                    .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
        q = per_user.agg(F.count(F.lit(1)).alias("users"),
                         F.percentile_approx("n", pct, accuracy).alias("_q"))
        q = q.select(F.lit(name).alias("source"), "users",
                     F.col("_q")[0].cast("long").alias("p50"),
                     F.col("_q")[1].cast("long").alias("p90"),
                     F.col("_q")[2].cast("long").alias("p99"))
        out = q if out is None else out.unionByName(q)
    return out
