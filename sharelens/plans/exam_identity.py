"""Did the account's owner sit the exam?  Devices and countries first met in it, beside earlier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.time import MICROS_PER_DAY
from sharelens.operators.intervals import bucket_of, points_in_intervals
from sharelens.operators.sequence import with_earlier
from sharelens.plans.events import with_country
from sharelens.plans.handoff import clean_exam_sessions
from sharelens.session import materialize


def earlier_scores(exams: DataFrame) -> DataFrame:
    """``user_id, started_at, earlier_score``: mean score of the exams a user started before each moment."""
    moments = materialize(exams.filter(F.col("started_at").isNotNull()).groupBy("user_id", "started_at")
                          .agg(F.sum("score").alias("total"), F.count("score").alias("n")))
    summed = with_earlier(moments, "user_id", ["started_at"],
                          {"total_before": ("sum", F.col("total")), "n_before": ("sum", F.col("n"))},
                          bucket_of(F.col("started_at"), MICROS_PER_DAY))
    return summed.select("user_id", "started_at", F.try_divide("total_before", "n_before").alias("earlier_score"))


def exam_identity_review(exams: DataFrame, activity: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per finished exam: events, devices and countries during it, those new to the account, and scores.

    New ones are not counted (NULL) for an account that had none before the exam: there is
    nothing to compare with.
    """
    clean = clean_exam_sessions(exams)
    sat = clean.filter((F.col("status") == "finished") & F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())
    events = with_country(
        activity.filter(F.col("user_id").isNotNull() & F.col("activity_timestamp").isNotNull())
        .select("user_id", F.col("activity_timestamp").alias("ts"), "ip_address", F.nullif("user_agent", F.lit("")).alias("device")), blocks)
    events = materialize(events)

    # First use of every device and country, as one table.
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("device", "country")]))
    since = materialize(events.groupBy("user_id", "device", "country").agg(F.min("ts").alias("ts"))
                        .select("user_id", "ts", kinds.alias("v")).select("user_id", "ts", "v.*").filter(F.col("value").isNotNull())
                        .groupBy("user_id", "kind", "value").agg(F.min("ts").alias("since")))
    known = since.groupBy("user_id").agg(*[F.min(F.when(F.col("kind") == c, F.col("since"))).alias(f"{c}_since") for c in ("device", "country")])

    inside = materialize(points_in_intervals(events, sat.select("exam_session_id", "user_id", "started_at", "finished_at"),
                                             "user_id", "ts", "started_at", "finished_at")
                         .groupBy("exam_session_id", "user_id", "started_at", "device", "country").agg(F.count(F.lit(1)).alias("n")))
    seen = (inside.select("exam_session_id", "user_id", "started_at", kinds.alias("v")).select("exam_session_id", "user_id", "started_at", "v.*").distinct()
            .join(since, ["user_id", "kind", "value"]))
    new = F.col("since") >= F.col("started_at")
    counts = seen.groupBy("exam_session_id").agg(*[
        F.count_if(test & (F.col("kind") == kind)).alias(name) for name, kind, test in
        (("devices", "device", F.lit(True)), ("new_devices", "device", new),
         ("countries", "country", F.lit(True)), ("new_countries", "country", new))])
    counts = inside.groupBy("exam_session_id").agg(F.sum("n").alias("events")).join(counts, "exam_session_id", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long")

    return (sat.join(counts, "exam_session_id", "left").join(known, "user_id", "left")
            .join(earlier_scores(clean), ["user_id", "started_at"], "left")
            .select("exam_session_id", "user_id", "started_at", count("events").alias("events"),
                    count("devices").alias("devices"), F.when(F.col("device_since") < F.col("started_at"), count("new_devices")).alias("new_devices"),
                    count("countries").alias("countries"), F.when(F.col("country_since") < F.col("started_at"), count("new_countries")).alias("new_countries"),
                    "score", "earlier_score"))
