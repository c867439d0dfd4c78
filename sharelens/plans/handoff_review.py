"""A closer look at activity after the exam: is it explained by a later plan, and have habits changed?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions.time import utc_date, utc_hour
from sharelens.plans.events import with_country
from sharelens.plans.handoff import active_dates, clean_study_plans, earliest_targets
from sharelens.session import materialize


def planned_periods(plans: DataFrame, changes: DataFrame) -> DataFrame:
    """``user_id, from_date, to_date``: dates on which some plan of the user has an exam still ahead.

    Every reschedule or cancellation opens a new version of its plan, which holds from the
    end of that day until the end of the day before the next one.
    """
    plans = clean_study_plans(plans)
    first = plans.select("plan_id", "user_id", F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"),
                         F.col("target_exam_date").alias("exam_date"), F.col("created_at").alias("holds_at"), "created_at")
    later = (changes.filter(F.col("change").isin("rescheduled", "cancelled")).join(plans.select("plan_id", "user_id", "created_at"), "plan_id")
             .select("plan_id", "user_id", "changed_at", "change_id", F.when(F.col("change") == "rescheduled", F.col("new_exam_date")).alias("exam_date"),
                     F.greatest("changed_at", "created_at").alias("holds_at"), "created_at"))
    in_order = Window.partitionBy("plan_id").orderBy(F.col("changed_at").asc_nulls_first(), "change_id")
    until = F.date_sub(utc_date(F.lead("holds_at").over(in_order)), 1)
    return (first.unionByName(later).withColumn("until", until)
            .select("user_id", utc_date(F.col("holds_at")).alias("from_date"), "exam_date", F.least("exam_date", "until").alias("to_date"))
            .filter(F.col("exam_date").isNotNull() & (F.col("from_date") <= F.col("to_date"))).drop("exam_date"))


def unexplained_post_exam_activity(activity: DataFrame, plans: DataFrame, changes: DataFrame, zombie_days: int = 30) -> DataFrame:
    """Per planned user, dates active after the first exam date, with and without another exam ahead."""
    targets = materialize(earliest_targets(plans))
    dates = materialize(active_dates(activity).join(targets, "user_id").filter(F.col("date") > F.col("target_exam_date")).select("user_id", "date"))
    ahead = planned_periods(plans, changes).alias("p")
    explained = dates.alias("d").join(ahead, (F.col("d.user_id") == F.col("p.user_id")) & F.col("date").between(F.col("from_date"), F.col("to_date")), "left_semi")
    counted = dates.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"))
    counted = counted.join(explained.groupBy("user_id").agg(F.count(F.lit(1)).alias("explained")), "user_id", "left")
    days, with_plan = (F.coalesce(c, F.lit(0)).cast("long") for c in ("days", "explained"))
    return targets.join(counted, "user_id", "left").select(
        "user_id", days.alias("activity_days_after_exam"), with_plan.alias("explained_days"), (days - with_plan).alias("unexplained_days"),
        (days - with_plan > zombie_days).alias("is_zombie"))


def handoff_behaviour_shift(activity: DataFrame, plans: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per user active on both sides of the exam date, how far hours, devices and countries differ.

    A shift is half the sum of the differences in share over all values: 0 for equal habits,
    1 for nothing in common.
    """
    events = (activity.filter(F.col("user_id").isNotNull() & F.col("activity_timestamp").isNotNull())
              .join(earliest_targets(plans), "user_id"))
    after = utc_date(F.col("activity_timestamp")) > F.col("target_exam_date")
    events = materialize(events.groupBy("user_id", "target_exam_date", after.alias("after"), utc_hour(F.col("activity_timestamp")).alias("hour"), "user_agent", "ip_address")
                         .agg(F.count(F.lit(1)).alias("n")))
    sides = [F.sum(F.when(F.col("after") == side, F.col("n")).otherwise(0)).alias(name) for side, name in ((False, "before"), (True, "later"))]

    def shift(values: DataFrame, column: str, name: str) -> DataFrame:
        """Totals travel with each value's counts, so that shares need no second pass over events."""
        per_value = values.groupBy("user_id", column).agg(*sides)
        totals = values.groupBy("user_id").agg(*sides).toDF("user_id", "all_before", "all_later")
        gap = F.abs(F.try_divide("before", "all_before") - F.try_divide("later", "all_later"))
        return per_value.join(totals, "user_id").groupBy("user_id").agg((F.sum(gap) / 2).alias(name))

    located = with_country(events, blocks).filter(F.col("country").isNotNull())
    users = (events.groupBy("user_id", "target_exam_date").agg(*sides).filter("before > 0 and later > 0")
             .withColumnsRenamed({"before": "events_before", "later": "events_after"}))
    return (users.join(shift(events, "hour", "hour_shift"), "user_id").join(shift(events, "user_agent", "device_shift"), "user_id")
            .join(shift(located, "country", "country_shift"), "user_id", "left")
            .select("user_id", "target_exam_date", "events_before", "events_after", "hour_shift", "device_shift", "country_shift"))
