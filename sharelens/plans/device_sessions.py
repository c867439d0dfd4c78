"""How many devices study on one account at the same time?

A device session is a run of events with short pauses.  Only its two ends matter: the
sessions open at any moment are those begun so far without those ended before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.keys import agent_fingerprint
from sharelens.functions.time import MICROS_PER_MINUTE, elapsed_micros
from sharelens.operators.intervals import bucket_of
from sharelens.operators.sequence import with_earlier, with_previous
from sharelens.session import stored


def session_ends(activity: DataFrame, pause_minutes: float = 30.0) -> DataFrame:
    """``user_id, ts, begun, ended``: device sessions that begin and end at each moment."""
    # Repeated events stay in: they follow each other without a pause.
    events = (activity.filter(F.col("user_id").isNotNull() & F.col("activity_timestamp").isNotNull()
                              & (F.col("user_agent") != ""))
              .select(F.struct("user_id", F.unhex(agent_fingerprint(F.col("user_agent"))).alias("agent")).alias("device"),
                      F.col("activity_timestamp").alias("ts")))
    pause = elapsed_micros(F.col("prev_ts"), F.col("ts"))
    # One row per session: its begin, and the end of the device's session before it.
    begins = (with_previous(events, "device", ["ts"], ["ts"], bucket_of(F.col("ts")))
              .filter(F.col("prev_ts").isNull() | (pause > pause_minutes * MICROS_PER_MINUTE)))
    # A device's last session ends with its last event.
    last = events.groupBy("device").agg(F.max("ts").alias("ts"))
    moments = (begins.select("device.user_id", F.explode(F.array(
                   F.struct(F.col("ts"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
                   F.struct(F.col("prev_ts").alias("ts"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))).alias("m"))
               .select("user_id", "m.*").filter(F.col("ts").isNotNull())
               .unionByName(last.select("device.user_id", "ts", F.lit(0).alias("begun"), F.lit(1).alias("ended"))))
    return moments.groupBy("user_id", "ts").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))


def peak_device_concurrency(activity: DataFrame, pause_minutes: float = 30.0) -> DataFrame:
    """Per user: device sessions, the most at one moment, when that was first, and minutes with several."""
    moments = stored(session_ends(activity, pause_minutes), "session-ends")
    open_ = with_earlier(moments, "user_id", ["ts"],
                         {"still_open": ("sum", F.col("begun") - F.col("ended")), "since": ("max", F.col("ts"))},
                         bucket_of(F.col("ts")))
    at_once = F.col("still_open") + F.col("begun")
    shared = F.when(F.col("still_open") > 1, elapsed_micros(F.col("since"), F.col("ts"))).otherwise(0)
    return open_.groupBy("user_id").agg(
        F.sum("begun").alias("device_sessions"),
        F.max(at_once).alias("peak_devices"),
        F.min_by("ts", F.struct(-at_once, F.col("ts"))).alias("first_peak_at"),
        (F.sum(shared) / MICROS_PER_MINUTE).alias("shared_minutes"))
