"""What follows a password reset: the owner on a known device, or somebody new?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.operators.intervals import bucket_of
from sharelens.operators.sequence import with_earlier
from sharelens.plans.events import with_country
from sharelens.session import materialize


def reset_moments(events: DataFrame) -> DataFrame:
    """Per user and reset: failed sign-ins since the last successful one, and the next successful one.

    Failures up to a moment only ever grow, so those since the last sign-in are the count
    before the reset without the largest count that any earlier sign-in had seen.
    """
    kind = F.col("event_type")
    moments = materialize(events.filter(kind.isin("signIn", "signInFailed", "resetPassword")).groupBy("user_id", "ts").agg(
        F.count_if(kind == "signInFailed").alias("failures"),
        F.bool_or(kind == "signIn").alias("signed_in"), F.bool_or(kind == "resetPassword").alias("reset")))
    bucket = bucket_of(F.col("ts"))
    counted = materialize(with_earlier(moments, "user_id", ["ts"], {"failed_so_far": ("sum", F.col("failures"))}, bucket))
    seen = F.when(F.col("signed_in"), F.col("failed_so_far") + F.col("failures"))
    counted = materialize(with_earlier(counted, "user_id", ["ts"], {"failed_at_signin": ("max", seen)}, bucket))
    found = with_earlier(counted, "user_id", ["ts"], {"next_signin_at": ("min", F.when(F.col("signed_in"), F.col("ts")))},
                         bucket, later=True)
    return found.filter("reset").select(
        "user_id", F.col("ts").alias("reset_at"),
        (F.col("failed_so_far") - F.coalesce("failed_at_signin", F.lit(0))).alias("failures_before"), "next_signin_at")


def password_reset_review(auth: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per reset: failures before it, the next sign-in, and whether its device or country is new to the account.

    A device or country is new if the account's first event with it is not older than the reset.
    """
    events = auth.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "user_id", F.col("event_timestamp").alias("ts"), "event_type", "ip_address", "user_agent").distinct()
    events = materialize(with_country(materialize(events), blocks))
    resets = materialize(reset_moments(events))

    signins = events.filter(F.col("event_type") == "signIn").select(
        "user_id", F.col("ts").alias("next_signin_at"), "user_agent", "country").distinct()
    signins = resets.select("user_id", "reset_at", "next_signin_at").join(signins, ["user_id", "next_signin_at"])
    devices = events.groupBy("user_id", "user_agent").agg(F.min("ts").alias("device_since")).alias("d")
    countries = (events.filter(F.col("country").isNotNull())
                 .groupBy("user_id", "country").agg(F.min("ts").alias("country_since")))
    judged = (signins.alias("s")
              .join(devices, (F.col("s.user_id") == F.col("d.user_id")) & F.col("s.user_agent").eqNullSafe(F.col("d.user_agent")))
              .select("s.*", "device_since").join(countries, ["user_id", "country"], "left")
              .groupBy("user_id", "reset_at")
              .agg(F.max(F.col("device_since") >= F.col("reset_at")).alias("new_device"),
                   F.max(F.col("country_since") >= F.col("reset_at")).alias("new_country")))
    return resets.join(judged, ["user_id", "reset_at"], "left").select(
        "user_id", "reset_at", "failures_before", "next_signin_at", "new_device", "new_country")
