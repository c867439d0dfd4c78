"""Address sharing: how many other accounts use the same public address on the same day?

Accounts handed around a household or a class show up on one public address
together.  Rows are reduced to distinct ``(address, day, user)`` first (map
side), the accounts per address-day are counted, and each user's address-days
are matched back with an equi-join; no group of users is ever listed, so a
busy shared address (a campus gateway) costs one count, not all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.ip import public_address
from sharelens.functions.time import utc_date


def user_address_days(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Distinct ``(user_id, public_ip, day)`` of both logs, public IPv4 and IPv6 addresses only."""
    rows = (auth.select("user_id", F.col("event_timestamp").alias("ts"), "ip_address")
            .unionByName(content.select("user_id", F.col("activity_timestamp").alias("ts"), "ip_address")))
    days = (rows.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("user_id", "ip_address", utc_date(F.col("ts")).alias("day"))
            .distinct())
    return (days.select("user_id", public_address(F.col("ip_address")).alias("public_ip"), "day")
            .filter(F.col("public_ip").isNotNull())
            .distinct())


def address_sharing_users(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Per user: active address-days, those shared with another account, and the most co-users on one."""
    days = user_address_days(auth, content)
    per_address_day = days.groupBy("public_ip", "day").agg(F.count(F.lit(1)).alias("_users"))
    joined = days.join(per_address_day, ["public_ip", "day"])
    return (joined.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("address_days"),
                 F.count_if(F.col("_users") > 1).alias("shared_address_days"),
                 (F.max("_users") - 1).alias("max_co_users")))
