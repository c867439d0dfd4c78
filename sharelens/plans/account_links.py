"""Accounts passed around among the same people, and people who share one account.

Both follow links through chains of any length: users that meet on an address, and devices
of a user that do.  Everybody on one address is linked to the first of them, so a busy
address costs a row per user, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions.ip import address_key
from sharelens.functions.time import utc_date
from sharelens.operators.components import connected
from sharelens.plans.events import both_logs
from sharelens.session import materialize


def star_links(members: DataFrame, node: str, place: list[str]) -> DataFrame:
    """``a, b``: links between every node and the smallest one met at the same place."""
    hubs = members.groupBy(*place).agg(F.min(node).alias("a"))
    return members.join(hubs, place).filter(F.col(node) != F.col("a")).select("a", F.col(node).alias("b")).distinct()


def linked_account_groups(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Users in groups of two and more that were linked by a public address used on the same day."""
    days = both_logs(auth, content).select("user_id", "ip_address", utc_date(F.col("ts")).alias("day")).distinct()
    places = materialize(days.select("user_id", "day", address_key(F.col("ip_address")).alias("address"))
                         .filter(F.col("address").isNotNull()).distinct())
    groups = materialize(connected(star_links(places, "user_id", ["address", "day"])).toDF("user_id", "group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def people_per_account(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Per user, groups of devices that share public addresses: likely one person or household each."""
    used = (both_logs(auth, content).filter(F.col("user_agent") != "")
            .groupBy("user_id", "user_agent", "ip_address")
            .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    # A short name for each user's device, so that long agent texts are not carried through the links.
    device = F.md5(F.concat_ws("\n", "user_id", "user_agent"))
    used = materialize(used.withColumn("device", device).withColumn("address", address_key(F.col("ip_address"))).drop("ip_address"))
    met = used.filter(F.col("address").isNotNull()).select("user_id", "address", "device").distinct()
    groups = connected(star_links(met, "device", ["user_id", "address"])).toDF("device", "person_key")
    people = (used.join(groups, "device", "left").withColumn("person_key", F.coalesce("person_key", "device"))
              .groupBy("user_id", "person_key")
              .agg(F.count_distinct("device").alias("devices"), F.count_distinct("address").alias("public_addresses"),
                   F.sum("events").alias("events"), F.min("first_seen").alias("first_seen"),
                   F.max("last_seen").alias("last_seen"), F.min("user_agent").alias("agent")))
    order = Window.partitionBy("user_id").orderBy("first_seen", "agent")
    return people.withColumn("person", F.row_number().over(order).cast("int")).select(
        "user_id", "person", "devices", "public_addresses", "events", "first_seen", "last_seen")
