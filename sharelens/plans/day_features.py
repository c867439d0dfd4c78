"""One table of daily features per user over both logs, written by day.

Late events only touch the days they belong to: :func:`write_day_features` replaces chosen
days and leaves the others as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharelens.functions.ip import address_key
from sharelens.functions.time import MICROS_PER_DAY, utc_date
from sharelens.plans.events import both_logs, with_country
from sharelens.session import stored


COLUMNS = "user_id string, signins bigint, failed_signins bigint, content_events bigint, public_ips bigint, devices bigint, countries bigint, day date"


def events_of_days(log: DataFrame, ts: str, days: list[dt.date] | None) -> DataFrame:
    """Rows of the given UTC dates; the outer bounds are plain comparisons that reach the scan."""
    if days is None:
        return log
    epoch = dt.date(1970, 1, 1)
    first, last = (F.timestamp_micros(F.lit(((d - epoch).days + more) * MICROS_PER_DAY)) for d, more in ((min(days), 0), (max(days), 1)))
    return log.filter((F.col(ts) >= first) & (F.col(ts) < last) & utc_date(F.col(ts)).isin(days))


def user_day_features(auth: DataFrame, content: DataFrame, blocks: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Per user and UTC date with events: sign-ins, study events, addresses, devices and countries.

    ``days`` limits the result to some dates, whose rows are the same as in the whole table.
    """
    if days is not None and not days:
        raise ValueError("days must name at least one date")
    events = both_logs(events_of_days(auth, "event_timestamp", days).withColumn("event_type", F.coalesce("event_type", F.lit(""))),
                       events_of_days(content, "activity_timestamp", days))
    addresses = stored(events.select("ip_address").filter(F.col("ip_address").isNotNull()).distinct(), "addresses")
    key = address_key(F.col("address"))
    # Dotted quads only: IPv6 addresses are not counted.
    places = with_country(addresses.withColumn("address", F.col("ip_address")), blocks).select(
        F.col("address").alias("ip_address"), "country", F.when(key.contains("."), key).alias("public_ip"))
    # Within one user's day, a 64-bit hash tells devices apart.
    device = F.when(F.col("user_agent").isNotNull(), F.xxhash64("user_agent"))
    rows = (events.select("user_id", utc_date(F.col("ts")).alias("day"), "event_type", "ip_address", device.alias("device"))
            .join(places, "ip_address", "left").drop("ip_address").repartition("user_id", "day"))
    # Counting first appearances needs no further shuffle, unlike several distinct counts.
    counted = {"public_ips": "public_ip", "devices": "device", "countries": "country"}
    for name, column in counted.items():
        same = Window.partitionBy("user_id", "day", column).orderBy(column)
        rows = rows.withColumn(name, F.col(column).isNotNull() & (F.row_number().over(same) == 1))
    kind = F.col("event_type")
    return rows.groupBy("user_id", "day").agg(
        F.count_if(kind == "signIn").alias("signins"), F.count_if(kind == "signInFailed").alias("failed_signins"),
        F.count_if(kind.isNull()).alias("content_events"), *[F.count_if(name).alias(name) for name in counted])


def write_day_features(features: DataFrame, path: str) -> None:
    """Write features in a folder per day; days that ``features`` holds are replaced, others stay."""
    (features.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_day_features(spark: SparkSession, path: str) -> DataFrame:
    """The written table; a filter on ``day`` reads the folders of those days only."""
    rows = spark.read.schema(COLUMNS).parquet(path)
    return rows.select("user_id", "day", *[c for c in rows.columns if c not in ("user_id", "day")])
