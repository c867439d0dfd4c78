"""Watch both logs as they arrive for accounts in use from several countries within an hour.

Each micro-batch is reduced to located events per account, half hour and country, and written
to a folder named by its id, replaced on a retry.  With the checkpoint, a restart neither loses
nor repeats rows.  Counts simply add up, so events may come in any order and however late, and
nothing is held in memory between batches.  Hours start at every half hour, so each half hour
counts towards two of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions.time import MICROS_PER_MINUTE
from sharelens.operators.intervals import bucket_of
from sharelens.plans.events import both_logs, with_country
from sharelens.session import is_file, materialize, path_exists
from sharelens.sources.tables import read_table, table_path

SLOT = 30 * MICROS_PER_MINUTE
COUNTS = "user_id string, slot bigint, country string, events bigint"


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table as a stream of its files: a folder that files land in, or one file."""
    path = table_path(base, name)
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def half_hour_counts(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Located events (of ``both_logs``) per account, half hour and country."""
    slots = materialize(events.groupBy("user_id", bucket_of(F.col("ts"), SLOT).alias("slot"), "ip_address")
                        .agg(F.count(F.lit(1)).alias("events")))
    return (with_country(slots, blocks).filter(F.col("country").isNotNull())
            .groupBy("user_id", "slot", "country").agg(F.sum("events").alias("events")))


def start_clash_stream(spark: SparkSession, base: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int | None = None):
    """Start counting over both logs below ``base``; returns the query."""
    events = both_logs(*(stream_table(spark, base, name, files_per_batch) for name in ("auth_events", "content_activity")))

    def count(batch: DataFrame, batch_id: int) -> None:
        blocks = read_table(batch.sparkSession, base, "geo_blocks")
        half_hour_counts(batch, blocks).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = events.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def country_clashes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accounts and hours with located events from at least two countries, over all batches so far."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], "user_id string, window_start timestamp, countries array<string>, events bigint")
    counts = spark.read.schema(COUNTS).parquet(out_dir)
    hours = counts.withColumn("slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"))))
    return (hours.groupBy("user_id", "slot")
            .agg(F.array_sort(F.collect_set("country")).alias("countries"), F.sum("events").alias("events"))
            .filter(F.size("countries") > 1)
            .select("user_id", F.timestamp_micros(F.col("slot") * SLOT).alias("window_start"), "countries", "events"))
