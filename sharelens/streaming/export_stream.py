"""Continuous ingest of export lines into typed auth and content tables.

Lines are read as a Structured Streaming source.  Each micro-batch is handled
by ``foreachBatch`` with the same column logic as the batch ingest
(:mod:`sharelens.sources.exports`), and every write goes to a folder named
by the batch id, replaced on a retry.  Together with the checkpoint this
makes a restart neither lose nor repeat rows.

Headers may arrive after their file's data lines, so lines of files whose
header is still unknown are carried forward as a *pending* set (one folder per
batch) and judged as soon as the header lands.  Only headers (one row per
file) and pending lines are kept between batches; nothing is held in Python.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.sources.exports import (KINDS, decode_lines, expected_header, lines_of_files,
                                       qualified_path, split_fields)
from sharelens.functions.time import parse_iso_timestamp
from sharelens.session import path_exists

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

# Columns of Spark's binaryFile source: one row per whole file.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

UNIFIED_COLUMNS = ["source", "file_name", "line_number", "user_id", "event_type", "ts",
                   "ip_address", "user_agent"]

LINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("line", T.StringType()),
])
HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


def unified_data_lines(decoded: DataFrame) -> DataFrame:
    """Non-empty data lines of both kinds in one schema (``event_type`` NULL for content)."""
    out = None
    for kind, spec in KINDS.items():
        fields = spec["fields"]
        complete, values = split_fields(F.col("text"), len(fields))
        by_name = dict(zip(fields, values))
        part = (decoded.filter((F.col("kind") == kind) & (F.col("line_number") > 1) & (F.col("text") != ""))
                .select(F.lit(kind).alias("source"), "file_name", "line_number",
                        by_name["user_id"].alias("user_id"),
                        (by_name["event_type"] if "event_type" in by_name
                         else F.lit(None).cast("string")).alias("event_type"),
                        parse_iso_timestamp(by_name[spec["ts"]]).alias("ts"),
                        by_name["ip_address"].alias("ip_address"),
                        by_name["user_agent"].alias("user_agent"),
                        complete.alias("well_formed"),
                        F.col("text").alias("line")))
        out = part if out is None else out.unionByName(part)
    return out


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class ExportIngest:
    """``foreachBatch`` handler writing typed rows, quarantine and rejected files below ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.out_dir, table)
        return base if batch_id is None else os.path.join(base, f"batch={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_lines(batch)
        headers = (decoded.filter(F.col("line_number") == 1)
                   .select("file_name", "kind", F.col("text").alias("header"),
                           F.coalesce(F.col("text") == expected_header(F.col("kind")), F.lit(False)).alias("ok")))
        headers.write.mode("overwrite").parquet(self.path("headers", batch_id))

        pending_before = _read(spark, self.path("pending", batch_id - 1), LINE_SCHEMA) if batch_id > 0 \
            else spark.createDataFrame([], LINE_SCHEMA)
        candidates = unified_data_lines(decoded).unionByName(pending_before)
        known = _read(spark, self.path("headers"), HEADER_SCHEMA).select("file_name", "ok")
        judged = candidates.join(known, "file_name", "left")

        accepted = judged.filter(F.col("ok"))
        accepted.filter(F.col("well_formed")).select(*UNIFIED_COLUMNS) \
            .write.mode("overwrite").parquet(self.path("events", batch_id))
        accepted.filter(~F.col("well_formed")).select("source", "file_name", "line_number", "line") \
            .write.mode("overwrite").parquet(self.path("quarantine", batch_id))
        headers.filter(~F.col("ok")).select("file_name", "kind", "header") \
            .write.mode("overwrite").parquet(self.path("rejected", batch_id))
        judged.filter(F.col("ok").isNull()).select(*LINE_SCHEMA.fieldNames()) \
            .write.mode("overwrite").parquet(self.path("pending", batch_id))


def start_export_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, path_glob: str | None = None,
                        max_files_per_trigger: int | None = None):
    """Start the ingest stream over the Parquet files of ``source_dir``; returns the query."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    writer = (lines.writeStream.foreachBatch(ExportIngest(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_export_file_stream(spark: SparkSession, files_dir: str, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True, pattern: str = "*.csv",
                             max_files_per_trigger: int | None = None):
    """Start the ingest stream over raw export CSV files landing below ``files_dir``.

    Each new file is read whole and split into numbered lines (file names
    relative to ``files_dir``), then handled exactly like stored lines.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(files_dir).select("path", "content")
    lines = lines_of_files(files, qualified_path(spark, files_dir) + "/")
    writer = (lines.writeStream.foreachBatch(ExportIngest(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All typed rows written so far by the stream."""
    schema = T.StructType([f for f in LINE_SCHEMA.fields if f.name in UNIFIED_COLUMNS])
    return _read(spark, os.path.join(out_dir, "events"), schema).select(*UNIFIED_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([f for f in LINE_SCHEMA.fields if f.name in ("source", "file_name", "line_number", "line")])
    return _read(spark, os.path.join(out_dir, "quarantine"), schema)


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([f for f in HEADER_SCHEMA.fields if f.name != "ok"])
    return _read(spark, os.path.join(out_dir, "rejected"), schema).distinct()
