"""Readers for the stored Parquet tables.

Each table lives at ``<base>/<name>.parquet``.  Readers return the stored
columns; callers select what they need so Parquet prunes the rest, and
filters written as plain comparisons are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = [
    "auth_events",
    "content_activity",
    "exam_sessions",
    "study_plans",
    "user_metadata",
    "ip_geo_cache",
    "geo_blocks",
    "geo_responses",
    "export_lines",
]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table by name."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
