"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for calendar logic, adaptive execution
# for runtime re-planning of joins (skew splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sharelens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Calendar columns are UTC; make the session agree for parsing and display."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting must name shared storage.  Only a local-mode
    session without it gets a fresh private folder, so a laptop run works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    # The context's checkpoint folder is set (the core setting cannot change
    # at run time); later calls find it through getCheckpointDir().
    local = tempfile.mkdtemp(prefix="sharelens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder below the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "sharelens", purpose, uuid.uuid4().hex)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a job reads one intermediate result several times: the raw
    logs are scanned once, and a lost executor costs a re-read of the
    checkpoint instead of a recomputation from the raw logs.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


#: So many short rows are handled sooner by one task than dealt out to many.
FEW_ROWS = 100_000


def gathered(df, rows: int):
    """``df``, which has ``rows`` rows, in one partition if they are few.

    Spark then groups and joins them without a shuffle, so a loop over small results does
    not start a task for every shuffle partition in each step.
    """
    return df.coalesce(1) if rows <= FEW_ROWS else df


def stored(df, purpose: str):
    """Write ``df`` once as Parquet below the cluster's shared folder and go on from there.

    Later reads take only the columns they need, and survive lost executors; repeated
    texts take little room.  The folder is removed when the application ends.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, purpose)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    df.write.parquet(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths directly below a folder on its file system; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath()) for status in fs.listStatus(hpath)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
