"""Raw CSV export lines to typed events.

Exports are unquoted CSV whose last field (the user agent) may itself hold
commas, so a line is split only at its first k commas.  Lines arrive as rows
``(file_name, line_number, raw bytes)``; line 1 of every file is its header,
and a file is accepted only when that header is exactly the expected one.
Everything here is a column expression or a join on ``file_name``, so files
and lines are processed in parallel and a very large file is split by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions.time import parse_iso_timestamp

# Expected header line of each export kind, and the folder marker in file names.
AUTH_HEADER = "user_id,event_type,event_timestamp,ip_address,user_agent"
CONTENT_HEADER = "user_id,activity_timestamp,ip_address,user_agent"
AUTH_MARKER = "/auth_events/"
CONTENT_MARKER = "/content_activity/"

KINDS = {
    "auth": {"marker": AUTH_MARKER, "header": AUTH_HEADER,
             "fields": ["user_id", "event_type", "event_timestamp", "ip_address", "user_agent"],
             "ts": "event_timestamp"},
    "content": {"marker": CONTENT_MARKER, "header": CONTENT_HEADER,
                "fields": ["user_id", "activity_timestamp", "ip_address", "user_agent"],
                "ts": "activity_timestamp"},
}


# One line of a hex-encoded file: whole bytes (two hex digits each) up to a
# newline byte (0A).  \G anchors every match at the end of the previous one,
# so a match never starts between the two digits of a byte.
HEX_LINE = r"\G((?:[0-9A-F]{2})*?)0A"


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as its file system writes it in file listings (scheme included, no trailing slash)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def lines_of_files(files: DataFrame, prefix: str) -> DataFrame:
    """Rows ``(file_name, line_number, raw)`` from ``(path, content)`` rows of whole files.

    ``file_name`` is ``path`` without ``prefix``; lines are split at each
    newline byte and keep every other byte as stored (carriage returns and
    invalid UTF-8 included), numbered from 1; a final newline ends the last
    line rather than starting an empty one.  Works on batch and streaming
    frames alike, as it is a projection of each file row.
    """
    newline = F.unhex(F.lit("0A"))
    content = F.col("content")
    terminated = (F.when((F.length(content) == 0) | (F.substring(content, -1, 1) == newline), content)
                  .otherwise(F.concat(content, newline)))
    lines = F.regexp_extract_all(F.hex(terminated), F.lit(HEX_LINE), 1)
    name = F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")) \
        .otherwise(F.col("path"))
    return (files.select(name.alias("file_name"), F.posexplode(lines).alias("_pos", "_hex"))
            .select("file_name", (F.col("_pos") + 1).cast("long").alias("line_number"),
                    F.unhex(F.col("_hex")).alias("raw")))


def read_export_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Export files below ``root`` as rows ``(file_name, line_number, raw)``; see :func:`lines_of_files`.

    ``file_name`` is the path relative to ``root``.  Each file is read whole
    by one task, as export shards are; the lines then feed :func:`ingest_export`.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root).select("path", "content"))
    return lines_of_files(files, qualified_path(spark, root) + "/")


def decoded_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD, one trailing CR dropped."""
    text = F.make_valid_utf8(raw.cast("string"))
    return F.regexp_replace(text, r"\r\z", "")


def file_kind(file_name: Column) -> Column:
    """'auth', 'content' or NULL from the export folder in the file name."""
    return (F.when(file_name.contains(AUTH_MARKER), F.lit("auth"))
            .when(file_name.contains(CONTENT_MARKER), F.lit("content")))


def expected_header(kind: Column) -> Column:
    return F.when(kind == "auth", F.lit(AUTH_HEADER)).when(kind == "content", F.lit(CONTENT_HEADER))


def decode_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_number, kind, text`` for every stored line."""
    return lines.select("file_name", "line_number", file_kind(F.col("file_name")).alias("kind"),
                        decoded_text(F.col("raw")).alias("text"))


def export_header_check(lines: DataFrame) -> DataFrame:
    """Per file: kind, header text, whether it is exactly the expected one, and data line count."""
    decoded = decode_lines(lines)
    per_file = decoded.groupBy("file_name").agg(
        F.first(F.when(F.col("line_number") == 1, F.col("text")), ignorenulls=True).alias("header"),
        F.count_if(F.col("line_number") > 1).alias("data_lines"))
    kind = file_kind(F.col("file_name"))
    ok = F.coalesce(F.col("header") == expected_header(kind), F.lit(False))
    return per_file.select("file_name", kind.alias("kind"), "header", ok.alias("ok"), "data_lines")


def split_fields(text: Column, n_fields: int) -> tuple[Column, list[Column]]:
    """Split at the first ``n_fields - 1`` commas; the last field keeps later commas."""
    parts = F.split(text, ",", n_fields)
    return F.size(parts) >= n_fields, [F.get(parts, i) for i in range(n_fields)]


def parse_data_lines(decoded: DataFrame, kind: str) -> DataFrame:
    """Non-empty data lines of one kind with their fields and a ``well_formed`` flag."""
    spec = KINDS[kind]
    fields = spec["fields"]
    complete, values = split_fields(F.col("text"), len(fields))
    cols = []
    for name, value in zip(fields, values):
        if name == spec["ts"]:
            value = parse_iso_timestamp(value)
        cols.append(value.alias(name))
    return (decoded.filter((F.col("kind") == kind) & (F.col("line_number") > 1) & (F.col("text") != ""))
            .select("file_name", "line_number", complete.alias("well_formed"), *cols, "text"))


def accepted_files(decoded: DataFrame, kind: str) -> DataFrame:
    """Files of one kind whose line 1 is exactly the expected header."""
    return (decoded.filter((F.col("line_number") == 1) & (F.col("kind") == kind)
                           & (F.col("text") == KINDS[kind]["header"]))
            .select("file_name").distinct())


def ingest_export(lines: DataFrame, kind: str) -> dict[str, DataFrame]:
    """Typed rows, quarantined short lines and rejected files of one export kind.

    Returns ``{"events", "quarantine", "rejected"}``.  Events keep repeated
    lines; quarantine rows carry file, line number and the text.
    """
    decoded = decode_lines(lines)
    accepted = accepted_files(decoded, kind)
    data = parse_data_lines(decoded, kind).join(accepted, "file_name", "left_semi")
    fields = KINDS[kind]["fields"]
    events = data.filter(F.col("well_formed")).select("file_name", "line_number", *fields)
    quarantine = (data.filter(~F.col("well_formed"))
                  .select("file_name", "line_number", F.col("text").alias("line")))
    checks = export_header_check(lines).filter(F.col("kind") == kind)
    rejected = checks.filter(~F.col("ok")).select("file_name", "header")
    return {"events": events, "quarantine": quarantine, "rejected": rejected}


def ingest_auth_export(lines: DataFrame) -> DataFrame:
    """Typed sign-in events from accepted auth export files."""
    return ingest_export(lines, "auth")["events"]


def ingest_content_export(lines: DataFrame) -> DataFrame:
    """Typed activity events from accepted content export files."""
    return ingest_export(lines, "content")["events"]


def write_ingest(lines: DataFrame, kind: str, out_dir: str) -> None:
    """Write events, quarantine and rejected-file lists of one kind below ``out_dir``."""
    for name, df in ingest_export(lines, kind).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{kind}_{name}")
