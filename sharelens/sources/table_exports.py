"""Headed CSV exports of exams, plans and registrations, read into typed tables.

The exports arrive as stored lines, ``(file_name, line_number, raw)``.  Columns are
found by the names in each file's first line, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions.time import parse_iso_timestamp
from sharelens.plans.registration import parse_decimal
from sharelens.sources.exports import decoded_text

#: Columns of each kind of export, with their types.
TABLES = {
    "exam_sessions": {"exam_session_id": "bigint", "user_id": "string", "status": "string",
                      "started_at": "timestamp", "finished_at": "timestamp", "score": "double"},
    "study_plans": {"plan_id": "bigint", "user_id": "string", "target_exam_date": "date", "created_at": "timestamp"},
    "user_metadata": {"user_id": "string", "registered_at": "timestamp", "registration_lat": "string",
                      "registration_lng": "string", "signup_channel": "string"},
}
COLUMNS = ["user_id", "exam_session_id", "status", "started_at", "finished_at", "score", "plan_id", "target_exam_date",
           "created_at", "registered_at", "registration_lat", "registration_lng", "signup_channel"]
TYPES = {name: kind for table in TABLES.values() for name, kind in table.items()}

#: Texts that stand for a missing value.
MISSING = ["", "#N/A", "#NA", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# What a double quote opens, up to its closing quote or the end of the line.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)'


def csv_fields(line: Column) -> Column:
    """Fields of one comma-separated line; double quotes may enclose a field and are doubled inside."""
    stored = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({_QUOTED}(?:\"[^,]*+|\z)|[^,]*+)"), 1)

    def value(field: Column) -> Column:
        inner = F.regexp_extract(field, "^" + _QUOTED, 1)
        rest = F.substring(field, F.length(inner) + 3, F.length(field))
        return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)

    return F.transform(stored, value)


def typed(text: Column, kind: str) -> Column:
    """A field as a value of its column; text that is none gives NULL."""
    if kind == "timestamp":
        return parse_iso_timestamp(text)
    if kind == "date":
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    if kind == "double":
        return parse_decimal(text)
    if kind == "bigint":
        number = parse_decimal(text)
        return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))
    return text


def ingest_table_exports(lines: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of all kinds, over-long lines, and files whose header lacks a column.

    Returns ``{"rows", "quarantine", "rejected"}``.  Missing last fields and columns
    that a kind lacks are NULL; repeated lines stay.
    """
    kind = F.regexp_extract("file_name", r"(?:^|/)exports/([^/]+)/", 1)
    text = lines.select("file_name", "line_number", kind.alias("kind"), decoded_text(F.col("raw")).alias("line")) \
        .filter(F.col("kind").isin(*TABLES))
    # One row per file: the place of each column, -1 where the header lacks it.
    header = csv_fields(F.first(F.when(F.col("line_number") == 1, F.col("line")), ignorenulls=True))
    files = text.groupBy("file_name", "kind").agg(F.coalesce(header, F.array().cast("array<string>")).alias("header"))
    needed = F.coalesce(*[F.when(F.col("kind") == k, F.array(*map(F.lit, names))) for k, names in TABLES.items()])
    files = files.withColumn("missing", F.array_except(needed, "header"))

    data = (text.filter((F.col("line_number") > 1) & (F.col("line") != ""))
            .join(files.filter(F.size("missing") == 0).select("file_name", "header"), "file_name")
            .withColumn("fields", csv_fields(F.col("line"))))
    fits = F.size("fields") <= F.size("header")

    def column(name: str) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        kinds = [k for k, names in TABLES.items() if name in names]
        return typed(F.when(F.col("kind").isin(*kinds) & ~field.isin(*MISSING), field), TYPES[name]).alias(name)

    return {
        "rows": data.filter(fits).select("kind", "file_name", "line_number", *map(column, COLUMNS)),
        "quarantine": data.filter(~fits).select("kind", "file_name", "line_number", "line"),
        "rejected": files.filter(F.size("missing") > 0).select("kind", "file_name", "missing"),
    }


def write_table_exports(lines: DataFrame, out_dir: str) -> None:
    """Write one typed table per kind, the over-long lines and the rejected files below ``out_dir``."""
    found = ingest_table_exports(lines)
    for kind, names in TABLES.items():
        found["rows"].filter(F.col("kind") == kind).select(*names).write.mode("overwrite").parquet(f"{out_dir}/{kind}")
    for name in ("quarantine", "rejected"):
        found[name].write.mode("overwrite").parquet(f"{out_dir}/table_exports_{name}")
