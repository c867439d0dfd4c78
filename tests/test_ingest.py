"""Export ingest: header checks, splitting, quarantine, and the restartable stream."""

import os

import pyarrow.parquet as pq

from sharelens.sources import exports
from sharelens.streaming import export_stream
from tests.conftest import data_folder

AUTH_HEADER = b"user_id,event_type,event_timestamp,ip_address,user_agent"
CONTENT_HEADER = b"user_id,activity_timestamp,ip_address,user_agent"
SCHEMA = "file_name string, line_number long, raw binary"

# Made-up export lines: a CRLF file, an invalid UTF-8 byte, agents with commas,
# short and empty lines, and a file whose header has its columns reordered.
GOOD = "exports/auth_events/2025-11-01/shard-1.csv"
BAD = "exports/auth_events/2025-11-01/shard-2.csv"
CONTENT = "exports/content_activity/2025-11-01/shard-3.csv"
LINES = [
    (GOOD, 1, AUTH_HEADER + b"\r"),
    (GOOD, 2, b"u1,signIn,2025-11-03T10:00:00Z,20.1.0.1|10.0.0.1,Agent/1 (KHTML, like Gecko) Build/7\r"),
    (GOOD, 3, b"u2,signIn,not-a-time,1.2.3.4,Ag\xffent\r"),
    (GOOD, 4, b"\r"),
    (GOOD, 5, b"u3,signIn,2025-11-03 10:00:00\r"),
    (GOOD, 6, b"u4,signOut,2025-11-03T10:00:00+02:00,null,\r"),
    (BAD, 1, b"user_id,event_type,ip_address,event_timestamp,user_agent"),
    (BAD, 2, b"u9,signIn,2025-11-03T10:00:00Z,1.1.1.1,x"),
    (CONTENT, 1, CONTENT_HEADER),
    (CONTENT, 2, b"u5,2025-11-04T00:00:00Z,21.0.0.9:443,a,,b,"),
    (CONTENT, 3, b"u6,2025-11-04T00:00:00.5Z"),
]


def test_header_check(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    got = {r.file_name: (r.kind, r.ok, r.data_lines) for r in exports.export_header_check(lines).collect()}
    assert got == {GOOD: ("auth", True, 5), BAD: ("auth", False, 1), CONTENT: ("content", True, 2)}


def test_ingest_auth(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    out = exports.ingest_export(lines, "auth")
    events = {r.line_number: r for r in out["events"].collect()}
    assert sorted(events) == [2, 3, 6]
    assert events[2].user_agent == "Agent/1 (KHTML, like Gecko) Build/7"
    assert events[3].event_timestamp is None and events[3].user_agent == "Ag�ent"
    assert events[6].ip_address == "null" and events[6].user_agent == ""
    assert events[6].event_timestamp is not None
    assert [r.line_number for r in out["quarantine"].collect()] == [5]
    assert [r.file_name for r in out["rejected"].collect()] == [BAD]


def test_ingest_content_keeps_commas(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    rows = exports.ingest_content_export(lines).collect()
    assert [(r.line_number, r.user_agent, r.ip_address) for r in rows] == [(2, "a,,b,", "21.0.0.9:443")]


def test_stream_late_header_and_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    data_first = [r for r in LINES if r[1] > 1]
    headers = [r for r in LINES if r[1] == 1]
    spark.createDataFrame(data_first, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    export_stream.start_export_stream(spark, src, out, ckpt, path_glob="*.parquet").awaitTermination()
    assert export_stream.ingested_events(spark, out).count() == 0
    spark.createDataFrame(headers, SCHEMA).coalesce(1).write.mode("append").parquet(src)
    export_stream.start_export_stream(spark, src, out, ckpt, path_glob="*.parquet").awaitTermination()
    export_stream.start_export_stream(spark, src, out, ckpt, path_glob="*.parquet").awaitTermination()
    got = sorted((r.source, r.file_name, r.line_number) for r in export_stream.ingested_events(spark, out).collect())
    want = sorted([("auth", GOOD, n) for n in (2, 3, 6)] + [("content", CONTENT, 2)])
    assert got == want
    assert [r.line_number for r in export_stream.quarantined_lines(spark, out).collect()] in ([5, 3], [3, 5])
    assert [r.file_name for r in export_stream.rejected_files(spark, out).collect()] == [BAD]


def write_files(root, lines, trailing_newline):
    """Write rows (file_name, line_number, raw) as files below ``root``; returns the rows written."""
    by_file = {}
    for name, number, raw in lines:
        by_file.setdefault(name, []).append((number, raw))
    for i, (name, numbered) in enumerate(sorted(by_file.items())):
        body = b"\n".join(raw for _, raw in sorted(numbered))
        if trailing_newline(i):
            body += b"\n"
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)


def test_read_export_files_keeps_bytes(spark, scratch):
    # Made-up lines: bytes 0x30 0xA1 read "30A1" in hex, which must not split.
    odd = LINES + [(CONTENT, 4, b"u7,x\x30\xa1y"), (CONTENT, 5, b""), (CONTENT, 6, b"")]
    write_files(scratch, odd, lambda i: i % 2 == 0)
    got = sorted((r.file_name, r.line_number, bytes(r.raw)) for r in exports.read_export_files(spark, scratch).collect())
    assert got == sorted(odd)


def test_read_export_files_round_trip(spark, scratch):
    table = pq.read_table(os.path.join(data_folder("sf0.01"), "export_lines.parquet")).to_pylist()
    rows = [(r["file_name"], r["line_number"], r["raw"]) for r in table]
    write_files(scratch, rows, lambda i: i % 3 != 0)
    got = exports.read_export_files(spark, scratch)
    assert sorted((r.file_name, r.line_number, bytes(r.raw)) for r in got.collect()) == sorted(rows)
    want = spark.createDataFrame(rows, SCHEMA)
    assert sorted(exports.ingest_auth_export(got).collect()) == sorted(exports.ingest_auth_export(want).collect())


def test_file_stream_matches_batch_ingest(spark, scratch):
    files = os.path.join(scratch, "files")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    first = [r for r in LINES if r[0] in (GOOD, BAD)]
    later = [r for r in LINES if r[0] == CONTENT] + [
        ("exports/auth_events/2025-11-02/shard-9.csv", 1, AUTH_HEADER),
        ("exports/auth_events/2025-11-02/shard-9.csv", 2, b"u8,signIn,2025-11-04T00:00:00Z,1.2.3.4,ua")]
    write_files(files, first, lambda i: True)
    export_stream.start_export_file_stream(spark, files, out, ckpt).awaitTermination()
    assert export_stream.ingested_events(spark, out).count() == 3
    write_files(files, later, lambda i: i == 0)
    # A restart with files already ingested must not repeat them.
    export_stream.start_export_file_stream(spark, files, out, ckpt).awaitTermination()
    export_stream.start_export_file_stream(spark, files, out, ckpt).awaitTermination()
    got = sorted((r.source, r.file_name, r.line_number, r.user_agent)
                 for r in export_stream.ingested_events(spark, out).collect())
    batch = spark.createDataFrame(first + later, SCHEMA)
    want = sorted([("auth", r.file_name, r.line_number, r.user_agent)
                   for r in exports.ingest_auth_export(batch).collect()]
                  + [("content", r.file_name, r.line_number, r.user_agent)
                     for r in exports.ingest_content_export(batch).collect()])
    assert got == want and len(want) == 5
    assert [r.file_name for r in export_stream.rejected_files(spark, out).collect()] == [BAD]
