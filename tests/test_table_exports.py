import datetime as dt

from pyspark.sql import functions as F

from sharelens.sources.table_exports import csv_fields, ingest_table_exports


def test_csv_fields(spark):
    cases = {
        'a,b': ["a", "b"],
        ',': ["", ""],
        ' a ,"b, c","d ""e""",': [" a ", "b, c", 'd "e"', ""],
        'a,"open, to the end': ["a", "open, to the end"],
        'say "no",x': ['say "no"', "x"],
        '"",""""': ["", '"'],
    }
    rows = spark.createDataFrame([(c,) for c in cases], "line string").select("line", csv_fields(F.col("line")).alias("f"))
    assert {r.line: r.f for r in rows.collect()} == cases


def test_ingest_table_exports(spark):
    # Made-up export lines.
    files = {
        "exports/exam_sessions/a.csv": ["status,exam_session_id,user_id,score,notes,started_at,finished_at\r",
                                        "finished,7, u1 ,0.5,\"x, y\",2025-01-02T03:04:05Z,soon\r",
                                        "NULL,8,\"n/a\",inf", "", "finished,9,u,1,n,,,extra"],
        "exports/study_plans/b.csv": ["plan_id,user_id,target_exam_date", "1,u,2025-01-01"],
        "exports/user_metadata/c.csv": ["user_id,registered_at,registration_lat,registration_lng,signup_channel",
                                        "u,2025-01-02 03:04:05, 1.5 ,None,web"],
        "exports/other/d.csv": ["a", "b"],
    }
    rows = [(name, n + 1, line.encode()) for name, lines in files.items() for n, line in enumerate(lines)]
    found = ingest_table_exports(spark.createDataFrame(rows, "file_name string, line_number long, raw binary"))
    got = {(r.kind, r.line_number): r for r in found["rows"].collect()}
    assert set(got) == {("exam_sessions", 2), ("exam_sessions", 3), ("user_metadata", 2)}
    exam = got["exam_sessions", 2]
    assert (exam.exam_session_id, exam.user_id, exam.status, exam.score, exam.finished_at) == (7, " u1 ", "finished", 0.5, None)
    assert exam.started_at.astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    short = got["exam_sessions", 3]
    assert (short.exam_session_id, short.user_id, short.status, short.score, short.started_at) == (8, None, None, None, None)
    user = got["user_metadata", 2]
    assert (user.registration_lat, user.registration_lng, user.signup_channel, user.status) == (" 1.5 ", None, "web", None)
    assert [(r.line_number, r.line[-5:]) for r in found["quarantine"].collect()] == [(5, "extra")]
    assert [(r.kind, r.missing) for r in found["rejected"].collect()] == [("study_plans", ["created_at"])]
