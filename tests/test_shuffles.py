"""Rows that are moved between tasks stay few and narrow."""

import re

from pyspark.sql import functions as F

from sharelens.operators.sequence import with_previous
from sharelens.plans.day_features import user_day_features
from sharelens.plans.device_sessions import session_ends
from sharelens.session import FEW_ROWS, gathered

AUTH = "user_id string, event_type string, event_timestamp timestamp, ip_address string, user_agent string"
CONTENT = "user_id string, activity_timestamp timestamp, ip_address string, user_agent string"
BLOCKS = "network string, country string, city string, lat double, lon double"


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_previous_values_are_not_moved_twice(spark):
    rows = spark.createDataFrame([("u", 1), ("u", 2)], "user_id string, t long")
    plan = plan_of(with_previous(rows, "user_id", ["t"], ["t"], F.col("t")))
    assert "_payload" in plan
    assert "_payload" not in plan[plan.rindex("Exchange"):]


def test_day_features_do_not_multiply_rows(spark):
    features = user_day_features(*[spark.createDataFrame([], schema) for schema in (AUTH, CONTENT, BLOCKS)])
    assert not re.search(r"Expand.*device|Expand.*user_agent", plan_of(features))


def test_device_sessions_do_not_deal_out_single_events(spark):
    assert not re.search(r"hashpartitioning\(device#\d+, ts#", plan_of(session_ends(spark.createDataFrame([], CONTENT))))


def test_few_rows_are_grouped_and_joined_where_they_are(spark):
    rows = spark.range(6).repartition(3).selectExpr("id", "id % 2 as k")

    def plan(n):
        df = gathered(rows, n)
        return plan_of(df.join(df.groupBy("k").count(), "k"))

    assert "hashpartitioning(k" not in plan(6)
    assert "hashpartitioning(k" in plan(FEW_ROWS + 1) or "BroadcastExchange" in plan(FEW_ROWS + 1)
