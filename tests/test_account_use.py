"""Jobs on who uses an account, where they need more than a comparison of whole tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.functions.ip import address_key
from sharelens.operators.sequence import with_earlier
from sharelens.plans import account_sql, day_features, sharing_risk
from sharelens.sources.tables import Tables
from sharelens.streaming import country_clashes
from tests.compare import diff, duck, duck_rows, normalize, spark_rows
from tests.conftest import data_folder


def test_aggregates_of_earlier_and_later_rows_cross_buckets(spark):
    rows = [("a", t, v) for t, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6])] + [("b", 2, 7), ("b", None, 8)]
    df = spark.createDataFrame(rows, "k string, t int, v long")
    bucket = F.floor(F.col("t") / 3)
    before = with_earlier(df, "k", ["t"], {"total": ("sum", F.col("v")), "least": ("min", F.col("v"))}, bucket)
    after = with_earlier(df, "k", ["t"], {"most": ("max", F.col("v"))}, bucket, later=True)
    order = {k: sorted((t is None, t or 0, v) for g, t, v in rows if g == k) for k in "ab"}
    for r in before.collect():
        earlier = [x[2] for x in order[r.k] if x < (r.t is None, r.t or 0, r.v)]
        assert (r.total, r.least) == (sum(earlier), min(earlier, default=None))
    for r in after.collect():
        assert r.most == max([x[2] for x in order[r.k] if x > (r.t is None, r.t or 0, r.v)], default=None)


def test_timeline_holds_just_the_flagged_accounts(spark):
    base = data_folder("sf0.001")
    flagged = {r.user_id for r in jobs.account_sharing_scorecard(spark, base).filter("n_flags > 0").collect()}
    active = {r.user_id for r in jobs.user_lifecycle(spark, base).collect()} | {r.user_id for r in jobs.ips_per_user(spark, base).collect()}
    assert {r.user_id for r in jobs.flagged_account_timeline(spark, base).select("user_id").distinct().collect()} == flagged & active


def test_rebuilt_days_give_the_table_of_a_full_run(spark, scratch):
    base = data_folder("sf0.001")
    t = Tables(spark, base)
    whole = day_features.user_day_features(t.auth_events, t.content_activity, t.geo_blocks)
    late = F.date_format("event_timestamp", "HH") > "12"
    day_features.write_day_features(day_features.user_day_features(t.auth_events.filter(~late), t.content_activity, t.geo_blocks), scratch)
    assert normalize(spark_rows(day_features.read_day_features(spark, scratch))) != normalize(spark_rows(whole))
    days = [r.day for r in whole.select("day").distinct().orderBy("day").collect()]
    for part in (days[::2], days[1::2]):
        day_features.write_day_features(day_features.user_day_features(t.auth_events, t.content_activity, t.geo_blocks, days=part), scratch)
    assert normalize(spark_rows(day_features.read_day_features(spark, scratch))) == normalize(spark_rows(whole))


def test_clash_stream_goes_on_where_it_stopped(spark, scratch):
    source = Tables(spark, data_folder("sf0.001"))
    source.geo_blocks.write.parquet(f"{scratch}/geo_blocks.parquet")
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    parts = [source.auth_events.randomSplit([0.5, 0.5], 1), source.content_activity.randomSplit([0.5, 0.5], 1)]
    for auth, content in zip(*parts):
        auth.repartition(3).write.mode("append").parquet(f"{scratch}/auth_events.parquet")
        content.repartition(2).write.mode("append").parquet(f"{scratch}/content_activity.parquet")
        country_clashes.start_clash_stream(spark, scratch, out, checkpoint, files_per_batch=2).awaitTermination()
    got = normalize(spark_rows(country_clashes.country_clashes(spark, out)))
    assert got == normalize(duck_rows(duck(data_folder("sf0.001")), account_sql.STREAM_COUNTRY_CLASHES_SQL))


def test_risk_does_not_rest_on_an_account_s_own_later_events(spark):
    t = Tables(spark, data_folder("sf0.01"))
    accounts = sharing_risk.account_beginnings(t.auth_events, t.content_activity, t.geo_blocks).persist()
    scored = sharing_risk.cross_scored(accounts).persist()
    assert sharing_risk.ranking_quality(scored) > 0.7
    means = scored.agg(F.avg("risk"), F.avg(F.col("flagged_later").cast("int"))).first()
    assert abs(means[0] - means[1]) < 0.03
    one = scored.orderBy("user_id").first()
    turned = accounts.withColumn("flagged_later", F.col("flagged_later") != (F.col("user_id") == one.user_id))
    again = sharing_risk.cross_scored(turned.persist()).filter(F.col("user_id") == one.user_id).first()
    assert abs(again.risk - one.risk) < 1e-6 and again.flagged_later != one.flagged_later


def test_saved_risk_model_scores_new_accounts(spark, scratch):
    t = Tables(spark, data_folder("sf0.001"))
    accounts = sharing_risk.account_beginnings(t.auth_events, t.content_activity, t.geo_blocks).persist()
    model = sharing_risk.learn_risk(accounts)
    model.write().overwrite().save(f"{scratch}/model")
    again = sharing_risk.score_risk(PipelineModel.load(f"{scratch}/model"), accounts)
    assert normalize(spark_rows(again.select("user_id", "risk"))) == normalize(spark_rows(sharing_risk.score_risk(model, accounts).select("user_id", "risk")))


def test_one_text_for_each_public_address(spark):
    same = ["2001:DB8::1", " 2001:db8:0:0:0:0:0:1|10.0.0.1", "2001:0db8::0001"]
    rows = [(v,) for v in [*same, "8.8.8.8:443", "8.8.8.8", "10.0.0.1", "fe80::1", "::ffff:8.8.8.8", "none", "", None, "4000::1"]]
    got = [r.k for r in spark.createDataFrame(rows, "ip string").select(address_key(F.col("ip")).alias("k")).collect()]
    assert got == ["20010DB8" + "0" * 23 + "1"] * 3 + ["8.8.8.8"] * 2 + [None] * 7
