"""Tell from an account's first two weeks whether it will later be used across countries."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.time import MICROS_PER_HOUR, elapsed_micros, utc_date
from sharelens.plans.events import both_logs, with_country
from sharelens.plans.geo_entropy import features_from_country_days
from sharelens.session import stored

EARLY_HOURS = 336
FOLDS = 5
INPUTS = ["log_countries", "several_countries", "log_devices", "log_addresses", "log_days", "log_events", "foreign_share"]


def account_beginnings(auth: DataFrame, content: DataFrame, blocks: DataFrame, early_hours: int = EARLY_HOURS) -> DataFrame:
    """Per account with later located events: measures of its early events, and whether the later ones get it flagged.

    ``foreign_share`` is the share of early located events outside the account's main country.
    """
    # Devices are only counted, so a hash stands in for the long text.
    device = F.when(F.col("user_agent").isNotNull(), F.xxhash64("user_agent"))
    events = both_logs(auth, content).select("user_id", "ts", "ip_address", device.alias("device"))
    begins = events.groupBy("user_id").agg(F.min("ts").alias("begin"))
    early = elapsed_micros(F.col("begin"), F.col("ts")) < early_hours * MICROS_PER_HOUR
    daily = stored(events.join(begins, "user_id").groupBy(
        "user_id", early.alias("early"), utc_date(F.col("ts")).alias("day"), "ip_address", "device").agg(F.count(F.lit(1)).alias("events")), "account-days")
    located = stored(with_country(daily.withColumn("address", F.col("ip_address")), blocks), "located-days")

    later = located.filter(~F.col("early") & F.col("country").isNotNull()).groupBy("user_id", "day", "country").agg(F.sum("events").alias("events"))
    flagged = features_from_country_days(stored(later, "later-days")).select("user_id", F.col("geo_flag").alias("flagged_later"))

    first = located.filter("early")
    by_country = first.filter(F.col("country").isNotNull()).groupBy("user_id", "country").agg(F.sum("events").alias("n"))
    countries = by_country.groupBy("user_id").agg(F.count(F.lit(1)).alias("early_countries"), (1 - F.max("n") / F.sum("n")).alias("foreign_share"))
    use = first.groupBy("user_id").agg(F.count_distinct("device").alias("devices"), F.count_distinct("address").alias("addresses"),
                                       F.count_distinct("day").alias("days"), F.sum("events").alias("events"))
    rows = flagged.join(use, "user_id", "left").join(countries, "user_id", "left").fillna(0)
    return rows.select(
        "user_id", "early_countries", "flagged_later", F.log1p("early_countries").alias("log_countries"),
        (F.col("early_countries") > 1).cast("double").alias("several_countries"), "foreign_share",
        *[F.log1p(c).alias(f"log_{c}") for c in ("devices", "addresses", "days", "events")])


def learn_risk(accounts: DataFrame) -> PipelineModel:
    """A logistic model of later flags; save it with ``model.write().save(path)`` to score new accounts."""
    steps = [VectorAssembler(inputCols=INPUTS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
             LogisticRegression(regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(accounts.withColumn("label", F.col("flagged_later").cast("double")))


def score_risk(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Add ``risk``, from 0 to 1."""
    return model.transform(accounts).withColumn("risk", vector_to_array("probability")[1]).select(*accounts.columns, "risk")


def cross_scored(accounts: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score every account by a model that learned from accounts of other folds only.

    ``accounts`` is read for every fold: pass written rows.
    """
    fold = F.pmod(F.xxhash64("user_id"), F.lit(folds))
    scored = None
    for k in range(folds):
        others, own = accounts.filter(fold != k), accounts.filter(fold == k)
        # Without other accounts nothing is known.
        part = own.withColumn("risk", F.lit(0.5)) if others.isEmpty() else score_risk(learn_risk(others), own)
        scored = part if scored is None else scored.unionByName(part)
    return scored


def ranking_quality(scored: DataFrame, by: str = "risk") -> float:
    """Share of pairs of a flagged and an unflagged account in which the flagged one scores higher; ties count half."""
    rows = scored.select(F.col("flagged_later").cast("double").alias("label"), F.col(by).cast("double").alias("score"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rows)
