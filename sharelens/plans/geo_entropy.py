"""Geographic entropy: is one account spread over, or bouncing between, countries?

Both logs are reduced early to ``(user, day, address, events)`` so a shared
account with millions of rows becomes one row per address-day before any
join.  Only the distinct addresses are located (longest-prefix join), the
located day rows are rolled up to ``(user, day, country, events)``, and both
the entropy and the day-to-day switching features are computed from that
one aggregate, partitioned by user once.  Per-user windows then run over at
most one row per active day and country, which the calendar bounds, so a
heavy account cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions.ip import trimmed_public_part
from sharelens.functions.time import utc_date
from sharelens.session import materialize
from sharelens.operators.geolocate import longest_prefix_match
from sharelens.operators.ranking import top_n

FEATURE_COLUMNS = [
    "user_id", "unique_countries", "total_country_days", "active_days", "geo_entropy",
    "geo_entropy_norm", "effective_countries", "country_switch_rate",
    "country_alternation_rate", "geo_flag",
]
REPORT_COLUMNS = [
    "user_id", "unique_countries", "geo_entropy_norm", "effective_countries",
    "country_switch_rate", "country_alternation_rate",
]


def log_events(log: DataFrame, ts_col: str, source: str) -> DataFrame:
    """One log's rows as ``user_id, ts, public_ip, source``; incomplete rows dropped.

    ``public_ip`` is the trimmed text before the first ``|``.
    """
    return (log.select("user_id", F.col(ts_col).alias("ts"),
                       trimmed_public_part(F.col("ip_address")).alias("public_ip"),
                       F.lit(source).alias("source"))
            .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("public_ip").isNotNull()))


def unify_events(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Both logs' complete rows as ``user_id, ts, public_ip, source``."""
    return (log_events(auth, "event_timestamp", "auth")
            .unionByName(log_events(content, "activity_timestamp", "content")))


def log_addresses(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Trimmed public parts of every row of both logs (NULL and empty dropped), with repeats."""
    return (auth.select(trimmed_public_part(F.col("ip_address")).alias("public_ip"))
            .unionByName(content.select(trimmed_public_part(F.col("ip_address")).alias("public_ip")))
            .filter(F.col("public_ip").isNotNull()))


def address_days(events: DataFrame) -> DataFrame:
    """``(user_id, day, public_ip, events)``: the early aggregate that tames heavy users."""
    return (events.groupBy("user_id", utc_date(F.col("ts")).alias("day"), "public_ip")
            .agg(F.count(F.lit(1)).alias("events")))


def locate_countries(addresses: DataFrame, blocks: DataFrame, ip_col: str = "public_ip") -> DataFrame:
    """Country of each distinct address: ``ip_col, country_code, network``."""
    located = longest_prefix_match(addresses, ip_col, blocks)
    return located.select(ip_col, F.col("country").alias("country_code"), "network")


def country_days(auth: DataFrame, content: DataFrame, blocks: DataFrame) -> DataFrame:
    """Located events per ``(user_id, day, country)``, unlocated events dropped.

    The address-day aggregate is read twice (distinct addresses, then the
    join), so it is checkpointed: the raw logs are scanned once.
    """
    daily = materialize(address_days(unify_events(auth, content)))
    return country_days_from_address_days(daily, blocks)


def country_days_from_address_days(daily: DataFrame, blocks: DataFrame) -> DataFrame:
    """Roll ``(user_id, day, public_ip, events)`` up to located ``(user_id, day, country, events)``."""
    located = (locate_countries(daily, blocks)
               .filter(F.col("country_code").isNotNull())
               .select("public_ip", F.col("country_code").alias("country")))
    return (daily.join(located, "public_ip")
            .groupBy("user_id", "day", "country")
            .agg(F.sum("events").alias("events")))


def dominant_daily_country(days: DataFrame) -> DataFrame:
    """Per user and day the country with most events (ties: alphabetical), with its two predecessors."""
    per_day = (days.groupBy("user_id", "day")
               .agg(F.min_by(F.struct(F.col("country"), F.col("events")),
                             F.struct((-F.col("events")).alias("neg_events"), F.col("country"))).alias("top"),
                    F.count(F.lit(1)).alias("countries_that_day"))
               .select("user_id", "day", F.col("top.country").alias("country"),
                       F.col("top.events").alias("events"), "countries_that_day"))
    w = Window.partitionBy("user_id").orderBy("day")
    return (per_day
            .withColumn("prev_country", F.lag("country", 1).over(w))
            .withColumn("prev2_country", F.lag("country", 2).over(w)))


def switch_indicators(country: Column, prev: Column, prev2: Column) -> tuple[Column, Column]:
    """Per dominant day: did the country change from the day before, and is it an A-B-A return?

    NULL where the earlier day does not exist, so averages run over n-1 and
    n-2 day pairs.
    """
    is_switch = F.when(prev.isNotNull(), (country != prev).cast("double"))
    is_alt = F.when(prev2.isNotNull(), ((country != prev) & (country == prev2)).cast("double"))
    return is_switch, is_alt


def entropy_columns(k: Column, total: Column, n_ln_n: Column) -> tuple[Column, Column, Column]:
    """Entropy, normalized entropy and effective countries of a user's country-day shares.

    With n the days seen per country, k the countries and T the sum of n,
    H = ln T - sum(n ln n) / T equals -sum(p ln p) for p = n / T, so one
    aggregation gives it.
    """
    t = total.cast("double")
    raw_h = F.log(t) - n_ln_n / t
    h = F.when(k <= 1, F.lit(0.0)).otherwise(F.least(F.greatest(raw_h, F.lit(0.0)), F.log(k.cast("double"))))
    norm = F.when(k <= 1, F.lit(0.0)).otherwise(F.least(h / F.log(k.cast("double")), F.lit(1.0)))
    eff = F.least(F.greatest(F.exp(h), F.lit(1.0)), k.cast("double"))
    return h, norm, eff


def geo_flag(many: int = 4, spread: tuple[int, float] = (3, 0.7),
             switching: tuple[int, float] = (2, 0.7)):
    """The flag rule: many countries, or spread over several, or switching between two or more."""
    k = F.col("unique_countries")
    return ((k >= many)
            | ((k >= spread[0]) & (F.col("geo_entropy_norm") >= spread[1]))
            | ((k >= switching[0]) & (F.col("country_switch_rate") >= switching[1])))


def geo_entropy_features(auth: DataFrame, content: DataFrame, blocks: DataFrame, **flag_args) -> DataFrame:
    """Every located user's geographic features and flag."""
    return features_from_country_days(country_days(auth, content, blocks), **flag_args)


def features_from_country_days(days: DataFrame, **flag_args) -> DataFrame:
    """Entropy, switching rates and flag from located ``(user_id, day, country, events)``.

    The country-day rows are hash-partitioned by user once and every feature
    comes from one chain over that partitioning: windows per (user, day) pick
    each day's dominant country (most events, ties alphabetical), windows per
    (user, country) count the days seen in each country, a window per user
    walks the dominant days in order, and one aggregate per user finishes.
    None of these needs another shuffle, and the country-day rows are
    computed once.  A user holds at most one row per day and country, so the
    calendar bounds the rows of even the heaviest account.
    """
    by_user = days.select("user_id", "day", "country", "events").repartition("user_id")
    in_day = Window.partitionBy("user_id", "day").orderBy(F.desc("events"), F.asc("country"))
    in_country = Window.partitionBy("user_id", "country").orderBy("day")
    whole_country = in_country.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Dominant rows first, in day order, so lag over them sees the previous dominant days.
    dominant_days = Window.partitionBy("user_id").orderBy(F.desc("_dominant"), F.asc("day"))
    marked = (by_user
              .withColumn("_dominant", F.row_number().over(in_day) == 1)
              .withColumn("_first_in_country", F.row_number().over(in_country) == 1)
              .withColumn("_n", F.count(F.lit(1)).over(whole_country))
              .withColumn("_prev", F.lag("country", 1).over(dominant_days))
              .withColumn("_prev2", F.lag("country", 2).over(dominant_days)))
    is_switch, is_alt = switch_indicators(F.col("country"), F.col("_prev"), F.col("_prev2"))
    dominant = F.col("_dominant")
    first = F.col("_first_in_country")
    agg = marked.groupBy("user_id").agg(
        F.count_if(first).alias("unique_countries"),
        F.count(F.lit(1)).alias("total_country_days"),
        F.sum(F.when(first, F.col("_n") * F.log(F.col("_n")))).alias("_n_ln_n"),
        F.count_if(dominant).alias("active_days"),
        F.coalesce(F.avg(F.when(dominant, is_switch)), F.lit(0.0)).alias("country_switch_rate"),
        F.coalesce(F.avg(F.when(dominant, is_alt)), F.lit(0.0)).alias("country_alternation_rate"))
    h, norm, eff = entropy_columns(F.col("unique_countries"), F.col("total_country_days"), F.col("_n_ln_n"))
    features = agg.select("user_id", "unique_countries", "total_country_days", "active_days",
                          h.alias("geo_entropy"), norm.alias("geo_entropy_norm"),
                          eff.alias("effective_countries"), "country_switch_rate", "country_alternation_rate")
    return features.withColumn("geo_flag", geo_flag(**flag_args)).select(*FEATURE_COLUMNS)


def geo_entropy_report(features: DataFrame) -> DataFrame:
    """Flagged users, most spread first (ties by user id), with the report columns."""
    return (features.filter(F.col("geo_flag"))
            .orderBy(F.desc("geo_entropy_norm"), F.asc("user_id"))
            .select(*REPORT_COLUMNS))


def geo_flag_summary(features: DataFrame) -> DataFrame:
    """Users analysed and flagged, the share, and the percent rounded half-up to 2 places."""
    agg = features.agg(F.count(F.lit(1)).alias("analysed"),
                       F.count_if(F.col("geo_flag")).alias("flagged"))
    share = F.try_divide(F.col("flagged").cast("double"), F.col("analysed").cast("double"))
    pct = F.round((F.col("flagged") * 100).cast("decimal(38,10)") / F.col("analysed"), 2).cast("double")
    return agg.select("analysed", "flagged", share.alias("share"),
                      F.when(F.col("analysed") > 0, pct).alias("pct"))


def geo_score_top(features: DataFrame, n: int = 20,
                  weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Top-n users by a combined score of spread, country count relative to the maximum, and alternation."""
    # Read twice (the population maximum, then the ranking): written once.
    features = materialize(features)
    max_k = features.agg(F.max("unique_countries")).scalar()
    scored = features.withColumn(
        "geo_score",
        weights[0] * F.col("geo_entropy_norm")
        + weights[1] * F.col("unique_countries") / max_k
        + weights[2] * F.col("country_alternation_rate"))
    ranked = top_n(scored, [F.desc("geo_score"), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", "geo_score", "unique_countries",
                         "geo_entropy_norm", "country_alternation_rate")


def geo_entropy_top(features: DataFrame, n: int = 20) -> DataFrame:
    """Top-n users by evenness over their countries, compared to 9 decimals."""
    ranked = top_n(features, [F.desc(F.round("geo_entropy_norm", 9)), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", "geo_entropy_norm", "unique_countries", "effective_countries")


def countries_per_user_counts(features: DataFrame) -> DataFrame:
    """How many users are seen in each number of countries."""
    return features.groupBy("unique_countries").agg(F.count(F.lit(1)).alias("users"))


def user_country_breakdown(days: DataFrame, features: DataFrame, k: int = 9) -> DataFrame:
    """Events per country for the smallest user id seen in exactly ``k`` countries.

    ``days`` are the located ``(user_id, day, country, events)`` rows the
    features were computed from.
    """
    chosen = (features.filter(F.col("unique_countries") == k)
              .agg(F.min("user_id").alias("user_id"))
              .filter(F.col("user_id").isNotNull()))
    return (days.join(F.broadcast(chosen), "user_id")
            .groupBy("user_id", "country").agg(F.sum("events").alias("events")))
