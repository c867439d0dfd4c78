"""IP location cache: which addresses are new, and where are they?

The cache is a table keyed by address.  A refresh reads the addresses of both
logs, removes those already cached (an anti join), locates the rest with the
longest-prefix join and appends them, producing a new snapshot; the old one
is never overwritten, since a lazy plan must not rewrite the path it reads.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.functions.ip import normalize_ip, strip_ws, with_public_ipv4
from sharelens.operators.geolocate import longest_prefix_match
from sharelens.session import list_folder, path_exists

CACHE_COLUMNS = ["ip", "lat", "lon", "city", "country", "success", "cached_at"]

# Fields of one answer in a stored batch lookup response.
RESPONSE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("query", T.VariantType()),
    T.StructField("country", T.StringType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
]))


def raw_addresses(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Distinct non-NULL raw address texts with the logs they come from."""
    a = auth.select("ip_address", F.lit(True).alias("_auth"), F.lit(False).alias("_content"))
    c = content.select("ip_address", F.lit(False).alias("_auth"), F.lit(True).alias("_content"))
    return (a.unionByName(c).filter(F.col("ip_address").isNotNull())
            .groupBy("ip_address")
            .agg(F.max("_auth").alias("in_auth"), F.max("_content").alias("in_content")))


def normalize_ip_addresses(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Each distinct raw address text, its normalized form and whether that is a public IPv4."""
    raw = raw_addresses(auth, content).select("ip_address", normalize_ip(F.col("ip_address")).alias("normalized"))
    return with_public_ipv4(raw, "normalized")


def unique_public_ips(auth: DataFrame, content: DataFrame) -> DataFrame:
    """Distinct normalized public IPv4 addresses, with where they occur: auth, content or both."""
    raw = raw_addresses(auth, content)
    normalized = raw.select(normalize_ip(F.col("ip_address")).alias("ip"), "in_auth", "in_content")
    # The flag is aggregated (it is a function of ip) and filtered afterwards,
    # so the optimizer cannot push the filter down and inline the parse again.
    agg = (with_public_ipv4(normalized, "ip")
           .groupBy("ip").agg(F.max("in_auth").alias("a"), F.max("in_content").alias("c"),
                              F.max("public_ipv4").alias("_public"))
           .filter(F.col("_public")))
    sources = F.when(F.col("a") & F.col("c"), "both").when(F.col("a"), "auth").otherwise("content")
    return agg.select("ip", sources.alias("sources"))


def read_geo_cache(cache: DataFrame) -> DataFrame:
    """Current cache: per address the latest entry (ties: success, then larger lat); NULL success is false."""
    rows = cache.filter(F.col("ip").isNotNull()).withColumn(
        "success", F.coalesce(F.col("success"), F.lit(False)))
    order = F.struct(F.col("cached_at"), F.col("success"), F.col("lat"))
    latest = rows.groupBy("ip").agg(F.max_by(F.struct(*[F.col(c) for c in CACHE_COLUMNS]), order).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in CACHE_COLUMNS])


def geo_cache_summary(current: DataFrame) -> DataFrame:
    """Cached addresses, successful lookups and the success percentage."""
    agg = current.agg(F.count(F.lit(1)).alias("cached"), F.count_if(F.col("success")).alias("succeeded"))
    return agg.select("cached", "succeeded",
                      F.try_divide(F.col("succeeded") * 100.0, F.col("cached").cast("double")).alias("success_pct"))


def uncached_ips(public_ips: DataFrame, cache: DataFrame) -> DataFrame:
    """Addresses whose exact text is not in the cache; cached failures count as held."""
    held = cache.select("ip").filter(F.col("ip").isNotNull())
    return public_ips.select("ip").join(held, "ip", "left_anti")


def sample_uncached_ips(uncached: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """A seeded subset of ``n`` addresses (0 means all): the n smallest seeded hashes.

    Every address has the same chance, the same seed and input give the same
    set, and the top-n runs as a distributed bounded sort.
    """
    if not n:
        return uncached.select("ip")
    key = F.xxhash64(F.lit(seed), F.col("ip"))
    return uncached.select("ip").orderBy(key, F.col("ip")).limit(n)


def locate_addresses(ips: DataFrame, blocks: DataFrame) -> DataFrame:
    """Location record per address: a match is a success even with NULL fields."""
    located = longest_prefix_match(ips, "ip", blocks)
    return located.select("ip", "lat", "lon", "city", "country", F.col("matched").alias("success"))


def locate_cities(auth: DataFrame, content: DataFrame, blocks: DataFrame) -> DataFrame:
    """Location of every distinct normalized public IPv4 address of both logs."""
    return locate_addresses(unique_public_ips(auth, content).select("ip"), blocks)


def decoded_answers(responses: DataFrame) -> DataFrame:
    """Cache row of every answer in the stored batch responses, with its place in the response."""
    body = strip_ws(F.col("body"))
    parsed = F.when(body.startswith("["), F.from_json(body, RESPONSE_SCHEMA))
    items = responses.select("response_id", "requested_at", F.posexplode(parsed).alias("place", "r"))
    ok = F.coalesce(F.col("r.status") == "success", F.lit(False))
    asked = F.when(F.schema_of_variant("r.query") == "STRING", F.try_variant_get("r.query", "$", "string"))
    return (items.select("response_id", "requested_at", "place", asked.alias("ip"),
                         F.when(ok, F.col("r.lat")).alias("lat"), F.when(ok, F.col("r.lon")).alias("lon"),
                         F.when(ok, F.col("r.city")).alias("city"),
                         F.when(ok, F.col("r.countryCode")).alias("country"),
                         ok.alias("success"))
            .filter(F.col("ip").isNotNull()))


def decode_geo_responses(responses: DataFrame) -> DataFrame:
    """Stored batch responses as cache rows, one per answered address.

    Bodies that are empty, not a JSON array, or cut off decode to nothing, as
    do answers whose ``query`` is not a text.
    """
    return decoded_answers(responses).drop("place")


def undecodable_responses(responses: DataFrame) -> DataFrame:
    """How many response bodies cannot be decoded as a JSON array."""
    body = strip_ws(F.col("body"))
    parsed = F.when(body.startswith("["), F.from_json(body, RESPONSE_SCHEMA))
    return responses.agg(F.count_if(parsed.isNull()).alias("undecodable"))


def refresh_geo_cache(auth: DataFrame, content: DataFrame, cache: DataFrame, blocks: DataFrame,
                      limit: int | None = None, seed: int = 0,
                      run_time=None) -> DataFrame:
    """The current cache plus newly located addresses (``cached_at`` = run time), one row per ip.

    With nothing new the result equals the current cache, so rerunning on the
    output changes nothing.
    """
    current = read_geo_cache(cache)
    new = uncached_ips(unique_public_ips(auth, content), current)
    if limit:
        new = sample_uncached_ips(new, limit, seed)
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    located = locate_addresses(new, blocks).withColumn("cached_at", stamp)
    return current.unionByName(located.select(*CACHE_COLUMNS))


def latest_snapshot(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete cache snapshot below ``out_dir``; None before the first."""
    found = sorted(p for p in list_folder(spark, os.path.join(out_dir, "snapshots"))
                   if path_exists(spark, os.path.join(p, "_SUCCESS")))
    return found[-1] if found else None


def merge_geo_responses(responses: DataFrame, cache: DataFrame) -> DataFrame:
    """The current cache with each address's latest answer in place of an older entry.

    An answer replaces the whole entry, failures included; merging the same
    responses again changes nothing.
    """
    latest = F.max_by(F.struct("lat", "lon", "city", "country", "success", F.col("requested_at").alias("cached_at")),
                      F.struct("requested_at", "response_id", "place"))
    answers = decoded_answers(responses).groupBy("ip").agg(latest.alias("new"))
    current = read_geo_cache(cache).select("ip", F.struct(*[c for c in CACHE_COLUMNS if c != "ip"]).alias("old"))
    newer = F.col("old").isNull() | F.coalesce(F.col("old.cached_at") <= F.col("new.cached_at"), F.lit(True))
    chosen = current.join(answers, "ip", "full").withColumn("is_new", F.col("new").isNotNull() & newer)
    return chosen.select(*["ip" if c == "ip" else F.when(F.col("is_new"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                           for c in CACHE_COLUMNS])


def new_snapshot(out_dir: str) -> str:
    """Folder for another cache snapshot below ``out_dir``, later than all before it."""
    return os.path.join(out_dir, "snapshots", f"{time.time_ns():020d}")


def run_response_merge(spark: SparkSession, responses: DataFrame, cache: DataFrame, out_dir: str) -> DataFrame:
    """Write the merged cache as a new snapshot; returns its summary and the count of undecodable bodies."""
    path = new_snapshot(out_dir)
    merge_geo_responses(responses, cache).write.mode("errorifexists").parquet(path)
    return geo_cache_summary(spark.read.parquet(path)) \
        .withColumn("undecodable", undecodable_responses(responses).scalar())


def run_cache_refresh(spark: SparkSession, auth: DataFrame, content: DataFrame, cache: DataFrame,
                      blocks: DataFrame, out_dir: str, limit: int | None = None) -> DataFrame:
    """Write a new cache snapshot below ``out_dir`` and return its summary.

    Newly located addresses are first appended to ``out_dir/located``; a run
    that stops after that step is resumed by the next one, which only locates
    addresses missing from both the cache and ``located``.  Of an address in
    both, the later entry counts.  Every run writes a snapshot folder of its own,
    which ``latest_snapshot`` finds once it is complete; the input is untouched.
    """
    located_path = os.path.join(out_dir, "located")
    snapshot_path = new_snapshot(out_dir)
    current = read_geo_cache(cache)
    if path_exists(spark, located_path):
        staged = spark.read.parquet(located_path)
    else:
        staged = spark.createDataFrame([], current.schema)
    held = current.select("ip").unionByName(staged.select("ip"))
    new = uncached_ips(unique_public_ips(auth, content), held)
    if limit:
        new = sample_uncached_ips(new, limit)
    (locate_addresses(new, blocks).withColumn("cached_at", F.current_timestamp())
     .select(*CACHE_COLUMNS).write.mode("append").parquet(located_path))
    staged = spark.read.parquet(located_path)
    snapshot = read_geo_cache(current.unionByName(staged))
    snapshot.write.mode("errorifexists").parquet(snapshot_path)
    written = spark.read.parquet(snapshot_path)
    summary = geo_cache_summary(written)
    located_count = staged.agg(F.count(F.lit(1))).scalar()
    return summary.withColumn("new", located_count)
