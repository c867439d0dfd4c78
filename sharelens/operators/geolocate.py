"""Longest-prefix match of addresses against a table of CIDR networks.

A range condition alone would plan as a nested-loop join, so every lookup is
turned into equality joins instead:

1. each network becomes a key ``(family, prefix_len, masked_hi, masked_lo)``;
2. each *distinct* address is expanded once per prefix length that actually
   occurs in the network table for its family (a handful in practice, at most
   33 for IPv4 and 129 for IPv6), masked to that length;
3. the expanded addresses equi-join the networks, and the match with the
   longest prefix wins per address.

The expansion's small side is the set of distinct (family, prefix_len) pairs,
whose size is bounded by the address widths, so it is always broadcast.  The
network table itself is joined by Spark's size-based strategy: a small table
is broadcast, a large one is shuffled on the full key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.ip import high_mask, ip_family, ip_high, ip_low, low_mask

LOCATION_FIELDS = ["network", "country", "city", "lat", "lon"]


def network_keys(blocks: DataFrame) -> DataFrame:
    """Parse ``network`` CIDR text into join keys; malformed networks are dropped."""
    addr_text = F.substring_index(F.col("network"), "/", 1)
    plen_text = F.substring_index(F.col("network"), "/", -1)
    parsed = blocks.select(
        *[F.col(c) for c in LOCATION_FIELDS],
        ip_family(addr_text).alias("_family"),
        ip_high(addr_text).alias("_hi"),
        ip_low(addr_text).alias("_lo"),
        plen_text.try_cast("int").alias("_plen"),
    )
    width = F.when(F.col("_family") == 4, F.lit(32)).otherwise(F.lit(128))
    valid = (F.col("_family").isNotNull() & F.col("network").contains("/")
             & F.col("_plen").between(0, 128) & (F.col("_plen") <= width))
    return (parsed.filter(valid)
            .select("_family", "_plen",
                    F.col("_hi").bitwiseAND(high_mask(F.col("_family"), F.col("_plen"))).alias("_key_hi"),
                    F.col("_lo").bitwiseAND(low_mask(F.col("_family"), F.col("_plen"))).alias("_key_lo"),
                    *[F.col(c) for c in LOCATION_FIELDS]))


def longest_prefix_match(addresses: DataFrame, ip_col: str, blocks: DataFrame) -> DataFrame:
    """Attach the longest-prefix network's fields to each distinct address.

    Returns one row per distinct ``ip_col`` value with ``network``,
    ``country``, ``city``, ``lat``, ``lon`` (all NULL when nothing matches or
    the text is not an address) and ``matched``.  Callers pass non-NULL
    addresses; a NULL input value comes back as one unmatched row.
    """
    keys = network_keys(blocks)
    prefix_lengths = keys.select(F.col("_family").alias("_pfamily"), "_plen").distinct()

    # No "is not null" filter here: it would be pushed below the distinct into
    # the callers' per-row cleaning.  A NULL address simply never matches.
    distinct_ips = addresses.select(F.col(ip_col).alias("_ip")).distinct()
    parsed = distinct_ips.select("_ip", ip_family(F.col("_ip")).alias("_family"),
                                 ip_high(F.col("_ip")).alias("_hi"), ip_low(F.col("_ip")).alias("_lo"))
    # Null-safe equalities keep the optimizer from inferring "is not null"
    # filters on the parsed address and pushing them, parse and all, below
    # the distinct into the raw scans, where they would run once per log row.
    candidates = (parsed
                  .join(F.broadcast(prefix_lengths), F.col("_family").eqNullSafe(F.col("_pfamily")), "left")
                  .select("_ip", "_family", "_plen",
                          F.col("_hi").bitwiseAND(high_mask(F.col("_family"), F.col("_plen"))).alias("_key_hi"),
                          F.col("_lo").bitwiseAND(low_mask(F.col("_family"), F.col("_plen"))).alias("_key_lo")))
    key_cols = ["_family", "_plen", "_key_hi", "_key_lo"]
    net = keys.select(*[F.col(c).alias("n" + c) for c in key_cols], *[F.col(c) for c in LOCATION_FIELDS])
    match = None
    for c in key_cols:
        cond = F.col(c).eqNullSafe(F.col("n" + c))
        match = cond if match is None else match & cond
    # Left joins keep every distinct address (unparsable ones too), so the
    # address set is read once; it is already partitioned by address, and the
    # broadcast joins keep that, so picking the longest match adds no shuffle.
    hits = candidates.join(net, match, "left")
    matched_len = F.when(F.col("n_plen").isNotNull(), F.col("_plen"))
    best = (hits.groupBy("_ip")
            .agg(F.max_by(F.struct(*[F.col(c) for c in LOCATION_FIELDS]), matched_len).alias("_best"),
                 F.max(matched_len).alias("_best_len")))
    return best.select(F.col("_ip").alias(ip_col),
                       *[F.col(f"_best.{c}").alias(c) for c in LOCATION_FIELDS],
                       F.col("_best_len").isNotNull().alias("matched"))
