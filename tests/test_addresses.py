"""Address normalization, public IPv4 test and longest-prefix lookup on hand-made rows."""

import ipaddress

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sharelens.functions.ip import is_public_ipv4, normalize_ip, trimmed_public_part
from sharelens.operators.geolocate import longest_prefix_match

NORMALIZE_CASES = [
    ("8.8.8.8|10.0.0.1", "8.8.8.8", True),
    (" 8.8.8.8:443 ", "8.8.8.8", True),
    ("8.8.8.8 |10.0.0.1", "8.8.8.8 ", False),
    ("NULL", None, False),
    ("none", None, False),
    ("", None, False),
    ("null|10.0.0.1", "null", False),
    ("|10.0.0.1", None, False),
    ("::ffff:1.2.3.4", None, False),
    ("2001:db8::1", "2001:db8::1", False),
    ("100.64.0.1", "100.64.0.1", False),
    ("08.8.8.8", "08.8.8.8", False),
    ("256.1.1.1", "256.1.1.1", False),
    ("192.0.0.9", "192.0.0.9", True),
    ("192.0.0.8", "192.0.0.8", False),
    ("224.0.0.1", "224.0.0.1", True),
    ("\t1.1.1.1\n", "1.1.1.1", True),
]


def test_normalize_and_public(spark):
    df = spark.createDataFrame([(c[0],) for c in NORMALIZE_CASES], "ip string")
    out = df.select("ip", normalize_ip(F.col("ip")).alias("n")).select(
        "ip", "n", is_public_ipv4(F.col("n")).alias("p")).collect()
    got = {r.ip: (r.n, r.p) for r in out}
    for raw, norm, public in NORMALIZE_CASES:
        assert got[raw] == (norm, public), raw


def test_trimmed_public_part(spark):
    df = spark.createDataFrame([(" 1.2.3.4 |x",), ("|10.0.0.1",), (None,), ("5.6.7.8",)], "ip string")
    got = [r[0] for r in df.select(trimmed_public_part(F.col("ip"))).collect()]
    assert got == ["1.2.3.4", None, None, "5.6.7.8"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=40))
def test_public_ipv4_agrees_with_python(spark, values):
    texts = [str(ipaddress.IPv4Address(v)) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = {r.ip: r.p for r in df.select("ip", is_public_ipv4(F.col("ip")).alias("p")).collect()}
    for t in texts:
        a = ipaddress.IPv4Address(t)
        expected = a.is_global or a.is_multicast and not a.is_private and int(a) < (240 << 24)
        if a in ipaddress.ip_network("192.0.0.0/24"):
            expected = t in ("192.0.0.9", "192.0.0.10")
        assert got[t] == expected, t


BLOCKS = [
    ("20.0.0.0/8", "XA", "Alpha", 1.0, 2.0),
    ("20.1.0.0/16", "XB", None, None, None),
    ("2001:db8::/32", "XC", "Gamma", 3.0, 4.0),
    ("20.1.2.0/24", "XD", "Delta", 5.0, 6.0),
]


def test_longest_prefix(spark):
    blocks = spark.createDataFrame(BLOCKS, "network string, country string, city string, lat double, lon double")
    addrs = ["20.1.2.3", "20.1.3.3", "20.2.0.0", "2001:DB8::1", "2001:db8:0:0:0:0:0:2", "21.0.0.0",
             "20.1.2.3:443", "junk", "::ffff:20.1.2.3"]
    df = spark.createDataFrame([(a,) for a in addrs], "ip string")
    got = {r.ip: (r.country, r.matched) for r in longest_prefix_match(df, "ip", blocks).collect()}
    assert got["20.1.2.3"] == ("XD", True)
    assert got["20.1.3.3"] == ("XB", True)
    assert got["20.2.0.0"] == ("XA", True)
    assert got["2001:DB8::1"] == ("XC", True)
    assert got["2001:db8:0:0:0:0:0:2"] == ("XC", True)
    for miss in ("21.0.0.0", "20.1.2.3:443", "junk", "::ffff:20.1.2.3"):
        assert got[miss] == (None, False), miss


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(min_value=0, max_value=2**32 - 1), st.integers(min_value=0, max_value=32)),
                min_size=1, max_size=12))
def test_longest_prefix_brute_force(spark, values, nets):
    blocks, seen = [], set()
    for i, (v, plen) in enumerate(nets):
        net = ipaddress.IPv4Network((v, plen), strict=False)
        if str(net) in seen:
            continue
        seen.add(str(net))
        blocks.append((str(net), f"C{i}", None, float(i), None))
    bdf = spark.createDataFrame(blocks, "network string, country string, city string, lat double, lon double")
    texts = sorted({str(ipaddress.IPv4Address(v)) for v in values})
    got = {r.ip: r.country for r in longest_prefix_match(
        spark.createDataFrame([(t,) for t in texts], "ip string"), "ip", bdf).collect()}
    for t in texts:
        a = ipaddress.IPv4Address(t)
        best = None
        for net, country, _, _, _ in blocks:
            n = ipaddress.IPv4Network(net)
            if a in n and (best is None or n.prefixlen > best[0]):
                best = (n.prefixlen, country)
        assert got[t] == (best[1] if best else None), t
