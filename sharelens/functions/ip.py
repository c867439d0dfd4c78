"""Column expressions for IP address text.

Logs store ``ip_address`` as ``public`` or ``public|internal`` and the text
is dirty (ports, padding, null words, IPv6).  Each detector uses one of a few
readings of that field, so each reading is a separate, JVM-side expression:

* :func:`public_part` - text before the first ``|``, as stored;
* :func:`trimmed_public_part` - the same with outer whitespace removed;
* :func:`normalize_ip` - the cleaning used for the location cache;
* :func:`ip_family`, :func:`ip_high`, :func:`ip_low` - the numeric form used
  by prefix joins (IPv6 as two signed 64-bit halves, IPv4 in the low half).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE = "|"

# Characters removed from both ends of keys and addresses: space, tab,
# line feed, carriage return, form feed, vertical tab.
_WHITESPACE = " \t\n\r\f\x0b"

# One decimal IPv4 octet 0-255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

_HEX = r"[0-9a-f]{1,4}"
IPV6_FULL_RE = rf"^({_HEX}:){{7}}{_HEX}\z"
IPV6_COMPRESSED_RE = rf"^(({_HEX}:){{0,6}}{_HEX})?::(({_HEX}:){{0,6}}{_HEX})?\z"

# Global unicast (2000::/3) without the documentation network 2001:db8::/32.
GLOBAL_IPV6_RE = r"^(?!2001:0?db8:)[23][0-9a-f]{3}:"

# IPv4 networks that are not globally reachable, as (first, last) addresses:
# 0/8, 10/8, 100.64/10, 127/8, 169.254/16, 172.16/12, 192.0.0/24 (but .9 and
# .10 are global), 192.0.2/24, 192.168/16, 198.18/15, 198.51.100/24,
# 203.0.113/24 and 240/4.  Multicast (224/4) counts as global.
NON_GLOBAL_IPV4 = [
    ("0.0.0.0", "0.255.255.255"),
    ("10.0.0.0", "10.255.255.255"),
    ("100.64.0.0", "100.127.255.255"),
    ("127.0.0.0", "127.255.255.255"),
    ("169.254.0.0", "169.254.255.255"),
    ("172.16.0.0", "172.31.255.255"),
    ("192.0.0.0", "192.0.0.8"),
    ("192.0.0.11", "192.0.0.255"),
    ("192.0.2.0", "192.0.2.255"),
    ("192.168.0.0", "192.168.255.255"),
    ("198.18.0.0", "198.19.255.255"),
    ("198.51.100.0", "198.51.100.255"),
    ("203.0.113.0", "203.0.113.255"),
    ("240.0.0.0", "255.255.255.255"),
]


def ipv4_text_to_int(text: str) -> int:
    """Dotted quad to an integer, for constants written in the code."""
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs, line breaks, form feeds and vertical tabs.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    much cheaper per row than a regular expression.
    """
    return F.btrim(col, F.lit(_WHITESPACE))


def public_part(col: Column) -> Column:
    """Text before the first ``|``; the whole text when there is none; NULL stays NULL."""
    return F.substring_index(col, PIPE, 1)


def internal_part(col: Column) -> Column:
    """Text after the first ``|``; NULL when there is no pipe."""
    return F.when(col.contains(PIPE), F.substring(col, F.instr(col, PIPE) + 1, 1 << 30))


def has_internal(col: Column) -> Column:
    """True when the address field carries an internal part; NULL counts as false."""
    return F.coalesce(col.contains(PIPE), F.lit(False))


def trimmed_public_part(col: Column) -> Column:
    """Public part with outer whitespace removed; empty text becomes NULL."""
    return F.nullif(strip_ws(public_part(col)), F.lit(""))


def normalize_ip(col: Column) -> Column:
    """Cache normalization of a raw address field.

    Strip; empty, ``null`` or ``none`` in any case give NULL; keep the text
    before the first ``|`` (not stripped again); when it then holds a ``:``
    and exactly three ``.``, keep the text before the first ``:`` (an IPv4
    address with a port); empty gives NULL.
    """
    stripped = strip_ws(col)
    lowered = F.lower(stripped)
    before_pipe = public_part(stripped)
    dots = F.length(before_pipe) - F.length(F.regexp_replace(before_pipe, r"\.", ""))
    no_port = F.when(before_pipe.contains(":") & (dots == 3),
                     F.substring_index(before_pipe, ":", 1)).otherwise(before_pipe)
    return F.when((stripped == "") | lowered.isin("null", "none"), F.lit(None).cast("string")) \
        .otherwise(F.nullif(no_port, F.lit("")))


def ipv4_value(col: Column) -> Column:
    """Strict dotted-quad text to its 32-bit value as a long; NULL when malformed."""
    parts = F.split(col, r"\.")
    value = (F.shiftleft(F.get(parts, 0).try_cast("long"), 24)
             + F.shiftleft(F.get(parts, 1).try_cast("long"), 16)
             + F.shiftleft(F.get(parts, 2).try_cast("long"), 8)
             + F.get(parts, 3).try_cast("long"))
    return F.when(col.rlike(IPV4_RE), value)


def is_global_ipv4_value(value: Column) -> Column:
    """True when a 32-bit IPv4 value lies outside every non-global range; NULL stays NULL."""
    private = F.lit(False)
    for first, last in NON_GLOBAL_IPV4:
        private = private | value.between(ipv4_text_to_int(first), ipv4_text_to_int(last))
    return ~private


def is_public_ipv4(col: Column) -> Column:
    """Well-formed IPv4 outside the non-global ranges; false for NULL, IPv6 and junk.

    For wide inputs prefer :func:`with_public_ipv4`, which parses the text once.
    """
    return F.coalesce(is_global_ipv4_value(ipv4_value(col)), F.lit(False))


def with_public_ipv4(df, text_col: str, out_col: str = "public_ipv4"):
    """Add ``out_col``: whether ``text_col`` is a public IPv4 address.

    The dotted quad is parsed into its own column first, so the range tests
    read a plain long instead of repeating the parse.
    """
    parsed = df.withColumn("_ipv4_value", ipv4_value(F.col(text_col)))
    return parsed.withColumn(out_col, F.coalesce(is_global_ipv4_value(F.col("_ipv4_value")), F.lit(False))) \
        .drop("_ipv4_value")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def public_address(col: Column) -> Column:
    """Public IPv4 or IPv6 address of a raw address field, the same text for the same address.

    Padding, internal parts and ports are dropped and letters lower-cased;
    null words, local and documentation addresses and junk give NULL.
    """
    def public(text: Column) -> Column:
        v4 = _with(ipv4_value(text), lambda value: F.coalesce(is_global_ipv4_value(value), F.lit(False)))
        return F.when(v4 | (text.rlike(GLOBAL_IPV6_RE) & _is_ipv6(text)), text)

    return _with(_with(public_part(col), lambda part: F.lower(normalize_ip(part))), public)


def _ipv6_groups(text: Column) -> Column:
    """Eight hex groups of a lower-case IPv6 text, ``::`` expanded."""
    has_gap = text.contains("::")
    head_text = F.substring_index(text, "::", 1)
    tail_text = F.when(has_gap, F.substring(text, F.instr(text, "::") + 2, 1 << 30)).otherwise(F.lit(""))
    empty = F.array().cast("array<string>")
    head = F.when(head_text == "", empty).otherwise(F.split(head_text, ":"))
    tail = F.when(tail_text == "", empty).otherwise(F.split(tail_text, ":"))
    return F.concat(head, F.array_repeat(F.lit("0"), F.lit(8) - F.size(head) - F.size(tail)), tail)


def _fold_groups(groups: Column) -> Column:
    """Four 16-bit hex groups folded into one signed 64-bit value."""
    return F.aggregate(groups, F.lit(0).cast("long"),
                       lambda acc, g: _shift_left(acc, F.lit(16)).bitwiseOR(F.conv(g, 16, 10).try_cast("long")))


def _is_ipv6(text: Column) -> Column:
    groups = F.size(F.array_remove(F.split(text, ":"), ""))
    return text.rlike(IPV6_FULL_RE) | (text.rlike(IPV6_COMPRESSED_RE) & (groups <= 7))


def ip_family(col: Column) -> Column:
    """4 for a strict dotted quad, 6 for IPv6 text (``::`` allowed, any case), else NULL.

    Ports, padding, zone suffixes and mixed IPv4-in-IPv6 notation are not
    addresses here.
    """
    return F.when(col.rlike(IPV4_RE), F.lit(4)).when(_is_ipv6(F.lower(col)), F.lit(6))


def ip_high(col: Column) -> Column:
    """Upper 64 bits of an IPv6 address; 0 for IPv4; NULL for other text."""
    text = F.lower(col)
    return (F.when(col.rlike(IPV4_RE), F.lit(0).cast("long"))
            .when(_is_ipv6(text), _fold_groups(F.slice(_ipv6_groups(text), 1, 4))))


def ip_low(col: Column) -> Column:
    """Lower 64 bits of an IPv6 address; the 32-bit value of IPv4; NULL for other text."""
    text = F.lower(col)
    return (F.when(col.rlike(IPV4_RE), ipv4_value(col))
            .when(_is_ipv6(text), _fold_groups(F.slice(_ipv6_groups(text), 5, 4))))


def _shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with a per-row shift count."""
    return F.call_function("shiftleft", value, bits)


def high_mask(family: Column, plen: Column) -> Column:
    """Bit mask for the upper half of a ``plen``-bit prefix (all zero for IPv4)."""
    minus_one = F.lit(-1).cast("long")
    v6 = (F.when(plen >= 64, minus_one)
          .when(plen <= 0, F.lit(0).cast("long"))
          .otherwise(_shift_left(minus_one, F.lit(64) - plen)))
    return F.when(family == 4, F.lit(0).cast("long")).otherwise(v6)


def low_mask(family: Column, plen: Column) -> Column:
    """Bit mask for the lower half (the whole 32-bit value for IPv4) of a ``plen``-bit prefix."""
    minus_one = F.lit(-1).cast("long")
    v4 = F.when(plen <= 0, F.lit(0).cast("long")).otherwise(
        _shift_left(minus_one, F.lit(32) - plen).bitwiseAND(F.lit(0xFFFFFFFF)))
    v6 = (F.when(plen <= 64, F.lit(0).cast("long"))
          .when(plen >= 128, minus_one)
          .otherwise(_shift_left(minus_one, F.lit(128) - plen)))
    return F.when(family == 4, v4).otherwise(v6)


def address_key(col: Column) -> Column:
    """Public address of a raw address field, one text for each address however it is written.

    Global IPv4 addresses are their dotted quad, IPv6 addresses in 2000::/3 are 32 hex
    digits; everything else is NULL.
    """
    def key(text: Column) -> Column:
        v4 = _with(ipv4_value(text), lambda value: F.coalesce(is_global_ipv4_value(value), F.lit(False)))
        v6 = _with(F.struct(ip_high(text).alias("high"), ip_low(text).alias("low")), lambda ip: F.when(
            F.shiftrightunsigned(ip["high"], 61) == 1,
            F.concat(F.lpad(F.hex(ip["high"]), 16, "0"), F.lpad(F.hex(ip["low"]), 16, "0"))))
        return F.when(v4, text).when(text.contains(":"), v6)

    return _with(normalize_ip(col), key)
