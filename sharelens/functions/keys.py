"""User keys and device identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharelens.functions.ip import strip_ws


def clean_user_id(col: Column) -> Column:
    """Strip outer whitespace (spaces, tabs, line breaks); empty becomes NULL."""
    return F.nullif(strip_ws(col), F.lit(""))


def user_digest(user: Column) -> Column:
    """64-bit hash of a user id as text, for results that only tell users apart; NULL stays NULL."""
    return F.when(user.isNotNull(), F.hex(F.xxhash64(user)))


def agent_device(agent: Column) -> Column:
    """Device as the user agent text before its first comma; NULL stays NULL."""
    return F.substring_index(agent, ",", 1)


def agent_fingerprint(agent: Column) -> Column:
    """Stable hash of the whole agent text, standing in for a device."""
    return F.md5(agent)
