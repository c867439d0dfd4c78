"""Where do users register from?  Coordinates, centroid and a density grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions.ip import strip_ws

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col) -> F.Column:
    """Trimmed decimal text to a finite double; words, NaN, infinities and empty text give NULL."""
    text = strip_ws(col)
    value = F.when(text.rlike(DECIMAL_RE), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def registration_coordinates(users: DataFrame) -> DataFrame:
    """Users whose registration latitude and longitude both parse as finite numbers."""
    return (users.select("user_id",
                         parse_decimal(F.col("registration_lat")).alias("registration_lat"),
                         parse_decimal(F.col("registration_lng")).alias("registration_lng"))
            .filter(F.col("registration_lat").isNotNull() & F.col("registration_lng").isNotNull()))


def registration_centroid(coords: DataFrame) -> DataFrame:
    """Plain arithmetic mean of registration coordinates (not a spherical mean)."""
    return coords.agg(F.count(F.lit(1)).alias("users"),
                      F.avg("registration_lat").alias("mean_lat"),
                      F.avg("registration_lng").alias("mean_lng"))


def registration_density(coords: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Registrations per grid cell of ``cell_deg`` degrees."""
    return (coords.groupBy(F.floor(F.col("registration_lat") / cell_deg).cast("long").alias("cell_lat"),
                           F.floor(F.col("registration_lng") / cell_deg).cast("long").alias("cell_lng"))
            .agg(F.count(F.lit(1)).alias("registrations")))
