"""Previous-row lookups that split heavy keys into time buckets.

``lag`` over ``Window.partitionBy(user)`` sends all of one user's rows to a
single task; one shared account can hold a large share of a log.  Here the
window is partitioned by ``(key, bucket)`` where the bucket is derived from
the leading sort column (e.g. the UTC day), so a heavy user's rows spread
over many tasks.  The first row of each bucket takes its predecessor from
the last row of the key's previous non-empty bucket, found with a second,
tiny window over one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order_cols: list[str], values: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the key's previous row.

    Rows are ordered by ``order_cols`` ascending with NULLs last; ``bucket``
    must be non-decreasing in that order (a truncation of the first column).
    The first row of each key gets NULLs.
    """
    ordering = [F.col(c).asc_nulls_last() for c in order_cols]
    w_in = Window.partitionBy(key, "_bucket").orderBy(*ordering)
    w_all = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    # Dealt out before the payload is added, so that no value is moved twice.
    staged = (df.withColumn("_bucket", bucket).repartition(key, "_bucket")
              .withColumn("_payload", payload)
              .withColumn("_rn", F.row_number().over(w_in))
              .withColumn("_prev", F.lag("_payload", 1).over(w_in))
              .withColumn("_last", F.last("_payload").over(w_all)))
    w_bucket = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last())
    firsts = (staged.filter(F.col("_rn") == 1)
              .withColumn("_prev", F.lag("_last", 1).over(w_bucket)))
    rest = staged.filter(F.col("_rn") > 1)
    out = rest.unionByName(firsts)
    return out.select(*df.columns, *[F.col(f"_prev.{v}").alias(prefix + v) for v in values])


def with_earlier(df: DataFrame, key: str, order_cols: list[str], values: dict[str, tuple[str, Column]],
                 bucket: Column, later: bool = False) -> DataFrame:
    """Add aggregates over all earlier rows of the same key (or all later ones).

    ``values`` maps a new column to ``(kind, column)`` with kind ``sum``, ``min`` or ``max``.
    Rows of a key must differ in ``order_cols`` (ascending, NULLs last), and ``bucket`` must not
    decrease in that order.  Each bucket is windowed on its own; what lies in other buckets comes
    from one row per bucket.  ``df`` is read twice, so pass a written one.  Without such rows,
    sums are 0 and the others NULL.
    """
    combine = {"sum": lambda near, far: F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0)),
               "min": F.least, "max": F.greatest}
    order = [F.col(c).desc_nulls_first() if later else F.col(c).asc_nulls_last() for c in order_cols]
    by_bucket = F.col("_bucket").desc_nulls_first() if later else F.col("_bucket").asc_nulls_last()
    near = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy(key).orderBy(by_bucket).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_bucket", bucket)
    totals = (rows.groupBy(key, "_bucket").agg(*[getattr(F, kind)(c).alias("_" + n) for n, (kind, c) in values.items()])
              .select(key, "_bucket", *[getattr(F, kind)("_" + n).over(far).alias("_" + n) for n, (kind, _) in values.items()]))
    return rows.join(totals, [key, "_bucket"]).select(*df.columns, *[
        combine[kind](getattr(F, kind)(c).over(near), F.col("_" + n)).alias(n) for n, (kind, c) in values.items()])
