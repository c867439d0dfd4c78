"""Column profile of stored tables: type, rows and NULLs per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: table, column, simple type name, row count, NULL count.

    A single aggregation scans the table once; NaN and empty text are values.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    exprs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(df.schema.fields)]
    agg = df.agg(*exprs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("nulls"))
               for i, f in enumerate(df.schema.fields)]
    return (agg.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("_c"))
            .select(F.lit(name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
                    F.col("_c.data_type").alias("data_type"), "rows", F.col("_c.nulls").alias("nulls")))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, stacked."""
    out = None
    for name, df in tables.items():
        p = profile_table(name, df)
        out = p if out is None else out.unionByName(p)
    return out
