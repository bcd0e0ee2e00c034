"""Data quality reports: NULL profiles, key length checks, previews and value samples.

Each report is one aggregate over the table (partial aggregation, one small shuffle) or an
ordered limit (top-k per partition, then a merge), never a collect of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 any_null: str | None = "any_null") -> DataFrame:
    """One row: for each column the number of NULL values (empty strings are not NULL), and a
    flag telling whether any column has one."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    if any_null:
        flag = F.lit(False)
        for c in columns:
            flag = flag | (F.col(c) > 0)
        counts = counts.withColumn(any_null, flag)
    return counts


def null_profile_long(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, null_count)."""
    wide = null_profile(df, any_null=None)
    return wide.unpivot([], list(df.columns), "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_count").cast("bigint").alias("null_count"))


def measures(df: DataFrame, counts: dict[tuple[str, str], Column]) -> DataFrame:
    """Counts taken in one pass over ``df``, as rows of ``measure``, ``item`` and ``value``."""
    found = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(i).alias("item"),
                               c.cast("bigint").alias("value")) for (m, i), c in counts.items()])
    return df.agg(found.alias("found")).select(F.inline("found"))


def key_length_check(df: DataFrame, table_name: str, column: str = "upc",
                     length: int = 10) -> DataFrame:
    """Rows of the table, and non-NULL keys whose length is not ``length``. Reports only."""
    v = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNotNull() & (F.length(v) != length)).alias("bad_length_count"),
    ).select(F.lit(table_name).alias("table_name"), "row_count", "bad_length_count")


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under ``order`` (a top-k: each partition keeps its own k)."""
    return df.orderBy(*order).limit(n)


def distinct_sample(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """For each column, its ``n`` smallest distinct non-NULL values in code-point order."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc())
    return (distinct.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("column_name", "rank", "value"))
