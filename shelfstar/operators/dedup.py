"""Deduplication operators.

``dedup_rows`` deals the rows by their columns first: few are copies, and combining them before the
shuffle would sort every scanned file whole, which compressed files make large.
``keep_first_by_key`` is a ``row_number() = 1`` filter, which Spark plans with a partial
per-partition group limit ahead of the shuffle; it serves keys whose copies are bounded by the
number of landed batches. ``keep_newest_rows`` keeps every row of a key's newest batch with one
shuffle on the key; later steps clustered on a superset of the key reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame, columns: Sequence[str], batch: str = "batch_id") -> DataFrame:
    """One row per distinct combination of ``columns`` (NULL equals NULL), with the greatest
    ``batch`` among its copies."""
    return df.repartition(*columns).groupBy(*columns).agg(F.max(batch).alias(batch)).select(*columns, batch)


def keep_first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key (NULL is one key) under ``order``, which must break ties."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_first(batch: str, tie_break: Sequence[str]) -> list[Column]:
    """Order: greatest batch first, then the tie-break columns ascending with NULLs last."""
    return [F.col(batch).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]


def keep_newest_rows(df: DataFrame, keys: Sequence[str], batch: str = "batch_id") -> DataFrame:
    """All rows of each key's greatest batch (NULL-safe keys); older batches' rows are dropped.

    One shuffle on the key: the maximum is a window over each key's rows, and a later step
    clustered on a superset of the key (collapsing identical rows) reuses the partitioning.
    Meant for keys that identify one item, such as a transaction line (day, time, store,
    household, basket, product), whose rows are the copies of that item landed by different
    batches; a hot product, store, household or batch spreads over many such keys.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn("_newest", F.max(batch).over(w))
            .where(F.col(batch) == F.col("_newest")).drop("_newest"))
