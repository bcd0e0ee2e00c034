"""Keyed merges expressed as joins, for tables stored as plain Parquet.

Keys compare NULL-safely, so a NULL-keyed row is matched (and replaced) like any other instead
of being inserted again on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULL-safe) does not occur in ``right``."""
    r = right.select(*keys).alias("_r")
    l_ = left.alias("_l")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
    return l_.join(r, cond, "left_anti").select(*[F.col(f"_l.{c}").alias(c) for c in left.columns])


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULL-safe) occurs in ``right``."""
    r = right.select(*keys).alias("_r")
    l_ = left.alias("_l")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
    return l_.join(r, cond, "left_semi").select(*[F.col(f"_l.{c}").alias(c) for c in left.columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row whose key occurs in ``source`` by the source rows of that key,
    insert source rows with new keys, and keep the other target rows. Nothing is deleted.

    Applying the same source twice gives the same result.
    """
    kept = anti_join(target, source, keys)
    return kept.unionByName(source.select(*target.columns))


def new_members(candidates: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct candidate rows whose natural key is not yet in ``existing``."""
    return anti_join(candidates.distinct(), existing, keys)
