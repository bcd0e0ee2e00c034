"""Surrogate key lookups: swap natural keys for dimension keys with NULL-safe left joins.

Dimensions are counted first, and those of up to a million members are shipped to every task. Left to
itself, Spark measures a dimension only while it already shuffles the rows to be looked up. Larger
dimensions are joined by a shuffle, in which adaptive execution splits skewed partitions. Given the number of
rows, it has so many tasks that none of them sorts more as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.session import dealt

SHIPPED_MEMBERS = 1_000_000


def shipped(members: DataFrame) -> DataFrame:
    """``members``, marked to be shipped to every task if they are few enough."""
    return F.broadcast(members) if members.count() <= SHIPPED_MEMBERS else members


def lookup(df: DataFrame, dim: DataFrame, keys: Sequence[str], key_name: str,
           dim_keys: Sequence[str] | None = None, rows: int = 0) -> DataFrame:
    """Attach ``dim.key_name`` to each row of ``df`` by NULL-safe equality of ``keys``
    (``dim_keys`` name them in the dimension when they differ). No match gives NULL.

    Only the dimension's key columns are joined; its number of members decides how. ``rows`` tells about how
    many rows ``df`` has.
    """
    dim_keys = list(dim_keys or keys)
    renamed = dim.select(*[F.col(d).alias(f"_k{i}") for i, d in enumerate(dim_keys)],
                         F.col(key_name).alias(f"_{key_name}"))
    if renamed.count() <= SHIPPED_MEMBERS:
        renamed = F.broadcast(renamed)
        cond = F.lit(True)
        for i, k in enumerate(keys):
            cond = cond & df[k].eqNullSafe(renamed[f"_k{i}"])
    else:  # NULLs within structs are equal; the rows follow the members into as many tasks
        names = [f"_k{i}" for i in range(len(keys))]
        members = F.struct(*names)
        renamed = dealt(renamed, [members], rows)
        cond = F.struct(*[df[k].alias(n) for k, n in zip(keys, names)]) == members
    joined = df.join(renamed, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.col(f"_{key_name}").alias(key_name))
