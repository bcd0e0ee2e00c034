"""Dense surrogate keys without funnelling a dimension through one task.

A global ``row_number()`` over an unpartitioned window moves every member to a single task.
Instead the members are range-partitioned on the natural key order and sorted within each
partition; each row gets its partition index and position from
``monotonically_increasing_id``; the table of per-partition counts (one row per partition, so
its size is bounded by the partition count) gives each partition its starting offset.

The tagged rows are checkpointed to the shared checkpoint folder before counting, so the counts
and the numbered rows come from the same materialised partitioning even if a task or an executor
is lost and recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.session import checkpoint_root, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_dense_keys(df: DataFrame, order: Sequence[Column], key_name: str, start: int = 0,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows start+1 .. start+N without gaps in ``order``.

    ``order`` must be a total order over the rows (natural keys are unique in a dimension).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    tagged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    key = (F.lit(start).cast("bigint") + F.col("_start") + local + F.lit(1)).alias(key_name)
    return numbered.select(*df.columns, key)
