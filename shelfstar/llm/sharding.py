"""Contiguous shards of near-equal size, from global prefix sums of byte sizes.

Documents are ordered by id over range partitions. The total of each partition (one small row)
gives every partition the sum of all before it, so each document knows how many bytes precede it
without any task seeing more than its own partition. Cutting that running sum at equal targets
gives the shards. Only ids, sizes and checksums are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, store

#: Bytes that a record takes beside its text.
RECORD_BYTES = 16


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0).

    A document belongs to the shard in which its middle byte falls, so a shard differs from the
    mean by one document at most. Order is by id, nulls first, then size and checksum; repeated rows
    stay, next to each other. A null text has no bytes and checksum 0.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return place_in_shards(sized, shards)


def place_in_shards(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows of ``doc_id``, ``size`` (above 0) and ``text_crc32``."""
    order = ["doc_id", "size", "text_crc32"]
    # Written once: the ranges come from a sample and must be the same for totals and documents.
    ranged = store(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                   "shard-sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
             .select("part", F.sum("bytes").over(Window.partitionBy()).alias("total"),
                     *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                       for c in ("bytes", "rows")]))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.select("*", F.sum("size").over(within).alias("through"),
                            F.count("*").over(within).alias("row"))
              .join(F.broadcast(parts), "part"))
    middle = 2 * (F.col("bytes_before") + F.col("through")) - F.col("size")
    # Whole-number division: a rounded quotient would put the last documents in a shard too many.
    sharded = placed.select(
        *order, (F.col("rows_before") + F.col("row")).alias("row"),
        F.call_function("div", middle.cast("decimal(38,0)") * shards, 2 * F.col("total"))
        .cast("int").alias("shard"))
    first = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (sharded.join(F.broadcast(first), "shard")
            .select(*order, "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def forty_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard_by_size(read_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
