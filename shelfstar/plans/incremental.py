"""Batch-by-batch maintenance, computed for any number of batches in one job.

Applying landed batches one at a time, in ascending batch id order, with insert-only keys or
replace-by-key merges has a closed form that Spark computes in one pass:

* insert-only numbering: a member's key is its position in (first batch it appears in,
  natural key) order; keys of earlier members never change, later ones continue from the max;
* replace by key: the final row of a key is the one of the newest batch holding the key.

The warehouse (``plans.warehouse``) uses the same rules when it applies the batches pending at
each run; these functions give the state after a sequence of batches directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.parsing import pad_upc
from shelfstar.operators.dedup import keep_first_by_key
from shelfstar.operators.surrogate import assign_dense_keys
from shelfstar.plans.silver import silver_products, typed_lines
from shelfstar.schemas import PROMOTION_SOURCE_COLUMNS


def insert_only_keys(members: DataFrame, natural_key: list[str], key_name: str,
                     first_batch: str = "first_batch") -> DataFrame:
    """Number members by (first batch, natural key ascending, NULLs last) from 1."""
    order: list[Column] = [F.col(first_batch).asc()] + [F.col(k).asc_nulls_last()
                                                        for k in natural_key]
    return assign_dense_keys(members, order, key_name)


def household_keys_by_batch(transactions: DataFrame) -> DataFrame:
    """Household members numbered batch by batch, each batch cleaned on its own.

    A household first seen in batch b gets the next keys after the members of earlier batches,
    in ascending household order; its geography is the smallest among its lines in batch b and
    never changes afterwards.
    """
    cleaned = typed_lines(transactions, mean_by=("batch_id",))
    per_batch = cleaned.groupBy("household", "batch_id").agg(F.min("geography").alias("geography"))
    first = per_batch.groupBy("household").agg(
        F.min(F.struct("batch_id", "geography")).alias("_first"))
    members = first.select("household", F.col("_first.geography").alias("geography"),
                           F.col("_first.batch_id").alias("first_batch"))
    return insert_only_keys(members, ["household"], "household_key").select(
        "household", "geography", "household_key")


def product_dimension_by_snapshot(products: DataFrame) -> DataFrame:
    """The product dimension after applying every snapshot in order, with updates.

    Attributes equal the current cleaned products; a product's key is fixed by the snapshot in
    which its UPC first appeared (then UPC text order within that snapshot).
    """
    padded = products.withColumn("upc", pad_upc(F.col("upc").cast("string")))
    first = padded.groupBy("upc").agg(F.min("batch_id").alias("first_batch"))
    current = silver_products(products)
    members = current.join(first, current["upc"].eqNullSafe(first["upc"]), "inner").select(
        current["*"], first["first_batch"])
    keyed = insert_only_keys(members, ["upc"], "product_key")
    return keyed.drop("first_batch")


def replay_upserts(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The table after applying batches in ascending batch order as keyed upserts, where each
    batch contributes one row per key (the first under ``order``)."""
    return keep_first_by_key(rows, keys, [F.col("batch_id").desc()] + order)


def promotion_upserts(promotions: DataFrame) -> DataFrame:
    """Landed promotion batches replayed as upserts on raw (upc, store, week)."""
    order = [F.col(c).asc_nulls_last() for c in ("feature_desc", "display_desc", "geography")]
    return replay_upserts(promotions, ["upc", "store", "week"], order).select(
        *PROMOTION_SOURCE_COLUMNS, "batch_id")

