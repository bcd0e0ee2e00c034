"""Silver to gold: five dimensions with dense surrogate keys and the sales fact.

Dimension members come from the silver tables; keys number members 1..N in natural key order
(NULLs last) and never change once given: later runs insert new members after the current
maximum. The fact has one row per transaction key and resolves its five foreign keys with
NULL-safe left joins, so a line whose product or promotion is unknown keeps a NULL key until
the member arrives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.keys import transaction_key
from shelfstar.operators.lookups import lookup
from shelfstar.operators.merge import anti_join
from shelfstar.operators.surrogate import assign_dense_keys
from shelfstar.schemas import MONEY, SALES_FACT_COLUMNS, TRANSACTION_KEY_COLUMNS
from shelfstar.sources.catalog import clustered


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    natural_key: tuple[str, ...]
    key_name: str

    def order(self) -> list[Column]:
        return [F.col(c).asc_nulls_last() for c in self.natural_key]


DIM_TIME = DimensionSpec("dim_time", ("day", "week", "time_of_transaction"), "time_key")
DIM_PRODUCT = DimensionSpec("dim_product", ("upc",), "product_key")
DIM_HOUSEHOLD = DimensionSpec("dim_household", ("household",), "household_key")
DIM_STORE = DimensionSpec("dim_store", ("store",), "store_key")
DIM_TRADE = DimensionSpec("dim_trade", ("upc", "store", "week"), "trade_key")
DIMENSIONS = [DIM_TIME, DIM_PRODUCT, DIM_HOUSEHOLD, DIM_STORE, DIM_TRADE]


# ------------------------------------------------------------------------------ members

def time_members(silver_txn: DataFrame) -> DataFrame:
    return silver_txn.select("day", "week", "time_of_transaction").distinct()


def product_members(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("upc", "product_description", "commodity", "brand",
                                  "product_size", "product_size_standardized")


def _id_with_geography(silver_txn: DataFrame, id_col: str) -> DataFrame:
    """One member per id; an id seen in several geographies keeps the smallest."""
    return silver_txn.groupBy(id_col).agg(F.min("geography").alias("geography"))


def household_members(silver_txn: DataFrame) -> DataFrame:
    return _id_with_geography(silver_txn, "household")


def store_members(silver_txn: DataFrame) -> DataFrame:
    return _id_with_geography(silver_txn, "store")


def trade_members(silver_promotions: DataFrame) -> DataFrame:
    return silver_promotions.select("upc", "store", "week", "feature_desc", "display_desc",
                                    "geography")


# --------------------------------------------------------------------------- dimensions

def build_dimension(members: DataFrame, spec: DimensionSpec, start: int = 0) -> DataFrame:
    """Number members start+1.. in natural key order, NULLs last."""
    return assign_dense_keys(members, spec.order(), spec.key_name, start=start)


def max_key(dim: DataFrame, spec: DimensionSpec) -> int:
    """The largest key in use (0 for an empty dimension); a single scalar."""
    value = dim.agg(F.max(spec.key_name)).first()[0]
    return int(value or 0)


def extend_dimension(existing: DataFrame, candidates: DataFrame, spec: DimensionSpec,
                     update: bool = False) -> DataFrame:
    """Insert members not yet present, numbered after the current maximum key.

    Existing keys never change. With ``update=True`` existing members take the candidates'
    attribute values (the key stays); otherwise the dimension is insert-only.
    """
    keys = list(spec.natural_key)
    fresh = anti_join(candidates, existing, keys)
    keyed = build_dimension(fresh, spec, start=max_key(existing, spec))
    kept = existing
    if update:
        kept = overwrite_attributes(existing, candidates, spec)
    return kept.unionByName(keyed.select(*existing.columns))


def overwrite_attributes(existing: DataFrame, candidates: DataFrame,
                         spec: DimensionSpec) -> DataFrame:
    """Existing members take the attribute values of the candidate with the same natural key
    (candidates are unique per key); keys and unmatched members stay as they are."""
    keys = list(spec.natural_key)
    attrs = [c for c in existing.columns if c not in keys and c != spec.key_name]
    cand = candidates.select(*[F.col(k).alias(f"_ck_{k}") for k in keys],
                             *[F.col(a).alias(f"_new_{a}") for a in attrs],
                             F.lit(True).alias("_matched"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & existing[k].eqNullSafe(cand[f"_ck_{k}"])
    joined = existing.join(cand, cond, "left")
    return joined.select(*[
        existing[c] if c in keys or c == spec.key_name
        else F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(existing[c]).alias(c)
        for c in existing.columns
    ])


# ---------------------------------------------------------------------------------- fact

def summed_lines(silver_txn: DataFrame) -> DataFrame:
    """One row per transaction key, without the key's hash: measures summed, coupon and week the largest."""
    return silver_txn.groupBy(*TRANSACTION_KEY_COLUMNS).agg(
        F.sum("dollar_sales").cast(MONEY).alias("dollar_sales"),
        F.sum("units").cast("int").alias("units"),
        F.max("coupon").alias("coupon"),
        F.max("week").alias("week"),
    )


def fact_grain(silver_txn: DataFrame) -> DataFrame:
    """The summed lines with their transaction key."""
    grain = summed_lines(silver_txn)
    return grain.withColumn("transaction_key", transaction_key(grain.schema))


@dataclass
class Dimensions:
    time: DataFrame
    product: DataFrame
    household: DataFrame
    store: DataFrame
    trade: DataFrame


def resolve_keys(grain: DataFrame, dims: Dimensions, carry: Sequence[str] = (),
                 cluster_by: Sequence[str] = ()) -> DataFrame:
    """Swap the natural keys of summed lines for surrogate keys (NULL-safe left joins; no match gives
    NULL); ``carry`` names extra columns to keep. The transaction key, a long text that does not
    compress, is added after the joins, so none of them moves it, and after the rows have been ``clustered`` by
    ``cluster_by``, if given."""
    out = lookup(grain, dims.time, ["day", "week", "time_of_transaction"], "time_key")
    out = lookup(out, dims.product, ["upc"], "product_key")
    out = lookup(out, dims.household, ["household"], "household_key")
    out = lookup(out, dims.store, ["store"], "store_key")
    out = lookup(out, dims.trade, ["upc", "store", "week"], "trade_key")
    if cluster_by:
        out = clustered(out, cluster_by)
    keyed = out.withColumn("transaction_key", transaction_key(grain.schema))
    return keyed.select(*SALES_FACT_COLUMNS, *carry)


def sales_fact(silver_txn: DataFrame, dims: Dimensions) -> DataFrame:
    return resolve_keys(summed_lines(silver_txn), dims)
