"""Jobs building the warehouse tables: silver, dimensions, fact, and their incremental upkeep.

Jobs that write tables write them under a fresh folder of the session's shared checkpoint
folder and return the table read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfstar.jobs.common import products, promotions, star, transactions
from shelfstar.operators.merge import anti_join
from shelfstar.plans import gold, incremental, silver
from shelfstar.plans.erasure import erase_households
from shelfstar.plans.gold import DimensionSpec
from shelfstar.plans.ingest import BronzeLayout, land_new_runs
from shelfstar.plans.warehouse import Warehouse, with_day_block
from shelfstar.schemas import (
    BRONZE_PRODUCTS,
    BRONZE_PROMOTIONS,
    BRONZE_TRANSACTIONS,
    SALES_FACT_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
)
from shelfstar.session import catalog_prefix, work_dir
from shelfstar.sources.bronze import read_bronze
from shelfstar.sources.catalog import TableStore


def _store(spark: SparkSession, name: str) -> TableStore:
    folder = work_dir(spark, name)
    store = TableStore(spark, folder, prefix=catalog_prefix(folder))
    store.create_layers()
    return store


def _write_dimension(store: TableStore, spec: DimensionSpec, members: DataFrame) -> DataFrame:
    """Create the dimension if absent; otherwise insert only new members after the max key."""
    if store.exists("gold", spec.name):
        grown = gold.extend_dimension(store.read("gold", spec.name), members, spec)
        store.save("gold", spec.name, grown.checkpoint(eager=True))
    else:
        store.save("gold", spec.name, gold.build_dimension(members, spec))
    return store.read("gold", spec.name)


# ----------------------------------------------------------------------------- silver

def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean all landed transaction lines into the silver transactions table (partitioned by
    7-day blocks of day), store what the build found beside it, and read the table back."""
    store, raw, seen = _store(spark, "silver_transactions"), transactions(spark, root), Observation()
    cleaned = with_day_block(silver.silver_transactions(raw, seen=seen))
    store.load_or_merge("silver", "silver_transactions", cleaned, TRANSACTION_KEY_COLUMNS,
                        ["day_block"])
    built = store.read("silver", "silver_transactions").select(*SILVER_TRANSACTION_COLUMNS)
    store.save("silver", "silver_transactions_report",
               silver.build_report(raw, built, silver.transaction_filters(), seen))
    return built


def transactions_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the landed lines that cleaning drops or strips of a value, in a table of their own, so
    that they can be repaired at the source."""
    store = _store(spark, "transactions_quarantine")
    store.save("silver", "transactions_quarantine", silver.faulty_lines(transactions(spark, root)))
    return store.read("silver", "transactions_quarantine")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean all product snapshots into one current row per UPC, store what the build found beside the
    table, and read it back."""
    store, raw = _store(spark, "silver_products"), products(spark, root)
    store.load_or_merge("silver", "silver_products", silver.silver_products(raw), ["upc"])
    built = store.read("silver", "silver_products")
    store.save("silver", "silver_products_report", silver.build_report(raw, built))
    return built


def silver_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Clean all landed promotions into one row per (upc, store, week), store what the build found beside
    the table, and read it back."""
    store, raw, seen = _store(spark, "silver_promotions"), promotions(spark, root), Observation()
    store.load_or_merge("silver", "silver_promotions", silver.silver_promotions(raw, seen),
                        ["upc", "store", "week"], ["week"])
    built = store.read("silver", "silver_promotions").select(
        "upc", "store", "week", "feature_desc", "display_desc", "geography")
    store.save("silver", "silver_promotions_report", silver.build_report(raw, built, seen=seen))
    return built


# ------------------------------------------------------------------------- dimensions

def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension over cleaned sales."""
    st = silver.silver_transactions(transactions(spark, root))
    return _write_dimension(_store(spark, "dim_time"), gold.DIM_TIME, gold.time_members(st))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension over cleaned products."""
    sp = silver.silver_products(products(spark, root))
    return _write_dimension(_store(spark, "dim_product"), gold.DIM_PRODUCT, gold.product_members(sp))


def dim_household(spark: SparkSession, root: str) -> DataFrame:
    """The household dimension: one member per household id with one geography."""
    st = silver.silver_transactions(transactions(spark, root))
    return _write_dimension(_store(spark, "dim_household"), gold.DIM_HOUSEHOLD,
                            gold.household_members(st))


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension: one member per store id with one geography."""
    st = silver.silver_transactions(transactions(spark, root))
    return _write_dimension(_store(spark, "dim_store"), gold.DIM_STORE, gold.store_members(st))


def dim_trade(spark: SparkSession, root: str) -> DataFrame:
    """The trade (promotion) dimension: one member per (upc, store, week)."""
    spr = silver.silver_promotions(promotions(spark, root))
    return _write_dimension(_store(spark, "dim_trade"), gold.DIM_TRADE, gold.trade_members(spr))


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact over all landed rows, written (upserted on transaction_key) and read
    back."""
    s = star(spark, root)
    store = _store(spark, "sales_fact")
    store.load_or_merge("gold", "sales_fact", s.fact, ["transaction_key"])
    return store.read("gold", "sales_fact").select(*SALES_FACT_COLUMNS)


# ------------------------------------------------------------------------ incremental

def _latest_batch(df: DataFrame) -> str:
    return df.agg(F.max("batch_id")).first()[0]


def new_members(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Households of the latest landed batch that no earlier batch has seen."""
    txn = transactions(spark, root)
    batch = batch or _latest_batch(txn)
    existing = silver.silver_transactions(txn.where(F.col("batch_id") < batch))
    arriving = silver.silver_transactions(txn.where(F.col("batch_id") == batch))
    candidates = gold.household_members(arriving)
    return anti_join(candidates, existing.select("household").distinct(), ["household"])


def surrogate_keys_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Household members numbered batch by batch; existing keys never change."""
    return incremental.household_keys_by_batch(transactions(spark, root))


def dim_product_update(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension kept across snapshots: attributes updated, keys fixed."""
    return incremental.product_dimension_by_snapshot(products(spark, root))


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Landed promotion batches replayed as keyed upserts."""
    return incremental.promotion_upserts(promotions(spark, root))


def silver_transactions_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Landed transaction batches applied to the silver table, each cleaned on its own and
    replacing rows by line key. The first batch creates the table; every later batch is
    applied by one incremental run, which skips batches already applied."""
    txn = transactions(spark, root)
    folder = work_dir(spark, "silver_incremental")
    wh = Warehouse(spark, folder, prefix=catalog_prefix(folder))
    wh.refresh_silver_transactions(txn, upto=_first_batch(txn))
    wh.refresh_silver_transactions(txn)
    return wh.silver_transactions()


def _first_batch(df: DataFrame) -> str:
    return df.agg(F.min("batch_id")).first()[0]


def sales_fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact kept current by two warehouse refreshes: the first landed batch, then
    every later batch (products and promotions landed up to each point), with upserts on
    transaction key and late dimension members resolved."""
    txn, prod, promo = transactions(spark, root), products(spark, root), promotions(spark, root)
    first = _first_batch(txn)
    first_products = prod.where(F.regexp_replace("batch_id", "^full_load_", "") <= first)
    folder = work_dir(spark, "fact_incremental")
    wh = Warehouse(spark, folder, prefix=catalog_prefix(folder))
    wh.refresh(txn.where(F.col("batch_id") <= first), first_products,
               promo.where(F.col("batch_id") <= first))
    wh.refresh(txn, prod, promo)
    return wh.sales_fact()


def _landed_warehouse(spark: SparkSession, root: str, name: str) -> tuple[Warehouse, BronzeLayout]:
    """Land every batch and commit the marks, then build silver, dimensions and fact from them."""
    folder = work_dir(spark, name)
    bronze = BronzeLayout(f"{folder}/bronze")
    land_new_runs(spark, transactions(spark, root), promotions(spark, root), products(spark, root),
                  bronze)
    wh = Warehouse(spark, folder, prefix=catalog_prefix(folder))
    wh.refresh(read_bronze(spark, bronze.transactions, BRONZE_TRANSACTIONS),
               read_bronze(spark, bronze.products, BRONZE_PRODUCTS),
               read_bronze(spark, bronze.promotions, BRONZE_PROMOTIONS))
    return wh, bronze


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A first full refresh from the landed batches; one row count per table."""
    return _landed_warehouse(spark, root, "warehouse")[0].row_counts()


def household_erasure(spark: SparkSession, root: str,
                      households: Sequence[int] | None = None) -> DataFrame:
    """Build a warehouse and erase households (default: the one with the smallest id) from its landed
    lines, silver, dimension and fact; rows before, removed and left for each table."""
    wh, bronze = _landed_warehouse(spark, root, "erasure")
    if households is None:
        smallest = wh.silver_transactions().where("household <> -1").agg(F.min("household")).first()[0]
        households = [] if smallest is None else [smallest]
    asked = spark.createDataFrame([(h,) for h in households], "household bigint")
    return erase_households(wh, bronze.transactions, asked).report
