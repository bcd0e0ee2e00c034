"""Jobs for the bronze landing zone: extracts, batch landing, scans and high-water marks.

The landed tables stand in for the source system: a source table is a landed table without
its batch id. Landed output goes to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from shelfstar.jobs.common import load_marks, products, promotions, transactions
from shelfstar.plans.ingest import BronzeLayout, ingest_run as run_ingest
from shelfstar.plans.ingest import land_product_snapshot, land_skipped
from shelfstar.schemas import (
    BRONZE_PRODUCTS,
    BRONZE_PROMOTIONS,
    BRONZE_TRANSACTIONS,
    PRODUCT_SOURCE_COLUMNS,
    PROMOTION_SOURCE_COLUMNS,
    TXN_SOURCE_COLUMNS,
)
from shelfstar.session import work_dir
from shelfstar.sources import bronze
from shelfstar.sources.extract import (
    above_mark,
    batch_time_text,
    with_batch,
)
from shelfstar.sources.marks import (
    advance_marks,
    commit_marks,
    committed_documents,
    flatten,
    latest,
)

DEFAULT_BATCH = "20990101000000"


def _marks_row(spark: SparkSession, root: str, run_id: str | None):
    """The committed marks of ``run_id`` (default: the earliest committed run), flat."""
    marks = load_marks(spark, root)
    if run_id is None:
        run_id = marks.agg(F.min("run_id")).first()[0]
    return flatten(marks.where(F.col("run_id") == run_id)).first()


def _mark_value(text: str | None) -> int:
    return int(text) if text is not None and text.strip().lstrip("+-").isdigit() else 0


def transactions_incremental_extract(spark: SparkSession, root: str, mark_run: str | None = None,
                                     batch: str = DEFAULT_BATCH) -> DataFrame:
    """Copy source lines whose day is above the committed day mark into a new bronze batch."""
    mark = _mark_value(_marks_row(spark, root, mark_run)["last_day"])
    source = transactions(spark, root).select(*TXN_SOURCE_COLUMNS)
    path = work_dir(spark, "bronze_transactions")
    bronze.land_batches(with_batch(above_mark(source, "day", mark, cursor_is_text=True), batch), path)
    return bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS).where(F.col("batch_id") == batch)


def transactions_backfill(spark: SparkSession, root: str, mark_run: str | None = None,
                          batch: str = DEFAULT_BATCH) -> DataFrame:
    """Land the source lines that the runs up to ``mark_run`` skipped: those that arrived after their day
    was committed, or have no readable day."""
    run = mark_run or load_marks(spark, root).agg(F.min("run_id")).first()[0]
    lines = transactions(spark, root)
    path = work_dir(spark, "bronze_backfill")
    land_skipped(lines.select(*TXN_SOURCE_COLUMNS), lines.where(F.col("batch_id") <= run),
                 _mark_value(_marks_row(spark, root, run)["last_day"]), path, batch)
    return bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS).where(F.col("batch_id") == batch)


def promotions_incremental_extract(spark: SparkSession, root: str, mark_run: str | None = None,
                                   batch: str = DEFAULT_BATCH) -> DataFrame:
    """Copy source promotions whose week is above the committed week mark into a new batch."""
    mark = _mark_value(_marks_row(spark, root, mark_run)["last_week"])
    source = promotions(spark, root).select(*PROMOTION_SOURCE_COLUMNS)
    path = work_dir(spark, "bronze_promotions")
    bronze.land_batches(with_batch(above_mark(source, "week", mark), batch), path)
    return bronze.read_bronze(spark, path, BRONZE_PROMOTIONS).where(F.col("batch_id") == batch)


def _product_snapshot_source(spark: SparkSession, root: str) -> DataFrame:
    p = products(spark, root)
    newest = p.agg(F.max("batch_id")).first()[0]
    return p.where(F.col("batch_id") == newest).select(*PRODUCT_SOURCE_COLUMNS)


def products_full_extract(spark: SparkSession, root: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Snapshot the whole source product table into a new bronze batch, with no cursor, and record
    the load start as the products mark."""
    layout = BronzeLayout(work_dir(spark, "bronze_products"))
    land_product_snapshot(_product_snapshot_source(spark, root), watermark_read(spark, root), layout,
                          batch)
    return bronze.read_bronze(spark, layout.products, BRONZE_PRODUCTS)


def watermark_read(spark: SparkSession, root: str) -> DataFrame:
    """The three committed high-water marks, from the latest committed marks document."""
    return flatten(latest(load_marks(spark, root)))


def watermark_advance(spark: SparkSession, root: str, mark_run: str | None = None,
                      batch: str = "20260112021411") -> DataFrame:
    """The next marks after landing ``batch``: never below the previous marks."""
    prev = _marks_row(spark, root, mark_run)
    prev_df = spark.createDataFrame([tuple(prev)], "last_day string, last_full_load string, "
                                                   "last_week string")
    txn = transactions(spark, root).where(F.col("batch_id") == batch)
    promo = promotions(spark, root).where(F.col("batch_id") == batch)
    return advance_marks(prev_df, txn, promo, batch_time_text(batch))


def watermark_commit(spark: SparkSession, root: str) -> DataFrame:
    """Commit the latest marks as the nested marks document and read the document back."""
    marks = load_marks(spark, root)
    latest_run = marks.agg(F.max("run_id")).first()[0]
    path = work_dir(spark, "marks")
    commit_marks(spark, flatten(marks.where(F.col("run_id") == latest_run)), path, latest_run)
    return latest(committed_documents(spark, path))


def bronze_batch_write(spark: SparkSession, root: str) -> DataFrame:
    """Land every transaction line under its batch's partition and read the folder back."""
    path = work_dir(spark, "bronze_batches")
    bronze.land_batches(transactions(spark, root), path)
    return bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS)


def bronze_dated_write(spark: SparkSession, root: str) -> DataFrame:
    """Land promotion rows in folders by year, month and day of their run's trigger time."""
    path = work_dir(spark, "bronze_dated")
    bronze.land_dated(promotions(spark, root), path)
    schema = (StructType(list(BRONZE_PROMOTIONS.fields)).add("landed_year", IntegerType())
              .add("landed_month", IntegerType()).add("landed_day", IntegerType()))
    return spark.read.schema(schema).parquet(path)


def bronze_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transaction batch as one table with the declared bronze schema."""
    return bronze.read_bronze(spark, f"{root.rstrip('/')}/txn_lines.parquet", BRONZE_TRANSACTIONS)


def csv_bronze_scan(spark: SparkSession, root: str) -> DataFrame:
    """Transaction batches delivered as CSV (landed here from the Parquet batches), read
    through the declared schema."""
    path = work_dir(spark, "bronze_csv")
    bronze.land_csv_batches(transactions(spark, root), path)
    return bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS, fmt="csv")


def ingest_run(spark: SparkSession, root: str, mark_run: str | None = None,
               batch: str = DEFAULT_BATCH) -> DataFrame:
    """One bronze run from the committed marks of ``mark_run``: three copies, three landed
    batches, marks advanced and committed."""
    layout = BronzeLayout(work_dir(spark, "ingest"))
    prev = _marks_row(spark, root, mark_run)
    prev_df = spark.createDataFrame([tuple(prev)], "last_day string, last_full_load string, "
                                                   "last_week string")
    marks = load_marks(spark, root)
    run = mark_run or marks.agg(F.min("run_id")).first()[0]
    commit_marks(spark, prev_df, layout.marks, run)
    return run_ingest(spark, transactions(spark, root).select(*TXN_SOURCE_COLUMNS),
                      promotions(spark, root).select(*PROMOTION_SOURCE_COLUMNS),
                      _product_snapshot_source(spark, root), layout, batch)

