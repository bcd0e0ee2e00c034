"""Bronze landing, scans, marks and streams: exact round trips and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfstar.jobs import common
from shelfstar.plans import silver
from shelfstar.plans.warehouse import Warehouse
from shelfstar.schemas import BRONZE_TRANSACTIONS, TXN_SOURCE_COLUMNS
from shelfstar.sources import bronze
from shelfstar.streaming import bronze_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_a_batch_again_replaces_it(spark, tiny):
    txn = common.transactions(spark, tiny)
    path = tempfile.mkdtemp(prefix="bronze-") + "/t"
    bronze.land_batches(txn, path)
    bronze.land_batches(txn.where(F.col("batch_id") == txn.agg(F.max("batch_id")).first()[0]), path)
    assert _rows(bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS)) == _rows(txn)


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up rows for the test: text with commas, quotes, spaces and accents, empty and NULL.
    rows = [("12,34", ' "q" ', 1, "905", 1, 2, "7", "3", "9", "10", True, "b1"),
            ("Élan ", "", None, None, None, None, None, None, None, None, None, "b1"),
            ("0012", "4.50", 2, "1200", 2, 3, "8", "1", "10", "11", False, "b2")]
    df = spark.createDataFrame(rows, BRONZE_TRANSACTIONS)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    bronze.land_csv_batches(df, path)
    back = bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS, fmt="csv").select(*df.columns)
    want = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                       if t == "string" else F.col(c) for c, t in df.dtypes])
    assert _rows(back) == _rows(want)


def test_tasks_share_a_large_csv_batch(spark, tiny):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    lines = common.transactions(spark, tiny).withColumn("batch_id", F.substring("batch_id", 1, 2))
    one = lines.unionByName(lines).unionByName(lines)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    spark.conf.set(size, "50k")
    try:
        bronze.land_csv_batches(one, path)
    finally:
        spark.conf.unset(size)
    back = bronze.read_bronze(spark, path, BRONZE_TRANSACTIONS, fmt="csv")
    assert len(back.inputFiles()) > 1 and back.count() == one.count()
    assert back.select("basket", "upc").exceptAll(one.selectExpr("nullif(basket, '')", "nullif(upc, '')")).isEmpty()


def _land_in_two_steps(spark, txn, path):
    batches = sorted(r[0] for r in txn.select("batch_id").distinct().collect())
    cut = batches[len(batches) // 2]
    return [txn.where(F.col("batch_id") <= cut), txn.where(F.col("batch_id") > cut)]


def test_streams_survive_a_restart(spark, tiny):
    txn = common.transactions(spark, tiny)
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/bronze"
    wh = Warehouse(spark, f"{base}/wh", prefix="t_stream_")
    for part in _land_in_two_steps(spark, txn, src):
        bronze.land_batches(part, src)
        bronze_stream.refresh_silver_from_stream(spark, src, wh, f"{base}/ck1")
        bronze_stream.stream_store_week_sales(spark, src, f"{base}/sw", f"{base}/ck2")
        bronze_stream.stream_first_landings(spark, src, f"{base}/fl", f"{base}/ck3")
    # A run with no new files changes nothing.
    bronze_stream.stream_first_landings(spark, src, f"{base}/fl", f"{base}/ck3")

    assert _rows(wh.silver_transactions()) == _rows(
        silver.silver_transactions(txn, mean_by=("batch_id",)))

    firsts = bronze_stream.first_landings(spark, f"{base}/fl")
    want = txn.groupBy(*TXN_SOURCE_COLUMNS).agg(F.min("batch_id").alias("first_batch_id"))
    assert _rows(firsts) == _rows(want)

    lines = bronze_stream.valid_lines(txn).dropDuplicates(["line"])
    want_totals = bronze_stream.store_week_totals(lines)
    assert _rows(spark.read.parquet(f"{base}/sw")) == _rows(want_totals)


def test_tables_are_found_again_by_a_new_catalog(spark, tiny):
    from shelfstar.sources.catalog import TableStore
    root = tempfile.mkdtemp(prefix="store-")
    first = TableStore(spark, root, prefix="t_first_")
    first.create_layers()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first.save("silver", "things", df)
    first.upsert("silver", "things", spark.createDataFrame([(2, "c")], "k int, v string"), ["k"])
    # Another store over the same folder, with catalog names this session has never seen.
    again = TableStore(spark, root, prefix="t_again_")
    assert again.exists("silver", "things")
    assert sorted(tuple(r) for r in again.read("silver", "things").collect()) == [(1, "a"), (2, "c")]


def test_a_large_batch_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "uuid() AS code", "'b' AS batch_id")
        bronze.land_batches(rows, str(tmp_path / "landed"))
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "landed" / "batch_id=b").glob("*.parquet"))) > 1
