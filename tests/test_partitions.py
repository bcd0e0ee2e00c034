"""Tables whose partitions are replaced one by one, and refreshes that rely on it."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfstar.jobs import common
from shelfstar.plans import silver
from shelfstar.plans.warehouse import Warehouse
from shelfstar.schemas import BRONZE_PROMOTIONS
from shelfstar.sources.catalog import TableStore
from shelfstar.streaming.bronze_stream import refresh_silver_from_stream


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_partitions_are_replaced_dropped_and_found_again(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "t_parts_")
    store.create_layers()
    table = lambda *rows: spark.createDataFrame(rows, "v string, week int")
    store.save("silver", "sold", table(("a", 1), ("b", 2), ("c", None), ("d", 4)), ["week"])
    before = store.read("silver", "sold").where("week = 4").inputFiles()
    store.replace_partitions("silver", "sold", table(("x", 2), ("y", 5), ("z", None)), ["week"],
                             [(1,), (2,), (5,), (None,), (9,)])
    want = [("d", 4), ("x", 2), ("y", 5), ("z", None)]
    assert rows_of(store.read("silver", "sold")) == want
    assert store.read("silver", "sold").where("week = 4").inputFiles() == before
    store.replace_partitions("silver", "sold", table().limit(0), ["week"], [(4,)])
    assert rows_of(store.read("silver", "sold")) == want[1:]
    again = TableStore(spark, str(tmp_path), "t_parts_again_")
    assert again.exists("silver", "sold") and rows_of(again.read("silver", "sold")) == want[1:]
    again.save("silver", "sold", table(("new", 5)), ["week"])
    assert rows_of(again.read("silver", "sold")) == [("new", 5)]


def test_a_stop_between_partitions_leaves_each_old_or_new(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path), "t_stop_")
    store.create_layers()
    table = lambda *rows: spark.createDataFrame(rows, "v string, week int")
    store.save("silver", "sold", table(("a", 1), ("b", 2)), ["week"])
    point = store._point

    def stop_after_one(name, folders):
        point(name, dict(list(folders.items())[:1]))
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_point", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        store.replace_partitions("silver", "sold", table(("x", 1), ("y", 2)), ["week"], [(1,), (2,)])
    assert rows_of(store.read("silver", "sold")) == [("b", 2), ("x", 1)]


def test_hash_keys_are_stored_compressed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "t_packed_")
    store.create_layers()
    keyed = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(1).alias("week"))

    def bytes_a_key():
        files = [pq.ParquetFile(f.removeprefix("file:")).metadata.row_group(0).column(0)
                 for f in store.read("gold", "keyed").inputFiles()]
        return sum(f.total_compressed_size for f in files) / 20_000

    store.save("gold", "keyed", keyed, ["week"])
    assert bytes_a_key() < 45  # of 64 letters
    store.replace_partitions("gold", "keyed", keyed, ["week"], [(1,)])
    assert bytes_a_key() < 45


def test_an_older_batch_that_comes_late_changes_no_newer_line(spark, tiny, tmp_path):
    txn, *others = common.transactions(spark, tiny), common.products(spark, tiny), common.promotions(spark, tiny)
    line = txn.where("household IS NOT NULL AND coupon IS NOT NULL AND upc RLIKE '^[0-9]+$' "
                     "AND geography IN (1, 2)").limit(1).drop("batch_id")
    landed = lambda batch, **changed: line.withColumns(
        {"units": F.lit(3), "batch_id": F.lit(batch)} | {c: F.lit(v) for c, v in changed.items()})
    wh = Warehouse(spark, str(tmp_path), "t_older_")
    newer = landed("20300101")
    wh.refresh(newer, *others)
    wh.refresh(newer.unionByName(landed("20200101", units=9)).unionByName(
        landed("20200101", units=4, household="987654321")), *others)
    assert sorted(r[0] for r in wh.sales_fact().select("units").collect()) == [3, 4]
    assert wh.sales_fact().where("length(transaction_key) = 64 AND household_key IS NOT NULL").count() == 2


def test_a_withdrawn_promotion_leaves_silver(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "t_withdrawn_")
    wh.store.create_layers()
    promo = lambda *rows: spark.createDataFrame(
        [(u, "3", w, "Front Page", "End Cap", g, b) for u, w, g, b in rows], BRONZE_PROMOTIONS)
    wh.apply_promotions(promo(("1111111111", 5, 1, "b1"), ("1111111111", 6, 1, "b1")))
    weeks = lambda: rows_of(wh.store.read("silver", "silver_promotions").select("upc", "week"))
    # An invalid geography withdraws the only promotion of a week: alone, then beside other weeks.
    wh.apply_promotions(promo(("1111111111", 5, 3, "b2")))
    assert weeks() == [("1111111111", 6)]
    wh.apply_promotions(promo(("1111111111", 6, 3, "b3"), ("2222222222", 7, 2, "b3")))
    assert weeks() == [("2222222222", 7)]


def test_files_of_one_batch_may_arrive_in_two_runs(spark, tiny, tmp_path):
    txn = common.transactions(spark, tiny)
    first = txn.agg(F.min("batch_id")).first()[0]
    batch = txn.where(F.col("batch_id") == first).withColumn("part", F.crc32("upc") % 2)
    wh = Warehouse(spark, f"{tmp_path}/wh", "t_two_runs_")
    for part in (0, 1):
        (batch.where(F.coalesce("part", F.lit(0)) == part).drop("part").write.mode("append")
         .partitionBy("batch_id").parquet(f"{tmp_path}/bronze"))
        refresh_silver_from_stream(spark, f"{tmp_path}/bronze", wh, f"{tmp_path}/checkpoint")
    want = silver.silver_transactions(batch.drop("part"), mean_by=("batch_id",))
    assert rows_of(wh.silver_transactions()) == rows_of(want)


def test_a_refresh_reads_old_lines_only_for_late_members(spark, tiny, tmp_path, monkeypatch):
    tables = common.transactions(spark, tiny), common.products(spark, tiny), common.promotions(
        spark, tiny)
    wh = Warehouse(spark, str(tmp_path), "t_late_")
    wh.refresh(*tables)
    members = wh.store.read("gold", "dim_household")
    files, count = len(members.inputFiles()), members.count()
    line = tables[0].where("household IS NOT NULL AND coupon IS NOT NULL AND upc RLIKE '^[0-9]+$' "
                           "AND geography IN (1, 2)").limit(1)
    new = line.withColumn("household", F.lit("987654321")).withColumn("batch_id", F.lit("29990101"))
    asked = []
    late = wh._late_lines
    monkeypatch.setattr(wh, "_late_lines", lambda *a: asked.append(late(*a)) or asked[-1])
    wh.refresh(tables[0].unionByName(new), *tables[1:])
    assert asked == [[]]  # no product or promotion came, so no waiting line was looked for
    grown = wh.store.read("gold", "dim_household")
    assert grown.count() == count + 1 and len(grown.inputFiles()) == files + 1
    assert grown.agg(F.max("household_key")).first()[0] == grown.count()
