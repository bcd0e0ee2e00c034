"""Work and memory of reports must not outgrow the tables: lines are computed once and dealt into tasks by count."""

from __future__ import annotations

import glob

from shelfstar import session
from shelfstar.jobs import analytics as reports
from shelfstar.jobs import cleaning, common
from shelfstar.operators import lookups
from shelfstar.plans import analytics, baskets, segments, silver
from shelfstar.sources.bronze import land_batches
from shelfstar.streaming.bronze_stream import first_landings, stream_first_landings


def reads_landed_lines(df):
    return any("txn_lines" in file for file in df.inputFiles())


def test_lines_are_dealt_into_tasks_by_their_number(spark, tiny, monkeypatch):
    landed = common.transactions(spark, tiny)
    whole = silver.silver_transactions(landed)
    monkeypatch.setattr(session, "ROWS_PER_TASK", landed.count() // 20)
    dealt = silver.silver_transactions(landed)
    assert dealt.rdd.getNumPartitions() >= 20
    assert dealt.exceptAll(whole).isEmpty() and whole.exceptAll(dealt).isEmpty()


def test_forecast_numbers_no_members(spark, tiny):
    star = common.star(spark, tiny)
    assert not segments.weekly_sales_forecast(star).isEmpty() and not star._dims


def test_sales_by_promotion_number_no_members(spark, tiny):
    star = common.star(spark, tiny)
    assert analytics.promotion_sales_by_feature_display(star).count() > 1 and not star._dims


def test_promotion_lift_numbers_no_members(spark, tiny):
    star = common.star(spark, tiny)
    assert not analytics.promotion_lift(star).isEmpty() and not star._dims


def test_promotion_halo_numbers_no_members(spark, tiny):
    star = common.star(spark, tiny)
    assert not analytics.promotion_halo(star).isEmpty() and not star._dims


def test_reconciliation_cleans_the_lines_once(spark, tiny):
    report = analytics.fact_reconciliation(common.star(spark, tiny))
    assert not reads_landed_lines(report) and report.where("NOT matches").isEmpty()


def test_brand_switching_cleans_the_lines_once(spark, tiny):
    lines = silver.silver_transactions(common.transactions(spark, tiny))
    report = baskets.brand_switching(lines, silver.silver_products(common.products(spark, tiny)))
    assert not reads_landed_lines(report) and not report.isEmpty()


def test_first_landings_keep_their_state_on_disk(spark, tiny, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    land_batches(common.transactions(spark, tiny), f"{tmp_path}/bronze")
    stream_first_landings(spark, f"{tmp_path}/bronze", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert not first_landings(spark, f"{tmp_path}/out").isEmpty() and spark.conf.get(name) == before
    assert all("RocksDB" in open(file).read() for file in glob.glob(f"{tmp_path}/checkpoint/offsets/[0-9]*"))


def test_repair_parses_the_lines_once(spark, tiny):
    repaired = cleaning.transactions_repair(spark, tiny)
    assert not reads_landed_lines(repaired) and repaired.count() == common.transactions(spark, tiny).count()


def test_star_query_deals_baskets_and_large_dimensions(spark, tiny, monkeypatch):
    whole = reports.star_query(spark, tiny)
    wanted = sorted(map(str, whole.collect()))
    monkeypatch.setattr(session, "ROWS_PER_TASK", common.transactions(spark, tiny).count() // 20)
    monkeypatch.setattr(lookups, "SHIPPED_MEMBERS", 0)
    dealt = reports.star_query(spark, tiny)
    assert sorted(map(str, dealt.collect())) == wanted
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert any("basket" in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines())


def test_missing_keys_are_looked_up_in_large_dimensions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SHIPPED_MEMBERS", 0)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    lines = spark.createDataFrame([("a", 1), ("a", None), (None, None), ("b", 1)], "upc string, week int")
    members = spark.createDataFrame([("a", None, 1), (None, None, 2), ("a", 1, 3)], "upc string, week int, key int")
    found = lookups.lookup(lines, members, ["upc", "week"], "key", rows=20)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("a", 1, 3), ("a", None, 1), (None, None, 2), ("b", 1, None)]))
    assert "hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert lookups.lookup(lines, members, ["upc", "week"], "key", rows=20).rdd.getNumPartitions() == 20
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
