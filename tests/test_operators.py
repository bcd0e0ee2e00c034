"""Operator behaviour on small rows built here, including NULLs and repeated keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfstar.operators import cleaning
from shelfstar.operators.dedup import dedup_rows, keep_newest_rows
from shelfstar.operators.lookups import lookup
from shelfstar.operators.merge import upsert
from shelfstar.operators.surrogate import assign_dense_keys
from shelfstar.plans import gold
from shelfstar.plans.reports import relanded_lines_report
from shelfstar.schemas import TXN_SOURCE_COLUMNS


def test_impute_mean_fills_only_nulls(spark):
    df = spark.createDataFrame([("1.00", 1), ("2.01", 2), (None, None), ("$4.61", 5)],
                               "dollar_sales string, units int")
    rows = cleaning.impute_mean(df).collect()
    # mean of parseable amounts (1.00, 2.01) is 1.505 -> 1.51; units mean 8/3 truncates to 2
    assert [(r.dollar_sales, r.units) for r in rows] == [
        (Decimal("1.00"), 1), (Decimal("2.01"), 2), (Decimal("1.51"), 2), (None, 5)]


def test_impute_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "dollar_sales string, units int")
    assert [tuple(r) for r in cleaning.impute_mean(df).collect()] == [(None, None), (None, None)]


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d"), (None, "m")], "k int, v string")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    want = sorted([(1, "a"), (2, "c"), (3, "d"), (None, "m")], key=str)
    assert sorted([tuple(r) for r in once.collect()], key=str) == want
    assert sorted([tuple(r) for r in twice.collect()], key=str) == want


def test_newest_batch_rows_win(spark):
    rows = [("k", "a", "b1"), ("k", "b", "b1"), ("k", "c", "b1"), ("k", "a", "b2"), ("k", "b", "b2"),
            (None, "x", "b1")]
    df = spark.createDataFrame(rows, "key string, line string, batch_id string")
    got = sorted(tuple(r) for r in keep_newest_rows(df, ["key"]).select("key", "line").collect()
                 if r.key)
    assert got == [("k", "a"), ("k", "b")]


def test_dense_keys_match_global_numbering(spark):
    values = [(i % 37 if i % 11 else None, f"u{(i * 7919) % 1000:04d}") for i in range(400)]
    df = spark.createDataFrame(values, "a int, b string").distinct()
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    for parts in (1, 3, 16):
        got = assign_dense_keys(df, order, "key", num_partitions=parts)
        want = df.withColumn("key", F.row_number().over(Window.orderBy(*order)))
        assert {(r.a, r.b): r.key for r in got.collect()} == {
            (r.a, r.b): r.key for r in want.collect()}, parts


def test_extend_dimension_continues_after_max(spark):
    existing = spark.createDataFrame([(10, 1), (30, 2)], "household bigint, household_key bigint")
    existing = existing.withColumn("geography", F.lit(1)).select("household", "geography",
                                                                 "household_key")
    arriving = spark.createDataFrame([(20, 1), (30, 2)], "household bigint, geography int")
    grown = gold.extend_dimension(existing, arriving, gold.DIM_HOUSEHOLD)
    got = {r.household: (r.household_key, r.geography) for r in grown.collect()}
    assert got == {10: (1, 1), 30: (2, 1), 20: (3, 1)}


def test_extend_dimension_with_update_keeps_keys(spark):
    existing = spark.createDataFrame([("A", "old", 1)], "upc string, brand string, product_key bigint")
    arriving = spark.createDataFrame([("A", "new"), ("B", "b")], "upc string, brand string")
    grown = gold.extend_dimension(existing, arriving, gold.DIM_PRODUCT, update=True)
    assert sorted(tuple(r) for r in grown.collect()) == [("A", "new", 1), ("B", "b", 2)]


def test_fact_sums_lines_of_one_key(spark):
    rows = [("0000000001", Decimal("1.00"), 1, None, 1, 5, 1, 1, 9, 3, 0),
            ("0000000001", Decimal("2.50"), 2, None, 1, 5, 1, 1, 9, 3, 1)]
    schema = ("upc string, dollar_sales decimal(12,2), units int, time_of_transaction timestamp_ntz, "
              "geography int, week int, household bigint, store bigint, basket bigint, day int, "
              "coupon int")
    grain = gold.fact_grain(spark.createDataFrame(rows, schema)).collect()
    assert len(grain) == 1
    assert (grain[0].dollar_sales, grain[0].units, grain[0].coupon) == (Decimal("3.50"), 3, 1)


def test_known_upc_in_new_week_is_new_trade_member(spark):
    promos = spark.createDataFrame(
        [("0000000001", 1, 1, "a", "b", 1), ("0000000001", 1, 2, "a", "b", 1)],
        "upc string, store bigint, week int, feature_desc string, display_desc string, geography int")
    dim = gold.build_dimension(gold.trade_members(promos), gold.DIM_TRADE)
    assert sorted((r.week, r.trade_key) for r in dim.collect()) == [(1, 1), (2, 2)]


def planned(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_small_dimensions_are_shipped_instead_of_shuffling_the_lines(spark):
    members = spark.createDataFrame([(1, 10), (None, 11)], "store long, store_key long").checkpoint()
    lines = spark.createDataFrame([(1,), (None,), (2,)], "store long").checkpoint()
    found = lookup(lines, members, ["store"], "store_key")
    assert "BroadcastHashJoin" in planned(found)
    assert {tuple(r) for r in found.collect()} == {(1, 10), (None, 11), (2, None)}


def test_means_per_batch_do_not_gather_a_batch_in_one_task(spark):
    lines = spark.createDataFrame([("1.00", 1, "a"), (None, None, "a"), (None, 2, "b")],
                                  "dollar_sales string, units int, batch_id string").checkpoint()
    filled = cleaning.impute_mean(lines, by=["batch_id"])
    assert "BroadcastHashJoin" in planned(filled)
    assert sorted((r["batch_id"], str(r["dollar_sales"]), r["units"]) for r in filled.collect()) == [
        ("a", "1.00", 1), ("a", "1.00", 1), ("b", "None", 2)]


def shuffled_after(df) -> list[str]:
    """What the plan does before each of its shuffles, the last shuffle first."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1:]


def test_repeated_lines_are_found_after_one_shuffle_without_sorting_whole_files(spark):
    rows = [(*["x"] * len(TXN_SOURCE_COLUMNS), batch) for batch in ("b1", "b2", "b2")]
    lines = spark.createDataFrame(rows, [*TXN_SOURCE_COLUMNS, "batch_id"]).checkpoint()
    newest = dedup_rows(lines, TXN_SOURCE_COLUMNS)
    assert ["Aggregate" in before for before in shuffled_after(newest)] == [False]
    assert [r["batch_id"] for r in newest.collect()] == ["b2"]
    report = relanded_lines_report(lines)
    assert len(shuffled_after(report)) == 2  # by line, then the totals by batch
    assert sorted(map(tuple, report.collect())) == [("b1", 1, 0, 0), ("b2", 2, 2, 1)]
