"""Queries with approximate or open results: checked against exact values within their stated
tolerance, or against invariants; and whole-run jobs checked against the queries they wrap."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfstar.jobs import common, ingest, warehouse
from shelfstar.plans import analytics, baskets, segments, silver
from shelfstar.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, tiny):
    return common.star(spark, tiny)


def test_approximate_penetration_within_tolerance(star):
    exact = {r.commodity: r for r in analytics.household_penetration(star).collect()}
    approx = {r.commodity: r for r in analytics.household_penetration(star, approximate=True).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert abs(a.approx_buying_households - e.buying_households) <= 0.05 * e.buying_households
        assert abs(a.approx_total_households - e.total_households) <= 0.05 * e.total_households
        assert abs(a.penetration - e.penetration) <= 0.10 * e.penetration


def test_basket_value_quantiles_within_tolerance(spark, tiny):
    st = silver.silver_transactions(common.transactions(spark, tiny))
    values = defaultdict(dict)
    for r in st.where((F.col("basket") != -1) & F.col("dollar_sales").isNotNull()).collect():
        values[r.store][r.basket] = values[r.store].get(r.basket, 0) + float(r.dollar_sales)
    got = {r.store: r for r in baskets.basket_value_quantiles(st).collect()}
    assert set(got) == set(values)
    for store, per_basket in values.items():
        ordered = sorted(per_basket.values())
        assert got[store].baskets == len(ordered)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = ordered[math.ceil(p * len(ordered)) - 1]
            assert abs(getattr(got[store], col) - exact) <= 0.05 * abs(exact)


def test_household_segments_cover_every_household_once(spark, tiny):
    st = silver.silver_transactions(common.transactions(spark, tiny))
    seg = segments.household_segments(st)
    rows = seg.collect()
    known = st.where(F.col("household") != -1).select("household").distinct().count()
    assert len(rows) == known == len({r.household for r in rows})
    assert all(1 <= s <= 5 for r in rows for s in (r.r_score, r.f_score, r.m_score))
    assert all(r.segment for r in rows)


def test_forecast_starts_after_the_latest_week(star):
    weeks = star.fact_with("time_key").join(star.attributes("time", "time_key", "week"), "time_key")
    last = weeks.agg({"week": "max"}).first()[0]
    by_series = defaultdict(list)
    for r in segments.weekly_sales_forecast(star).collect():
        assert r.forecast_dollar_sales >= 0 and r.forecast_week == last + r.horizon
        by_series[(r.commodity, r.store)].append(r.horizon)
    assert by_series and all(sorted(h) == [1, 2, 3, 4] for h in by_series.values())


def test_basket_size_shares_sum_to_one(spark, tiny):
    st = silver.silver_transactions(common.transactions(spark, tiny))
    totals = defaultdict(float)
    for r in baskets.basket_size_distribution(st).collect():
        totals[(r.store, r.week)] += r.share
    assert all(abs(t - 1.0) < 1e-9 for t in totals.values())


def test_ingest_run_lands_rows_above_the_marks(spark, tiny):
    out = {r.source_table: r for r in ingest.ingest_run(spark, tiny).collect()}
    marks = common.load_marks(spark, tiny)
    first = marks.orderBy("run_id").first()
    txn = common.transactions(spark, tiny)
    day = F.expr("try_cast(trim(day) as bigint)")
    above = txn.where(day > int(first.transactions.last_day))
    assert out["transactions"].rows_landed == above.count()
    assert out["transactions"].previous_mark == first.transactions.last_day
    assert out["transactions"].new_mark == str(max(int(first.transactions.last_day),
                                                    above.agg(F.max(day)).first()[0] or 0))
    assert out["products"].batch_id == "full_load_20990101000000"
    assert out["products"].new_mark == "2099-01-01 00:00:00"


def test_warehouse_refresh_counts_match_queries(spark, tiny):
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, tiny).collect()}
    assert counts["silver_transactions"] == silver.silver_transactions(
        common.transactions(spark, tiny)).count()
    assert counts["sales_fact"] == common.star(spark, tiny).fact.count()
    assert len(counts) == 9


def test_promotion_halo_by_hand(spark):
    # Made-up baskets: A is promoted, B never; X is promoted but not a known product.
    lines = [("A", 1, "4.00"), ("B", 1, "2.00"), ("B", 2, "3.00"), ("X", 3, "1.00"), ("B", 3, "5.00"),
             ("A", -1, "9.00"), ("B", -1, "9.00")]
    sold = spark.createDataFrame(lines, "upc string, basket bigint, sales string").selectExpr(
        "upc", "CAST(sales AS decimal(12,2)) AS dollar_sales", "1 AS units",
        "timestamp_ntz'1970-01-01 09:05:00' AS time_of_transaction", "1 AS geography", "5 AS week",
        "7L AS household", "3L AS store", "basket", "30 AS day", "0 AS coupon")
    known = spark.createDataFrame(
        [("A", "", "pasta", "", "", ""), ("B", "", "syrups", "", "", "")],
        "upc string, product_description string, commodity string, brand string, product_size string, "
        "product_size_standardized string")
    promoted = spark.createDataFrame(
        [("A", 3, 5, "", "", 1), ("X", 3, 5, "", "", 1), ("B", 3, 6, "", "", 1)],
        "upc string, store bigint, week int, feature_desc string, display_desc string, geography int")
    got = [tuple(r) for r in analytics.promotion_halo(Star(sold, known, promoted)).collect()]
    assert got == [("syrups", 2, 2, 2, Decimal("7.00"), 0.7)]


def test_silver_builds_store_what_they_found(spark, tiny):
    raw, seen = common.transactions(spark, tiny), Observation()
    built = silver.silver_transactions(raw, seen=seen)
    stored = built.collect()
    report = {(r.measure, r.item): r.value for r in silver.build_report(
        raw, built, silver.transaction_filters(), seen).collect()}
    audit = {r.step: r.rows_after for r in silver.row_count_audit(raw).collect()}
    assert {k: report["rows", k] for k in ("input", "numeric_upc", "domain", "newest_batch")} == {
        k: v for k, v in audit.items() if k != "dedupe"}
    assert report["rows", "stored"] == audit["dedupe"] == len(stored)
    assert report["nulls", "household"] == raw.where("household IS NULL").count()
    assert warehouse.silver_promotions(spark, tiny).count() > 0
