"""Prices, stockouts, labels over time and repaired lines: SQL, and small made-up histories."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows
from shelfstar.jobs import analytics, cleaning, reports
from shelfstar.plans import duckdb_sql as sql
from shelfstar.plans import repair, shelves
from shelfstar.plans import reports as report_plans


@pytest.mark.parametrize("job, statement", [
    (analytics.price_elasticity, sql.PRICE_ELASTICITY_SQL),
    (analytics.suspected_stockouts, sql.SUSPECTED_STOCKOUTS_SQL),
    (reports.brand_sales_as_sold, sql.BRAND_SALES_AS_SOLD_SQL),
    (cleaning.transactions_repair, sql.TRANSACTIONS_REPAIR_SQL)])
def test_reports_match_sql(spark, sf, job, statement):
    assert_same_rows(job(spark, sf), statement, sf)


def test_elasticity_compares_weeks_of_one_store(spark):
    # Made up: in each store quantity falls with the square of the price; store 2 is dear and busy.
    rows = [("a", store, week, units, price * units, 0) for store, week, units, price in [
        (1, 1, 400, 1.0), (1, 2, 100, 2.0), (2, 1, 1600, 4.0), (2, 2, 400, 8.0)]]
    rows += [("b", 1, 1, 5, 5.0, 0), ("b", 1, 2, 6, 6.0, 0),       # one price only
             ("a", 1, 3, 900, 9.0, 1), ("a", 1, 4, 900, 9.0, 0),   # with a coupon; promoted
             ("a", -1, 3, 900, 9.0, 0), ("x", 1, 1, 9, 9.0, 0)]    # no store; no known product

    class Sales:
        silver_products = spark.createDataFrame([("a",), ("b",)], "upc string")
        silver_promotions = spark.createDataFrame([("a", 1, 4)], "upc string, store long, week int")

        @staticmethod
        def sales(*columns):
            return spark.createDataFrame(rows, "upc string, store long, week int, units int, "
                                         "sales double, coupon int").selectExpr(
                "*", "CAST(sales AS decimal(12,2)) AS dollar_sales")

    found = {r["upc"]: tuple(r)[1:] for r in shelves.price_elasticity(Sales).collect()}
    assert found == {"a": (4, 2, -2.0, 0.0), "b": (2, 1, None, None)}


def test_gaps_run_over_open_weeks_only(spark):
    # Made up: the store is closed in week 5; "a" is missing in weeks 4 to 7, then from week 10 on.
    weeks = [w for w in range(1, 13) if w != 5]
    rows = [(1, "b", w, 1) for w in weeks] + [(1, "a", w, 2) for w in (1, 2, 3, 8, 9)]
    lines = spark.createDataFrame(rows + [(-1, "a", 1, 1), (None, "a", 1, 1), (1, "a", None, 1)],
                                  "store long, upc string, week int, units int")
    found = sorted(tuple(r) for r in shelves.suspected_stockouts(lines, max_chance=1.0).collect())
    chance = (1 - 5 / 11) ** 3
    assert [r[:6] for r in found] == [(1, "a", 4, 7, 3, False), (1, "a", 10, 12, 3, True)]
    assert all(math.isclose(r[6], chance) and math.isclose(r[7], 3 * 10 / 8) for r in found)
    assert shelves.suspected_stockouts(lines.where("week > 99")).count() == 0


def test_days_belong_to_the_first_run_that_covers_them(spark):
    marks = spark.createDataFrame([("r1", ("10",)), ("r2", ("7",)), ("r3", ("20",)), ("r4", (None,))],
                                  "run_id string, transactions struct<last_day: string>")
    days = spark.createDataFrame([(3,), (10,), (11,), (21,)], "day int")
    assert {r["day"]: r["run"] for r in report_plans.runs_of_days(days, marks).collect()} == {
        3: "r1", 10: "r1", 11: "r3", 21: "r4"}
    assert {r["run"] for r in report_plans.runs_of_days(days, marks.limit(0)).collect()} == {""}


def test_repairs_by_hand(spark):
    # Made-up damaged lines: upc, amount, household, store, geography, basket
    rows = [("X12#", "$4.61", None, "5", 1, "1"), ("12", "2.00", "7", "5", 9, "1"),
            ("12", "$x", "7", None, 1, "1"), ("X99", "1.00", None, "5", None, None),
            ("12", "1.00", None, "5", 1, "2"), ("12", "1.00", "8", "5", 2, "2"),
            ("#", None, "9", "5", None, "2")]
    raw = spark.createDataFrame(rows, "upc string, dollar_sales string, household string, store string, "
                                "geography int, basket string").selectExpr(
        "upc", "dollar_sales", "1 AS units", "'905' AS time_of_transaction", "geography", "3 AS week",
        "household", "store", "basket", "'20' AS day", "false AS coupon", "'b' AS batch_id")
    known = spark.createDataFrame([("0000000012",)], "upc string")
    found = repair.repaired_lines(raw, known)
    assert found.columns == [*raw.columns, "repaired"]
    got = sorted(found.selectExpr("coalesce(basket, 0)", "upc", "CAST(dollar_sales AS string)",
                                  "coalesce(household, 0)", "store", "coalesce(geography, 0)",
                                  "array_join(repaired, ' ')").collect(), key=str)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, "0000000012", "4.61", 7, 5, 1, "dollar_sales household upc"),
        (1, "12", "2.00", 7, 5, 1, "geography"), (1, "12", None, 7, 5, 1, "store"),
        (0, "X99", "1.00", 0, 5, 0, ""), (2, "12", "1.00", 0, 5, 1, ""),
        (2, "12", "1.00", 8, 5, 2, ""), (2, "#", None, 9, 5, 0, "")]))
