"""Spark results compared with independent DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from shelfstar.jobs import baskets, cleaning, common, reports
from shelfstar.plans import duckdb_sql as sql
from shelfstar.plans import silver


@pytest.fixture(scope="module")
def star(spark, sf):
    return common.star(spark, sf)


def test_silver_transactions(spark, sf):
    assert_same_rows(silver.silver_transactions(common.transactions(spark, sf)),
                     sql.SILVER_TRANSACTIONS_SQL, sf)


def test_silver_products(spark, sf):
    assert_same_rows(silver.silver_products(common.products(spark, sf)), sql.SILVER_PRODUCTS_SQL, sf)


def test_silver_promotions(spark, sf):
    assert_same_rows(silver.silver_promotions(common.promotions(spark, sf)),
                     sql.SILVER_PROMOTIONS_SQL, sf)


def test_size_to_ounces(spark, sf):
    assert_same_rows(cleaning.size_to_ounces(spark, sf), sql.SIZE_TO_OUNCES_SQL, sf)


def test_dimensions(star, sf):
    assert_same_rows(star.dims.time, sql.DIM_TIME_SQL, sf)
    assert_same_rows(star.dims.household, sql.DIM_HOUSEHOLD_SQL, sf)
    assert_same_rows(star.dims.trade, sql.DIM_TRADE_SQL, sf)


def test_sales_fact(star, sf):
    assert_same_rows(star.fact, sql.SALES_FACT_SQL, sf)


def test_fact_keys_unique_and_totals_reconcile(star):
    fact = star.fact
    assert fact.count() == fact.select("transaction_key").distinct().count()
    s = star.silver_transactions.agg(F.sum("dollar_sales"), F.sum("units")).first()
    f = fact.agg(F.sum("dollar_sales"), F.sum("units")).first()
    assert tuple(s) == tuple(f)


def test_household_penetration(star, sf):
    from shelfstar.plans import analytics as a
    assert_same_rows(a.household_penetration(star), sql.HOUSEHOLD_PENETRATION_SQL, sf)


def test_coupon_effectiveness(star, sf):
    from shelfstar.plans import analytics as a
    assert_same_rows(a.coupon_effectiveness(star), sql.COUPON_EFFECTIVENESS_SQL, sf)


def test_store_weekly_sales(star, sf):
    from shelfstar.plans import analytics as a
    assert_same_rows(a.store_weekly_sales(star), sql.STORE_WEEKLY_SALES_SQL, sf)


def test_basket_and_household_reports(spark, sf):
    assert_same_rows(baskets.basket_summary(spark, sf), sql.BASKET_SUMMARY_SQL, sf)
    assert_same_rows(baskets.household_spend_profile(spark, sf), sql.HOUSEHOLD_SPEND_PROFILE_SQL, sf)


def test_landing_reports(spark, sf):
    assert_same_rows(cleaning.dedup_rows(spark, sf), sql.DEDUP_ROWS_SQL, sf)
    assert_same_rows(cleaning.parse_hhmm_values(spark, sf), sql.PARSE_HHMM_SQL, sf)
    assert_same_rows(reports.relanded_lines_report(spark, sf), sql.RELANDED_LINES_REPORT_SQL, sf)
    assert_same_rows(reports.late_arrival_report(spark, sf), sql.LATE_ARRIVAL_REPORT_SQL, sf)


STAR_REPORTS = {
    "brand_loyalty": lambda a, s: a.brand_loyalty(s),
    "commodity_cross_shopping": lambda a, s: a.commodity_cross_shopping(s),
    "sales_trend": lambda a, s: a.sales_trend(s),
    "promotion_sales_by_feature_display": lambda a, s: a.promotion_sales_by_feature_display(s),
    "promotion_lift": lambda a, s: a.promotion_lift(s),
    "promotion_halo": lambda a, s: a.promotion_halo(s),
    "top_products_by_commodity": lambda a, s: a.top_products(s),
    "time_of_day_profile": lambda a, s: a.time_of_day_profile(s),
    "sales_rollup": lambda a, s: a.sales_rollup(s),
    "price_per_ounce": lambda a, s: a.price_per_ounce(s),
    "fact_reconciliation": lambda a, s: a.fact_reconciliation(s),
    "orphan_fact_keys": lambda a, s: a.orphan_fact_keys(s),
}


@pytest.mark.parametrize("name", sorted(STAR_REPORTS))
def test_star_reports(star, sf, name):
    from shelfstar.plans import analytics as a
    assert_same_rows(STAR_REPORTS[name](a, star), sql.CHECKS[name], sf)


def test_dim_product(star, sf):
    assert_same_rows(star.dim("product"), sql.DIM_PRODUCT_SQL, sf)


@pytest.mark.parametrize("name", ["household_cohort_retention", "household_geography_conflicts",
                                  "repeat_purchase_rate"])
def test_household_reports(spark, sf, name):
    assert_same_rows(getattr(baskets, name)(spark, sf), sql.CHECKS[name], sf)


SIMPLE_JOBS = {
    "filter_week_range": cleaning.filter_week_range,
    "whitelist_commodity": cleaning.whitelist_commodity,
    "filter_domain": cleaning.filter_domain,
    "filter_numeric_upc": cleaning.filter_numeric_upc,
    "fill_defaults": cleaning.fill_defaults,
    "fill_sentinel": cleaning.fill_sentinel,
    "pad_upc": cleaning.pad_upc_values,
    "normalize_promo_text": cleaning.normalize_promo_text,
    "fix_description_spelling": cleaning.fix_description_spelling,
    "clean_size_label": cleaning.clean_size_label,
    "enforce_types": cleaning.enforce_types,
    "impute_mean": cleaning.impute_mean,
    "null_profile": cleaning.null_profile,
    "lookup_null_profile": cleaning.lookup_null_profile,
    "key_length_check": cleaning.key_length_check,
    "preview_rows": cleaning.preview_rows,
    "distinct_value_sample": cleaning.distinct_value_sample,
    "dedup_by_key": cleaning.dedup_by_key,
    "transaction_hash_key": cleaning.transaction_hash_key,
}


@pytest.mark.parametrize("name", sorted(SIMPLE_JOBS))
def test_operator_jobs(spark, sf, name):
    assert_same_rows(SIMPLE_JOBS[name](spark, sf), sql.CHECKS[name], sf)


def test_star_query(star, sf):
    from shelfstar.plans import analytics as a
    got = a.star_query(star, by=["commodity", "feature_desc", "display_desc"],
                       measures=["lines", "dollar_sales", "units", "coupon_lines", "baskets"])
    assert_same_rows(got, sql.STAR_QUERY_SQL, sf)
