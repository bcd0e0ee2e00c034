"""Jobs answering business questions over the star schema of a landed source folder.

Each job takes the session and the folder holding the landed tables (``txn_lines``,
``product_lookup``, ``promo_lookup``), builds the star and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.jobs.common import star
from shelfstar.plans import analytics, shelves


def household_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of all known households that bought each commodity at least once."""
    return analytics.household_penetration(star(spark, root))


def approx_household_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Household penetration per commodity from HyperLogLog distinct counts."""
    return analytics.household_penetration(star(spark, root), approximate=True)


def coupon_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Coupon use per commodity, and units and sales per line with and without a coupon."""
    return analytics.coupon_effectiveness(star(spark, root))


def brand_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Per commodity and brand, the share of buyers giving it at least half their spend."""
    return analytics.brand_loyalty(star(spark, root), threshold=0.5)


def commodity_cross_shopping(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of commodities, the share of one's buyers who also buy the other."""
    return analytics.commodity_cross_shopping(star(spark, root))


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales per commodity with the change from the previous week with sales."""
    return analytics.sales_trend(star(spark, root))


def promotion_sales_by_feature_display(spark: SparkSession, root: str) -> DataFrame:
    """Sales by promotion feature and display; unpromoted lines in their own group."""
    return analytics.promotion_sales_by_feature_display(star(spark, root))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per commodity, average units per line with and without an in-store promotion."""
    return analytics.promotion_lift(star(spark, root))


def promotion_halo(spark: SparkSession, root: str) -> DataFrame:
    """Per commodity, what unpromoted products sell in baskets that also hold a promoted one."""
    return analytics.promotion_halo(star(spark, root))


def store_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales, baskets and shoppers per store."""
    return analytics.store_weekly_sales(star(spark, root))


def top_products_by_commodity(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products by dollar sales in each commodity."""
    return analytics.top_products(star(spark, root), k=10)


def time_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales per commodity by hour of day, with each hour's share."""
    return analytics.time_of_day_profile(star(spark, root))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales by geography, commodity and brand with subtotals and a grand total."""
    return analytics.sales_rollup(star(spark, root))


def price_per_ounce(spark: SparkSession, root: str) -> DataFrame:
    """Average price per ounce per commodity and brand."""
    return analytics.price_per_ounce(star(spark, root))


def star_query(spark: SparkSession, root: str) -> DataFrame:
    """Sales by promotion feature and display and product commodity, as an example of an
    aggregate over chosen dimension attributes that joins only the dimensions it needs."""
    return analytics.star_query(
        star(spark, root), by=["commodity", "feature_desc", "display_desc"],
        measures=["lines", "dollar_sales", "units", "coupon_lines", "baskets"])


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per week, whether the fact carries exactly the cleaned lines' amounts and units."""
    return analytics.fact_reconciliation(star(spark, root))


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign keys found no member, per foreign key."""
    return analytics.orphan_fact_keys(star(spark, root))


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per product, how units sold respond to its regular price within the same store."""
    return shelves.price_elasticity(star(spark, root))


def suspected_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Products that a store stopped selling for longer than chance explains, and the units missed."""
    return shelves.suspected_stockouts(star(spark, root).silver_transactions)
