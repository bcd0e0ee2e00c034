"""Jobs over cleaned transaction lines: baskets, households and product affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.jobs.common import products, transactions
from shelfstar.plans import baskets, silver


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_transactions(transactions(spark, root))


def basket_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per shopping basket."""
    return baskets.basket_summary(_silver(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Baskets by number of lines and distinct products, per store and week."""
    return baskets.basket_size_distribution(_silver(spark, root))


def approx_basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per store."""
    return baskets.basket_value_quantiles(_silver(spark, root))


def household_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Spend, baskets, activity and coupon use per household."""
    return baskets.household_spend_profile(_silver(spark, root))


def household_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of households grouped by their first shopping week."""
    return baskets.household_cohort_retention(_silver(spark, root))


def household_geography_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Households seen in both geographies and the geography the dimension keeps."""
    return baskets.household_geography_conflicts(_silver(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the share of buying households who bought it again in another basket."""
    return baskets.repeat_purchase_rate(_silver(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of up to three products bought together in at least 0.2% of baskets."""
    return baskets.frequent_itemsets(_silver(spark, root), min_support=0.002, max_size=3)


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least ten baskets, with support, confidence, lift."""
    return baskets.product_pair_affinity(_silver(spark, root), min_baskets=10)


def brand_switching(spark: SparkSession, root: str) -> DataFrame:
    """Brand transitions between consecutive baskets of a household within a commodity."""
    return baskets.brand_switching(_silver(spark, root), silver.silver_products(products(spark, root)))
