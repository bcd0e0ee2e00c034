"""Jobs reporting on the landing zone and on product snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.jobs.common import load_marks, products, transactions
from shelfstar.plans import reports, silver


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch, lines whose day the committed mark already covered."""
    return reports.late_arrival_report(transactions(spark, root), load_marks(spark, root))


def relanded_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch, lines an earlier batch had already landed identically."""
    return reports.relanded_lines_report(transactions(spark, root))


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product's cleaned attributes, with its validity range."""
    return reports.product_history(products(spark, root))


def product_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Products added, removed or changed between consecutive snapshots."""
    return reports.product_snapshot_diff(products(spark, root))


def brand_sales_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Sales per commodity and brand under the labels products carried when sold, and under today's."""
    return reports.brand_sales_as_sold(silver.silver_transactions(transactions(spark, root)),
                                       products(spark, root), load_marks(spark, root))
