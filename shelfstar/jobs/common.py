"""Shared plumbing of the jobs: reading the landed tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.plans.star import Star, build_star
from shelfstar.plans.warehouse import maintained_warehouse
from shelfstar.sources.bronze import read_landed


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "txn_lines")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "product_lookup")


def promotions(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "promo_lookup")


def load_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "load_marks")


def star(spark: SparkSession, root: str) -> Star:
    """The star schema of ``root``: that of its maintained warehouse where there is one, else built from
    all landed rows."""
    warehouse = maintained_warehouse(spark, root)
    if warehouse.store.exists("gold", "sales_fact"):
        return warehouse.star()
    return build_star(transactions(spark, root), products(spark, root), promotions(spark, root))
