"""Jobs applying single cleaning operators and quality checks to the landed tables.

They let a data team inspect each cleaning rule on real landed rows: what a rule keeps, drops
or rewrites, and which values it maps to what.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.keys import transaction_key
from shelfstar.functions.parsing import pad_upc, parse_hhmm
from shelfstar.functions.sizes import size_in_ounces, size_label
from shelfstar.functions.text import fix_description, normalize_label
from shelfstar.jobs.common import products, promotions, transactions
from shelfstar.operators import cleaning, dedup, quality
from shelfstar.plans import repair, silver
from shelfstar.schemas import TRANSACTION_KEY_COLUMNS, TXN_SOURCE_COLUMNS


# ---------------------------------------------------------------------- value mappings

def parse_hhmm_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw clock text (NULL included) and the time of day it reads as."""
    raw = transactions(spark, root).select(F.col("time_of_transaction").alias("time_text")).distinct()
    return raw.select("time_text", parse_hhmm("time_text").alias("time_of_transaction"))


def pad_upc_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct promotion product code and the code with lost leading zeros restored."""
    raw = (promotions(spark, root).where(F.col("upc").isNotNull())
           .select(F.col("upc").alias("upc_text")).distinct())
    return raw.select("upc_text", pad_upc("upc_text").alias("upc"))


def normalize_promo_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct promotion feature or display label and its normalised form."""
    p = promotions(spark, root)
    texts = (p.select(F.col("feature_desc").alias("raw_text"))
             .unionByName(p.select(F.col("display_desc").alias("raw_text")))
             .where(F.col("raw_text").isNotNull()).distinct())
    return texts.select("raw_text", normalize_label("raw_text").alias("normalized"))


def fix_description_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct product description and its corrected spelling."""
    d = (products(spark, root).where(F.col("product_description").isNotNull())
         .select("product_description").distinct())
    return d.select("product_description",
                    fix_description("product_description").alias("fixed_description"))


def clean_size_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw package size (NULL included) and its first-stage cleaned label."""
    s = products(spark, root).select("product_size").distinct()
    return s.select("product_size", size_label("product_size").alias("size_label"))


def size_to_ounces(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw package size (NULL included) and its size in ounces."""
    s = products(spark, root).select("product_size").distinct()
    return s.select("product_size",
                    size_in_ounces(size_label("product_size")).alias("product_size_standardized"))


# ------------------------------------------------------------------- row-level operators

def enforce_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction lines cast to the silver types; unreadable values become NULL."""
    return cleaning.enforce_transaction_types(transactions(spark, root))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with missing amounts and quantities filled by the column means."""
    return cleaning.impute_mean(transactions(spark, root))


def fill_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with missing household, store and basket ids set to the sentinel."""
    return cleaning.fill_sentinel(transactions(spark, root))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Product rows with missing attributes given their default labels."""
    return cleaning.fill_defaults(products(spark, root))


def filter_numeric_upc(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose product code reads as a number."""
    return cleaning.filter_numeric_key(transactions(spark, root))


def filter_domain(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with a known coupon flag and a valid geography."""
    return cleaning.filter_domain(transactions(spark, root))


def filter_week_range(spark: SparkSession, root: str) -> DataFrame:
    """Promotion rows with week in 1-104 and geography in 1-2."""
    return cleaning.filter_range(promotions(spark, root))


def whitelist_commodity(spark: SparkSession, root: str) -> DataFrame:
    """Product rows with commodities outside the known categories set to 'Unknown'."""
    return cleaning.whitelist_category(products(spark, root))


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct transaction lines, each with its newest landing batch."""
    return dedup.dedup_rows(transactions(spark, root), TXN_SOURCE_COLUMNS)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One raw product row per UPC: the newest snapshot's, with a fixed tie-break."""
    return silver.latest_products(products(spark, root))


def transaction_hash_key(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned line's identifying columns and its SHA-256 transaction key."""
    st = silver.silver_transactions(transactions(spark, root)).select(*TRANSACTION_KEY_COLUMNS)
    return st.withColumn("transaction_key", transaction_key(st.schema))


# ------------------------------------------------------------------------------ quality

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the landed transaction lines, with an any-missing flag."""
    return quality.null_profile(transactions(spark, root))


def lookup_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the landed product and promotion lookups."""
    return (quality.null_profile_long(products(spark, root), "product_lookup")
            .unionByName(quality.null_profile_long(promotions(spark, root), "promo_lookup")))


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, after and removed at each step of the silver transactions build."""
    return silver.row_count_audit(transactions(spark, root))


def key_length_check(spark: SparkSession, root: str) -> DataFrame:
    """Product codes not ten characters long in the cleaned lookups."""
    return (quality.key_length_check(silver.silver_products(products(spark, root)), "silver_products")
            .unionByName(quality.key_length_check(
                silver.silver_promotions(promotions(spark, root)), "silver_promotions")))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five cleaned products in code order."""
    return quality.preview(silver.silver_products(products(spark, root)),
                           [F.col("upc").asc_nulls_last()], 5)


def distinct_value_sample(spark: SparkSession, root: str) -> DataFrame:
    """A few distinct values of key cleaned product attributes."""
    return quality.distinct_sample(silver.silver_products(products(spark, root)),
                                   ["commodity", "brand", "product_size_standardized"], 5)


def transactions_repair(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines with the values put back that their text or their basket still tells."""
    return repair.repaired_lines(transactions(spark, root), silver.silver_products(products(spark, root)))
