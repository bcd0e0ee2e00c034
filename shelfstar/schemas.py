"""Declared schemas of every layer of the retail warehouse.

Bronze tables keep the source system's loose types (mostly text); silver tables are typed and
cleaned; gold tables form the star schema. Readers always pass these schemas explicitly so a
batch with a missing column reads as NULL instead of failing or being inferred differently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- bronze (as landed)

TXN_SOURCE_COLUMNS = [
    "upc", "dollar_sales", "units", "time_of_transaction", "geography", "week",
    "household", "store", "basket", "day", "coupon",
]

BRONZE_TRANSACTIONS = _schema(
    ("upc", StringType()),
    ("dollar_sales", StringType()),
    ("units", IntegerType()),
    ("time_of_transaction", StringType()),
    ("geography", IntegerType()),
    ("week", IntegerType()),
    ("household", StringType()),
    ("store", StringType()),
    ("basket", StringType()),
    ("day", StringType()),
    ("coupon", BooleanType()),
    ("batch_id", StringType()),
)

PRODUCT_SOURCE_COLUMNS = ["upc", "product_description", "commodity", "brand", "product_size"]

BRONZE_PRODUCTS = _schema(
    ("upc", LongType()),
    ("product_description", StringType()),
    ("commodity", StringType()),
    ("brand", StringType()),
    ("product_size", StringType()),
    ("batch_id", StringType()),
)

PROMOTION_SOURCE_COLUMNS = ["upc", "store", "week", "feature_desc", "display_desc", "geography"]

BRONZE_PROMOTIONS = _schema(
    ("upc", StringType()),
    ("store", StringType()),
    ("week", IntegerType()),
    ("feature_desc", StringType()),
    ("display_desc", StringType()),
    ("geography", IntegerType()),
    ("batch_id", StringType()),
)

MARKS_DOCUMENT = StructType([
    StructField("transactions", StructType([StructField("last_day", StringType(), True)]), True),
    StructField("product_lookup", StructType([StructField("last_full_load", StringType(), True)]), True),
    StructField("promo_lookup", StructType([StructField("last_week", StringType(), True)]), True),
])

LOAD_MARKS = StructType(
    [StructField("run_id", StringType(), True), StructField("committed_at", TimestampType(), True)]
    + list(MARKS_DOCUMENT.fields)
)

# ---------------------------------------------------------------- silver (typed, cleaned)

SILVER_TRANSACTIONS = _schema(
    ("upc", StringType()),
    ("dollar_sales", MONEY),
    ("units", IntegerType()),
    ("time_of_transaction", TimestampNTZType()),
    ("geography", IntegerType()),
    ("week", IntegerType()),
    ("household", LongType()),
    ("store", LongType()),
    ("basket", LongType()),
    ("day", IntegerType()),
    ("coupon", IntegerType()),
)
SILVER_TRANSACTION_COLUMNS = SILVER_TRANSACTIONS.fieldNames()

# The six columns that identify one transaction line; also the fact grain.
TRANSACTION_KEY_COLUMNS = ["day", "time_of_transaction", "store", "household", "basket", "upc"]

SILVER_PRODUCTS = _schema(
    ("upc", StringType()),
    ("product_description", StringType()),
    ("commodity", StringType()),
    ("brand", StringType()),
    ("product_size", StringType()),
    ("product_size_standardized", StringType()),
)

SILVER_PROMOTIONS = _schema(
    ("upc", StringType()),
    ("store", LongType()),
    ("week", IntegerType()),
    ("feature_desc", StringType()),
    ("display_desc", StringType()),
    ("geography", IntegerType()),
)
PROMOTION_KEY_COLUMNS = ["upc", "store", "week"]

# ---------------------------------------------------------------- gold (star schema)

SALES_FACT_COLUMNS = [
    "transaction_key", "time_key", "product_key", "household_key", "store_key", "trade_key",
    "dollar_sales", "units", "coupon", "basket",
]
