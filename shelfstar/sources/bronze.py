"""The bronze landing zone: batches of raw rows as the source system sent them.

Batches land as Snappy Parquet partitions named by batch id (``batch_id=<id>``). Writing uses
dynamic partition overwrite, so landing a batch id again replaces that partition and never
duplicates it, while other batches stay untouched. Readers always pass the declared schema: a
column missing from some batch file reads as NULL, and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstar.schemas import (
    BRONZE_PRODUCTS,
    BRONZE_PROMOTIONS,
    BRONZE_TRANSACTIONS,
    LOAD_MARKS,
)

# Landed tables by name, with their declared schemas.
LANDED_TABLES: dict[str, StructType] = {
    "txn_lines": BRONZE_TRANSACTIONS,
    "product_lookup": BRONZE_PRODUCTS,
    "promo_lookup": BRONZE_PROMOTIONS,
    "load_marks": LOAD_MARKS,
}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table ``<root>/<name>.parquet`` through its declared schema."""
    return spark.read.schema(LANDED_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, path: str, schema: StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read every landed batch under ``path`` as one table with a declared schema.

    ``fmt="csv"`` reads header-first UTF-8 CSV files (comma separated, double-quoted fields
    with doubled inner quotes); empty fields read as NULL.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", True).option("quote", '"').option("escape", '"')
                  .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE"))
        return reader.csv(path)
    return reader.parquet(path)


def land_batches(df: DataFrame, path: str, partition: str = "batch_id") -> None:
    """Land rows under ``path/<partition>=<value>``; a re-landed value replaces its partition.

    Rows are clustered by the partition column before writing, and a large batch is split by its
    size, so each batch is written by as many tasks as it needs.
    """
    (df.hint("rebalance", F.col(partition)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(partition).parquet(path))


def land_dated(df: DataFrame, path: str, trigger: str = "batch_id",
               trigger_format: str = "yyyyMMddHHmmss") -> None:
    """Land rows under ``path/landed_year=/landed_month=/landed_day=`` of the trigger time.

    The trigger text is read as a UTC wall-clock time without a zone, so the session time zone
    never moves a row to another day.
    """
    ts = F.to_timestamp_ntz(F.col(trigger), F.lit(trigger_format))
    dated = df.withColumns({
        "landed_year": F.year(ts), "landed_month": F.month(ts), "landed_day": F.dayofmonth(ts),
    })
    parts = ["landed_year", "landed_month", "landed_day"]
    (dated.hint("rebalance", *map(F.col, parts)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def land_csv_batches(df: DataFrame, path: str, partition: str = "batch_id") -> None:
    """Land rows as header-first UTF-8 CSV, one folder per batch, quoting fields that need it
    with inner quotes doubled; NULL and empty text both become an empty field.

    A batch is one file, unless it is so large that several tasks share it; each of its files has a header.
    """
    (df.hint("rebalance", F.col(partition)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy(partition).csv(path))
