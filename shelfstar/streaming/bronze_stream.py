"""Structured Streaming over the bronze transactions folder.

Each stream reads the folder as a file stream with the declared bronze schema and runs with an
``availableNow`` trigger: it processes every file not yet processed and stops. Progress (the
files seen) and operator state live in the checkpoint folder, so a restart reads only new files
and never double-counts. Sinks are written per micro-batch with ``foreachBatch`` and are
idempotent for a replayed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.keys import line_fingerprint
from shelfstar.functions.parsing import is_number_text, parse_integer, parse_money
from shelfstar.plans.warehouse import Warehouse
from shelfstar.schemas import BRONZE_TRANSACTIONS, TXN_SOURCE_COLUMNS
from shelfstar.sources.present import read_if_present


def bronze_transaction_stream(spark: SparkSession, path: str) -> DataFrame:
    """The bronze transactions folder (or file) as a stream of landed rows."""
    return spark.readStream.schema(BRONZE_TRANSACTIONS).parquet(path)


#: Keep the state of a stream on local disk. Spark's default holds all of it in memory, which a state that
#: grows with every line outgrows. Counting its rows would look up each line once more.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(query_writer, spark: SparkSession) -> None:
    """Process all files not seen yet, with the state on disk; the session's own settings are put back."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        q = query_writer.trigger(availableNow=True).start()  # takes the settings as they are now
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# --------------------------------------------------------------------- silver by stream

def refresh_silver_from_stream(spark: SparkSession, bronze_path: str, warehouse: Warehouse,
                               checkpoint: str) -> None:
    """Apply bronze batches not seen before to the warehouse's silver transactions table.

    The stream tells which batches have new files. Each of them is then read whole from the bronze
    folder, also the files that an earlier run has seen: a batch is cleaned as one, and replaces all
    rows it had before. So the table is the same however the files of a batch arrive, and a replayed
    micro-batch changes nothing.
    """
    warehouse.store.create_layers()

    def apply(batch: DataFrame, epoch_id: int) -> None:
        seen = [r[0] for r in batch.select("batch_id").distinct().collect()]  # one id per run
        if seen:
            landed = spark.read.schema(BRONZE_TRANSACTIONS).parquet(bronze_path)
            warehouse.apply_transactions(landed.where(F.col("batch_id").isin(seen)))
            warehouse.drop_copies()

    _run(bronze_transaction_stream(spark, bronze_path).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint), spark)


# ------------------------------------------------------------- running store-week totals

def valid_lines(rows: DataFrame) -> DataFrame:
    """Lines usable for sales totals, with a fingerprint of their eleven source columns."""
    store = parse_integer("store")
    amount = parse_money("dollar_sales")
    valid = (is_number_text("upc") & amount.isNotNull() & F.col("coupon").isNotNull()
             & F.col("geography").isin(1, 2) & store.isNotNull() & F.col("week").isNotNull())
    return rows.where(valid).select(
        line_fingerprint(TXN_SOURCE_COLUMNS).alias("line"),
        store.alias("store"), F.col("week"), F.coalesce(F.col("units"), F.lit(0)).alias("units"),
        amount.alias("dollar_sales"))


def store_week_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store", "week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("dollar_sales").cast("decimal(22,2)").alias("dollar_sales"))


def stream_store_week_sales(spark: SparkSession, bronze_path: str, output: str,
                            checkpoint: str) -> None:
    """Keep running sales per (store, week) as batches stream in; a re-landed line counts
    once (deduplicated on its fingerprint in the stream state), late lines count too."""
    lines = valid_lines(bronze_transaction_stream(spark, bronze_path)).dropDuplicates(["line"])
    totals = store_week_totals(lines)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    _run(totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint), spark)


# ------------------------------------------------------------------ first landing of a line

def stream_first_landings(spark: SparkSession, bronze_path: str, output: str,
                          checkpoint: str) -> None:
    """Emit each distinct line once, with the smallest batch id in which it landed.

    The stream keeps, per line, the smallest batch id seen (checkpointed aggregation state) and
    reports the lines it touched in each micro-batch. Lines already written by an earlier
    micro-batch are skipped, so each line is written once, by the micro-batch that first saw
    it; a replayed micro-batch rewrites only its own partition of the output.
    """
    rows = bronze_transaction_stream(spark, bronze_path)
    firsts = rows.groupBy(*TXN_SOURCE_COLUMNS).agg(F.min("batch_id").alias("first_batch_id"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch
        earlier = read_if_present(lambda: batch.sparkSession.read.parquet(output))
        if earlier is not None:
            # Lines are compared by their fingerprint: one non-NULL key instead of eleven NULL-safe
            # columns. It is not stored, since no compression shortens it.
            line = line_fingerprint(TXN_SOURCE_COLUMNS).alias("line")
            fresh = batch.withColumn("line", line_fingerprint(TXN_SOURCE_COLUMNS)).join(
                earlier.where(F.col("epoch") < epoch_id).select(line), "line", "left_anti").drop("line")
        (fresh.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(output))

    _run(firsts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint), spark)


def first_landings(spark: SparkSession, output: str) -> DataFrame:
    """The emitted lines, one row each."""
    return spark.read.parquet(output).select(*TXN_SOURCE_COLUMNS, "first_batch_id")
