"""Operational reports over the landing zone: late lines, re-landed lines, product history.

Per-batch facts (the mark in force when a batch landed) come from small per-run tables (one
row per run) joined back to the lines; line-level comparisons group copies of one line, which
are bounded by the number of runs that landed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.parsing import pad_upc, parse_integer
from shelfstar.operators.cleaning import PRODUCT_DEFAULTS, fill_defaults
from shelfstar.plans.silver import PRODUCT_TIE_BREAK, clean_product_attributes
from shelfstar.schemas import MONEY_TOTAL, PRODUCT_SOURCE_COLUMNS, TXN_SOURCE_COLUMNS


def marks_in_force(batches: DataFrame, marks: DataFrame) -> DataFrame:
    """For each batch id, the day mark committed by the latest run strictly before it.

    Batches and committed runs form one short timeline (one row per run); the mark carried
    forward to each batch is the last one seen before it.
    """
    timeline = batches.select(F.col("batch_id").alias("_id"), F.lit(1).alias("_kind"),
                              F.lit(None).cast("int").alias("_mark")).unionByName(
        marks.select(F.col("run_id").alias("_id"), F.lit(2).alias("_kind"),
                     parse_integer(F.col("transactions.last_day"), "int").alias("_mark")))
    w = Window.orderBy("_id", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.select("_id", "_kind", F.last("_mark", ignorenulls=True).over(w).alias("mark"))
    return carried.where(F.col("_kind") == 1).select(F.col("_id").alias("batch_id"), "mark")


def late_arrival_report(txn: DataFrame, marks: DataFrame) -> DataFrame:
    """Per landed batch: rows, and rows whose day the committed mark already covered."""
    batch_marks = marks_in_force(txn.select("batch_id").distinct(), marks)
    day = parse_integer("day", "int")
    late = F.col("mark").isNotNull() & day.isNotNull() & (day <= F.col("mark"))
    return txn.join(batch_marks, "batch_id", "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, day)).alias("min_late_day"),
        F.max(F.when(late, day)).alias("max_late_day"),
    )


def relanded_lines_report(txn: DataFrame) -> DataFrame:
    """Per landed batch: rows, rows an earlier batch already landed identically, and repeats
    within the batch."""
    # One shuffle, by the line, serves both the copies within a batch and those of other batches.
    copies = txn.repartition(*TXN_SOURCE_COLUMNS).groupBy(*TXN_SOURCE_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("batch_id").over(Window.partitionBy(*TXN_SOURCE_COLUMNS))
    flagged = copies.withColumn("_seen", F.col("batch_id") > first)
    return flagged.groupBy("batch_id").agg(
        F.sum("_n").alias("rows_landed"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("_n"))), F.lit(0)).alias("rows_seen_before"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats_within"),
    )


# ------------------------------------------------------------------------- product snapshots

def snapshot_rows(products: DataFrame) -> DataFrame:
    """Per snapshot and non-NULL UPC, the one row kept (first by attributes ascending, NULLs
    last)."""
    w = Window.partitionBy("batch_id", "upc").orderBy(
        *[F.col(c).asc_nulls_last() for c in PRODUCT_TIE_BREAK])
    return (products.where(F.col("upc").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def _snapshot_order(products: DataFrame) -> DataFrame:
    """Snapshot ids with their position and the previous snapshot id (one row per run)."""
    ids = products.select("batch_id").distinct()
    w = Window.orderBy("batch_id")
    return ids.select("batch_id", F.lag("batch_id").over(w).alias("prev_batch"))


def product_snapshot_diff(products: DataFrame) -> DataFrame:
    """UPCs added, removed or changed between consecutive product snapshots."""
    rows = snapshot_rows(products)
    order = _snapshot_order(products)
    cols = PRODUCT_SOURCE_COLUMNS[1:]
    later = rows.join(order, "batch_id").where(F.col("prev_batch").isNotNull())
    cur = later.select("batch_id", "prev_batch", "upc", *[F.col(c).alias(f"c_{c}") for c in cols],
                       F.lit(True).alias("_in_cur"))
    prev = rows.join(order.where(F.col("prev_batch").isNotNull()).select(
        F.col("batch_id").alias("_next"), F.col("prev_batch").alias("batch_id")), "batch_id").select(
        F.col("_next").alias("batch_id"), "upc", *[F.col(c).alias(f"p_{c}") for c in cols],
        F.lit(True).alias("_in_prev"))
    joined = cur.join(prev, ["batch_id", "upc"], "full")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}"))
    change = (F.when(F.col("_in_prev").isNull(), F.lit("added"))
              .when(F.col("_in_cur").isNull(), F.lit("removed"))
              .when(changed, F.lit("changed")))
    return joined.select("batch_id", "upc", change.alias("change")).where(F.col("change").isNotNull())


def product_history(products: DataFrame) -> DataFrame:
    """Every version of each product's cleaned attributes with the snapshots it held in.

    Versions are runs of consecutive snapshots (of those holding the UPC) with equal cleaned
    attributes; only the rows where a version starts are kept, so the per-UPC windows run over
    one row per snapshot holding that product.
    """
    rows = snapshot_rows(products)
    filled = fill_defaults(rows, PRODUCT_DEFAULTS).withColumn(
        "upc", pad_upc(F.col("upc").cast("string")))
    attrs = ["product_description", "commodity", "brand", "product_size",
             "product_size_standardized"]
    cleaned = clean_product_attributes(filled, carry=["batch_id"])
    w = Window.partitionBy("upc").orderBy("batch_id")
    state = F.to_json(F.struct(*[F.col(a) for a in attrs]), {"ignoreNullFields": "false"})
    starts = (cleaned.withColumn("_state", state)
              .withColumn("_prev", F.lag("_state").over(w))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_state"))))
    return starts.select(
        "upc", F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(w).alias("valid_to"),
        *attrs,
        F.lead("batch_id").over(w).isNull().alias("is_current"))


# ---------------------------------------------------------------------- labels when sold

def runs_of_days(days: DataFrame, marks: DataFrame) -> DataFrame:
    """For each ``day``, the first run whose committed mark covers it, else the latest run.

    Days and runs form one short timeline, as in ``marks_in_force``.
    """
    timeline = days.select("day", F.lit(None).cast("string").alias("run_id")).unionByName(
        marks.select(parse_integer(F.col("transactions.last_day"), "int").alias("day"), "run_id"))
    latest_first = Window.orderBy(F.col("day").desc_nulls_last())
    covering = latest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    every = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = timeline.select("day", "run_id", F.coalesce(
        F.min("run_id").over(covering), F.max("run_id").over(every), F.lit("")).alias("run"))
    return runs.where("run_id IS NULL").select("day", "run")


def labels_over_time(products: DataFrame) -> DataFrame:
    """Commodity and brand of each product version with the runs (``since`` up to ``until``) it covers, and
    today's beside them. A product's first version also covers all runs before it."""
    versions = product_history(products).withColumn(
        "run", F.regexp_replace("valid_from", "^full_load_", ""))
    w = Window.partitionBy("upc").orderBy("run", "is_current")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    label = F.struct("commodity", "brand")
    return versions.select(
        "upc", label.alias("sold"), F.last(label).over(whole).alias("today"),
        F.when(F.row_number().over(w) == 1, "").otherwise(F.col("run")).alias("since"),
        F.lead("run").over(w).alias("until"))


def brand_sales_as_sold(silver_txn: DataFrame, products: DataFrame, marks: DataFrame) -> DataFrame:
    """Sales per commodity and brand under the labels of the day of sale, beside those under today's.

    Both pairs of columns have the same totals. Lines without a day or a known product are left out. Without
    any committed run, products carry their first label.
    """
    sold = (silver_txn.where("day IS NOT NULL AND upc IS NOT NULL").groupBy("upc", "day")
            .agg(F.sum("dollar_sales").alias("dollar_sales"), F.sum("units").alias("units")).checkpoint())
    runs = runs_of_days(sold.select("day").distinct(), marks)
    by_run = sold.join(runs, "day").groupBy("upc", "run").agg(
        F.sum("dollar_sales").alias("dollar_sales"), F.sum("units").alias("units"))
    labelled = by_run.join(labels_over_time(products), "upc").where(
        "since <= run AND (until IS NULL OR run < until)")
    both = labelled.select("dollar_sales", "units", F.explode(F.array(
        F.struct(F.lit("as_sold").alias("kind"), "sold.*"),
        F.struct(F.lit("today").alias("kind"), "today.*"))).alias("label"))

    def total(measure: str, kind: str, dtype: str) -> Column:
        carried = F.sum(F.when(F.col("label.kind") == kind, F.col(measure)))
        return F.coalesce(carried, F.lit(0)).cast(dtype).alias(f"{measure}_{kind}")

    return both.groupBy(F.col("label.commodity").alias("commodity"), F.col("label.brand").alias("brand")).agg(
        *[total(measure, kind, dtype) for kind in ("as_sold", "today")
          for measure, dtype in (("dollar_sales", MONEY_TOTAL), ("units", "bigint"))])
