"""Bronze to silver: clean the three landed tables into typed, deduplicated silver tables.

Each builder is one lazy plan over all landed rows (or the rows of the batches being applied):

* transactions: impute, fill sentinels, validate, parse, keep each line key's newest landing,
  collapse identical rows;
* products: fill defaults, keep one current row per UPC, fix spelling, standardise the size,
  whitelist the commodity;
* promotions: fill defaults, keep one row per (upc, store, week), normalise labels, drop
  out-of-range weeks and geographies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfstar.functions.parsing import (
    coupon_flag,
    is_number_text,
    pad_upc,
    parse_hhmm,
    parse_integer,
    parse_money,
)
from shelfstar.functions.sizes import standardized_size
from shelfstar.functions.text import fix_description, normalize_label, whitelist
from shelfstar.operators.cleaning import (
    PRODUCT_DEFAULTS,
    PROMOTION_DEFAULTS,
    SENTINEL_ID,
    fill_defaults,
    filter_range,
    impute_mean,
)
from shelfstar.operators.dedup import keep_first_by_key, keep_newest_rows, newest_first
from shelfstar.operators.quality import measures
from shelfstar.schemas import (
    PROMOTION_KEY_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
)
from shelfstar.session import dealt


# ----------------------------------------------------------------------------- transactions

def _typed_lines(imputed: DataFrame) -> DataFrame:
    """Parse imputed raw lines to the silver types; ids fall back to the sentinel first."""
    def sentinel_id(name: str):
        return parse_integer(F.coalesce(F.col(name), F.lit(str(SENTINEL_ID)))).alias(name)

    return imputed.select(
        pad_upc(F.trim(F.col("upc"))).alias("upc"),
        F.col("dollar_sales"),
        F.col("units"),
        parse_hhmm("time_of_transaction").alias("time_of_transaction"),
        F.col("geography"),
        F.col("week"),
        sentinel_id("household"),
        sentinel_id("store"),
        sentinel_id("basket"),
        parse_integer("day", "int").alias("day"),
        coupon_flag("coupon").alias("coupon"),
        F.col("batch_id"),
    )


def transaction_filters() -> dict[str, Column]:
    """The row filters of the silver transactions build, each including the ones before it."""
    numeric = is_number_text("upc")
    return {"numeric_upc": numeric,
            "domain": numeric & F.col("coupon").isNotNull() & F.col("geography").isin(1, 2)}


def faulty_lines(raw: DataFrame) -> DataFrame:
    """The landed lines that cleaning drops or strips of a value, unchanged, with the columns at fault.

    ``problems`` names those columns in ascending order; ``dropped`` tells lines that silver lacks from
    those that it keeps without the value. A value that is missing at the source is no fault, except in
    the coupon flag, the geography and the product code, which every line needs.
    """
    unreadable = {"basket": parse_integer("basket"), "day": parse_integer("day", "int"),
                  "dollar_sales": parse_money("dollar_sales"),
                  "household": parse_integer("household"), "store": parse_integer("store"),
                  "time_of_transaction": parse_hhmm("time_of_transaction")}
    faults = {name: F.col(name).isNotNull() & value.isNull() for name, value in unreadable.items()}
    needed = {"coupon": F.col("coupon").isNull(), "upc": ~is_number_text("upc"),
              "geography": ~F.coalesce(F.col("geography").isin(1, 2), F.lit(False))}
    named = [F.when(fault, F.lit(name)) for name, fault in sorted((faults | needed).items())]
    found = raw.withColumn("problems", F.array_compact(F.array(*named))).where(F.size("problems") > 0)
    return found.withColumn("dropped", F.arrays_overlap(
        "problems", F.array(*map(F.lit, sorted(needed)))))


def transaction_stages(raw: DataFrame, mean_by: Sequence[str] = ()) -> list[tuple[str, DataFrame]]:
    """The silver transactions build as named stages, for auditing row counts.

    ``mean_by=("batch_id",)`` cleans each landed batch on its own (means per batch).
    """
    imputed = impute_mean(raw, by=mean_by)
    kept = transaction_filters()
    numeric, domain = imputed.where(kept["numeric_upc"]), imputed.where(kept["domain"])
    typed = _typed_lines(domain)
    newest = keep_newest_rows(dealt(typed, TRANSACTION_KEY_COLUMNS, raw.count()), TRANSACTION_KEY_COLUMNS,
                              "batch_id")
    deduped = newest.select(*SILVER_TRANSACTION_COLUMNS).distinct()
    return [
        ("input", raw),
        ("numeric_upc", numeric),
        ("domain", domain),
        ("newest_batch", newest),
        ("dedupe", deduped),
    ]


def typed_lines(raw: DataFrame, mean_by: Sequence[str] = ()) -> DataFrame:
    """Valid lines parsed to the silver types, with their batch, before the newest-batch rule:
    what each landed batch contributes when it is cleaned on its own (``mean_by=("batch_id",)``)."""
    return _typed_lines(dict(transaction_stages(raw, mean_by))["domain"])


def silver_transactions(raw: DataFrame, mean_by: Sequence[str] = (),
                        seen: Observation | None = None) -> DataFrame:
    """Clean landed transaction lines into the silver transactions table.

    Means for imputation are taken over the whole input (or per ``mean_by`` group), before any
    row is dropped. For each line key (day, time, store, household, basket, upc), NULL-safe,
    only rows of its newest batch stay, then identical rows collapse to one. ``seen`` counts the rows
    before they collapse as ``newest_batch``.
    """
    newest = _counted(dict(transaction_stages(raw, mean_by))["newest_batch"], seen)
    return newest.select(*SILVER_TRANSACTION_COLUMNS).distinct()


def silver_transactions_with_batch(raw: DataFrame, mean_by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Silver rows keeping the batch each came from, for keyed incremental replacement."""
    stages = dict(transaction_stages(raw, mean_by))
    return stages["newest_batch"].distinct()


def row_count_audit(raw: DataFrame, mean_by: Sequence[str] = ()) -> DataFrame:
    """Rows before, after and removed at each cleaning step of the silver transactions build."""
    filters = transaction_filters()
    filtered = measures(raw, {("1", "input"): F.count("*"),
                              ("2", "numeric_upc"): F.count_if(filters["numeric_upc"]),
                              ("3", "domain"): F.count_if(filters["domain"])})
    copies = (dict(transaction_stages(raw, mean_by))["newest_batch"]
              .groupBy(*SILVER_TRANSACTION_COLUMNS).agg(F.count("*").alias("n")))
    kept = measures(copies, {("4", "newest_batch"): F.coalesce(F.sum("n"), F.lit(0)),
                             ("5", "dedupe"): F.count("*")})
    before = F.lag("value", 1).over(Window.orderBy("measure"))  # five rows
    return filtered.unionByName(kept).select(
        F.col("measure").cast("int").alias("step_no"), F.col("item").alias("step"),
        F.coalesce(before, "value").alias("rows_before"), F.col("value").alias("rows_after"),
        (F.coalesce(before, "value") - F.col("value")).alias("rows_removed"))


# --------------------------------------------------------------------------------- products

PRODUCT_TIE_BREAK = ["product_description", "commodity", "brand", "product_size"]


def latest_products(raw: DataFrame, keys: Sequence[str] = ("upc",)) -> DataFrame:
    """One raw product row per key: the newest batch, ties by the attributes ascending, NULLs
    last."""
    return keep_first_by_key(raw, list(keys), newest_first("batch_id", PRODUCT_TIE_BREAK))


def clean_product_attributes(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Spelling, size standardisation and commodity whitelist over filled product rows
    (``carry`` names extra columns kept as they are)."""
    return df.select(
        "upc", *carry,
        fix_description("product_description").alias("product_description"),
        whitelist("commodity").alias("commodity"),
        "brand",
        "product_size",
        standardized_size("product_size").alias("product_size_standardized"),
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """One current, cleaned product row per UPC (NULL UPC is one key)."""
    filled = fill_defaults(raw, PRODUCT_DEFAULTS).withColumn(
        "upc", pad_upc(F.col("upc").cast("string")))
    return clean_product_attributes(latest_products(filled))


# ------------------------------------------------------------------------------- promotions

PROMOTION_TIE_BREAK = ["feature_desc", "display_desc", "geography"]


def promotion_survivors(raw: DataFrame) -> DataFrame:
    """Per (upc, store, week) the newest landed row, cleaned but not yet range-filtered."""
    filled = fill_defaults(raw, PROMOTION_DEFAULTS)
    typed = filled.select(
        pad_upc(F.trim(F.col("upc"))).alias("upc"),
        parse_integer("store").alias("store"),
        "week", "feature_desc", "display_desc", "geography", "batch_id",
    )
    survivors = keep_first_by_key(typed, PROMOTION_KEY_COLUMNS,
                                  newest_first("batch_id", PROMOTION_TIE_BREAK))
    return survivors.select(
        "upc", "store", "week",
        normalize_label("feature_desc").alias("feature_desc"),
        normalize_label("display_desc").alias("display_desc"),
        "geography", "batch_id",
    )


def silver_promotions(raw: DataFrame, seen: Observation | None = None) -> DataFrame:
    """One cleaned promotion row per (upc, store, week), chosen before range filtering.

    ``seen`` counts the rows before range filtering as ``newest_batch``.
    """
    survivors = _counted(promotion_survivors(raw), seen)
    return filter_range(survivors).drop("batch_id")


# ------------------------------------------------------------------------------ build reports

def _counted(df: DataFrame, seen: Observation | None) -> DataFrame:
    return df if seen is None else df.observe(seen, F.count("*").alias("newest_batch"))


def build_report(raw: DataFrame, built: DataFrame, steps: dict[str, Column] | None = None,
                 seen: Observation | None = None) -> DataFrame:
    """What a silver build found, as rows of ``measure``, ``item`` and ``value``.

    * ``nulls``: NULL values of each landed column, before cleaning;
    * ``rows``: rows landed, left by each filter of ``steps``, left when each key keeps its newest batch
      (counted while the table was written, if ``seen`` is given) and stored;
    * ``odd_length``: stored product codes that are not ten characters long.

    Tasks that ran again after an executor was lost may be counted twice in ``newest_batch``.
    """
    found = measures(raw, {("nulls", c): F.count_if(F.col(c).isNull()) for c in raw.columns}
                     | {("rows", "input"): F.count("*")}
                     | {("rows", step): F.count_if(kept) for step, kept in (steps or {}).items()})
    if seen is not None:
        found = found.unionByName(raw.sparkSession.createDataFrame(
            [("rows", "newest_batch", seen.get["newest_batch"])], found.schema))
    return found.unionByName(measures(built, {
        ("rows", "stored"): F.count("*"), ("odd_length", "upc"): F.count_if(F.length("upc") != 10)}))
