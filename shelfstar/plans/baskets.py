"""Basket and household analytics over the silver transactions table.

Baskets are shopping trips: the distinct products of a basket are bounded by the product
catalogue, so per-basket collections stay small however many lines a basket has. Frequent
itemsets are counted size by size, from frequent products only.
Household sequences (brand switching) are ordered per household in two levels (within a day,
then across the household's days) so a household with a very long history is not one huge
window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.cleaning import SENTINEL_ID
from shelfstar.operators.lookups import shipped
from shelfstar.schemas import MONEY_TOTAL
from shelfstar.session import checkpoint_root, written_once


def _known(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != SENTINEL_ID)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def basket_summary(silver: DataFrame) -> DataFrame:
    """One row per basket: household (largest id, so a known id beats -1), first day, lines,
    distinct products, units, value and coupon lines."""
    return silver.where(_known("basket")).groupBy("basket").agg(
        F.max("household").alias("household"),
        F.min("day").alias("day"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("upc").alias("distinct_upcs"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("dollar_sales").cast(MONEY_TOTAL).alias("dollar_sales"),
        F.count_if(F.col("coupon") == 1).alias("coupon_lines"),
    )


def basket_size_distribution(silver: DataFrame) -> DataFrame:
    """Per store and week: how many baskets have each number of lines and of distinct
    products, and each size's share of the store-week's baskets."""
    sizes = (silver.where(_known("basket")).groupBy("store", "week", "basket").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("upc").alias("distinct_upcs")))
    counts = sizes.groupBy("store", "week", "lines", "distinct_upcs").agg(
        F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy("store", "week"))
    return counts.withColumn("share", _ratio(F.col("baskets"), total))


def basket_value_quantiles(silver: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile basket value per store.

    Basket values are exact sums; the percentiles come from mergeable quantile sketches built
    map-side, so a store with a large share of baskets never needs its values in one task.
    """
    values = (silver.where(_known("basket")).groupBy("store", "basket")
              .agg(F.sum("dollar_sales").alias("value"))
              .where(F.col("value").isNotNull())
              .select("store", F.col("value").cast("double").alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("store").agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q")).select(
        "store", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def household_spend_profile(silver: DataFrame) -> DataFrame:
    """Per household: lines, baskets, spend, units, active days and weeks, coupon use."""
    out = silver.where(_known("household")).groupBy("household").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("basket") != SENTINEL_ID, F.col("basket"))).alias("baskets"),
        F.sum("dollar_sales").cast(MONEY_TOTAL).alias("dollar_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("week").alias("weeks_active"),
        F.count_if(F.col("coupon") == 1).alias("coupon_lines"),
    )
    return out.withColumn("avg_basket_value", _ratio(F.col("dollar_sales"), F.col("baskets")))


def household_cohort_retention(silver: DataFrame) -> DataFrame:
    """Households grouped by first shopping week; how many shop again each later week."""
    hw = (silver.where(_known("household") & F.col("week").isNotNull())
          .select("household", "week").distinct())
    cohorts = hw.groupBy("household").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (hw.join(cohorts, "household")
              .groupBy("cohort_week", (F.col("week") - F.col("cohort_week")).alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_households")))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", F.col("weeks_since").cast("int"), "active_households", "cohort_size",
        _ratio(F.col("active_households"), F.col("cohort_size")).alias("retention"))


def household_geography_conflicts(silver: DataFrame) -> DataFrame:
    """Households with lines in more than one geography, and the one the dimension keeps."""
    return (silver.where(_known("household")).groupBy("household").agg(
        F.count_if(F.col("geography") == 1).alias("lines_geo1"),
        F.count_if(F.col("geography") == 2).alias("lines_geo2"),
        F.min("geography").alias("chosen_geography"),
        F.max("geography").alias("_max_geo"))
        .where(F.col("chosen_geography") != F.col("_max_geo")).drop("_max_geo"))


def repeat_purchase_rate(silver: DataFrame) -> DataFrame:
    """Per product: buying households, and those buying it in two or more baskets."""
    per_buyer = (silver.where(_known("household") & _known("basket"))
                 .groupBy("upc", "household").agg(F.count_distinct("basket").alias("_baskets")))
    return per_buyer.groupBy("upc").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_baskets") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", _ratio(F.col("repeat_buyers"), F.col("buyers")))


# ------------------------------------------------------------------------ itemsets and pairs

def basket_item_sets(silver: DataFrame) -> DataFrame:
    """One row per basket (not -1) with its set of distinct UPCs, materialised once in the
    checkpoint folder since mining reads it several times. Distinct (basket, upc) pairs are
    formed first, so a basket's set is bounded by the product catalogue."""
    checkpoint_root(silver.sparkSession)
    pairs = silver.where(_known("basket") & F.col("upc").isNotNull()).select("basket", "upc").distinct()
    return pairs.groupBy("basket").agg(F.collect_list("upc").alias("items")).checkpoint(eager=True)


def frequent_sets(baskets: DataFrame, threshold: int, max_size: int) -> DataFrame:
    """``items`` (sorted) and ``baskets``: all sets of up to ``max_size`` products that at least
    ``threshold`` baskets hold.

    Sets are counted by size. Only frequent products take part, and a set grows only where its
    first products are themselves a frequent set, always by a later product of the same basket.
    """
    sold = baskets.select("basket", F.explode("items").alias("item"))
    common = (sold.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= threshold)
              .select("item").checkpoint(eager=True))
    grown = sold.join(common, "item", "left_semi").groupBy("basket").agg(
        F.array_sort(F.collect_list("item")).alias("rest")).select(
        F.array().cast("array<string>").alias("items"), "rest")
    found = None
    for _ in range(max_size):
        grown = grown.select("items", "rest", F.posexplode("rest").alias("place", "item")).select(
            F.concat("items", F.array("item")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"))
        level = (grown.groupBy("items").agg(F.count("*").alias("baskets"))
                 .where(F.col("baskets") >= threshold).checkpoint(eager=True))
        found = level if found is None else found.unionByName(level)
        grown = grown.join(level, "items", "left_semi")
    return found


def frequent_itemsets(silver: DataFrame, min_support: float = 0.002, max_size: int = 3) -> DataFrame:
    """Every set of up to ``max_size`` products contained in at least ceil(min_support x n)
    baskets, with its basket count and support."""
    baskets = basket_item_sets(silver)
    n = baskets.count()
    found = frequent_sets(baskets, math.ceil(min_support * n), max_size)
    return found.select("items", F.size("items").alias("size"), "baskets").withColumn(
        "support", F.col("baskets").cast("double") / F.lit(float(n) if n else None))


def product_pair_affinity(silver: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Pairs of products bought together in at least ``min_baskets`` baskets, with support,
    confidence and lift."""
    baskets = basket_item_sets(silver)
    n = baskets.count()
    found = frequent_sets(baskets, min_baskets, 2)
    singles = found.where(F.size("items") == 1).select(
        F.col("items")[0].alias("upc"), F.col("baskets").alias("n"))
    pairs = found.where(F.size("items") == 2).select(
        F.col("items")[0].alias("upc_a"), F.col("items")[1].alias("upc_b"),
        F.col("baskets").alias("pair_baskets"))
    a = singles.select(F.col("upc").alias("upc_a"), F.col("n").alias("baskets_a"))
    b = singles.select(F.col("upc").alias("upc_b"), F.col("n").alias("baskets_b"))
    total = F.lit(float(n))
    return pairs.join(a, "upc_a").join(b, "upc_b").select(
        "upc_a", "upc_b", "pair_baskets", "baskets_a", "baskets_b",
        (F.col("pair_baskets") / total).alias("support"),
        _ratio(F.col("pair_baskets"), F.col("baskets_a")).alias("confidence"),
        (F.col("pair_baskets") * total
         / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


# ---------------------------------------------------------------------------- brand switching

def basket_brands(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Per (household, commodity, basket): the brand with the largest sales in it (ties by
    brand ascending) and the basket's first day."""
    lines = (silver.where(_known("household") & _known("basket"))
             .join(shipped(products.select("upc", "commodity", "brand")), "upc", "inner"))
    basket = ["household", "commodity", "basket"]
    # Both steps count on the lines of a basket being together, so they move once.
    spend = lines.repartition(*basket).groupBy(*basket, "brand").agg(
        F.min("day").alias("day"), F.sum(F.coalesce(F.col("dollar_sales"), F.lit(0))).alias("spend"))
    # min over (-spend, brand) picks the largest spend, then the smallest brand.
    return spend.groupBy(*basket).agg(
        F.min("day").alias("day"),
        F.min(F.struct((-F.col("spend")).alias("neg"), F.col("brand").alias("brand"))).alias("_b")
    ).select(*basket, "day", F.col("_b.brand").alias("brand"))


def brand_switching(silver: DataFrame, products: DataFrame) -> DataFrame:
    """How households move between brands from one basket to their next within a commodity.

    Baskets of a household and commodity are ordered by first day, then basket id. The next
    basket is found within the same day first; the last basket of a day links to the first
    basket of the household's next day with baskets, found over each day's first basket (at most one
    row per day), so no window spans a household's whole history. Baskets without a readable day come
    last.
    """
    # Written once, since the baskets within a day and the days are read apart.
    days = Window.partitionBy("household", "commodity", "day")
    ordered = written_once(basket_brands(silver, products).select(
        "household", "commodity", "day", F.col("brand").alias("to_brand"),
        F.lag("brand").over(days.orderBy("basket")).alias("from_brand"),
        F.row_number().over(days.orderBy("basket")).alias("pos"),
        F.max_by("brand", "basket").over(days).alias("last_brand")), "basket-brands")
    across = Window.partitionBy("household", "commodity").orderBy(F.col("day").asc_nulls_last())
    columns = ["household", "commodity", "from_brand", "to_brand"]
    next_days = ordered.where("pos = 1").withColumn("from_brand", F.lag("last_brand").over(across))
    transitions = ordered.where("pos > 1").select(*columns).unionByName(
        next_days.where(F.col("from_brand").isNotNull()).select(*columns))
    return transitions.groupBy("commodity", "from_brand", "to_brand").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("household").alias("households"))
