"""Questions the star schema answers: penetration, coupons, loyalty, trends and promotions.

Every report is a grouped aggregate over the fact joined to the dimensions it needs (and only
those). Distinct counts are planned by Spark as a two-level aggregation on (group, value), so a
group holding a large share of the rows never lands in a single task; window functions only run
over already aggregated rows (a few per group).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.sizes import ounces_per_unit
from shelfstar.operators.cleaning import SENTINEL_ID
from shelfstar.operators.lookups import shipped
from shelfstar.plans.star import Star
from shelfstar.schemas import MONEY_TOTAL
from shelfstar.session import dealt


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _money_sum(c: str = "dollar_sales") -> Column:
    return F.sum(c).cast(MONEY_TOTAL)


def _exact_mean(c: Column) -> Column:
    """Mean of a decimal column as a double, from the exact sum (NULLs ignored)."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def with_product(star: Star, *attrs: str, keys: Sequence[str] = ()) -> DataFrame:
    """Fact rows that have a product member, with the requested product attributes and the
    other foreign keys in ``keys``."""
    prod = star.attributes("product", "product_key", *attrs)
    return star.fact_with("product_key", *keys).join(prod, "product_key", "inner")


def _known_household() -> Column:
    return F.col("household").isNotNull() & (F.col("household") != SENTINEL_ID)


# ------------------------------------------------------------------- household penetration

def household_penetration(star: Star, by: str = "commodity", approximate: bool = False,
                          rsd: float = 0.01) -> DataFrame:
    """Share of all known households that bought each ``by`` value at least once.

    Households are natural ids; the sentinel and NULL household keys never count. With
    ``approximate`` both distinct counts use HyperLogLog++ sketches (relative error ``rsd``),
    which merge map-side and suit very long histories.
    """
    def distinct_households(c: Column) -> Column:
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    known = F.when(_known_household(), F.col("household"))
    # One pass: households are first reduced to the products they bought, then counted twice.
    bought = star.sales("household").select(known.alias("household"), "upc").distinct()
    total = bought.agg(distinct_households(F.col("household")).alias("total_households"))
    by_value = bought.join(star.silver_products.select(*dict.fromkeys(["upc", by])), "upc").groupBy(
        by).agg(distinct_households(F.col("household")).alias("buying_households"))
    prefix = "approx_" if approximate else ""
    # The total is a single row, so broadcasting it is bounded.
    return by_value.crossJoin(F.broadcast(total)).select(
        by,
        F.col("buying_households").alias(f"{prefix}buying_households"),
        F.col("total_households").alias(f"{prefix}total_households"),
        _ratio(F.col("buying_households"), F.col("total_households")).alias("penetration"),
    )


# --------------------------------------------------------------------- coupon effectiveness

def coupon_effectiveness(star: Star, by: str = "commodity") -> DataFrame:
    """Coupon use per ``by`` value, and units and sales per line with and without a coupon."""
    f = star.sales(product=[by])
    coupon = F.col("coupon") == 1
    plain = F.col("coupon") == 0
    return f.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(coupon).alias("coupon_lines"),
        F.avg(F.when(coupon, F.col("units"))).alias("avg_units_coupon"),
        F.avg(F.when(plain, F.col("units"))).alias("avg_units_plain"),
        _exact_mean(F.when(coupon, F.col("dollar_sales"))).alias("avg_sales_coupon"),
        _exact_mean(F.when(plain, F.col("dollar_sales"))).alias("avg_sales_plain"),
    ).select(by, "lines", "coupon_lines",
             _ratio(F.col("coupon_lines"), F.col("lines")).alias("coupon_share"),
             "avg_units_coupon", "avg_units_plain", "avg_sales_coupon", "avg_sales_plain")


# --------------------------------------------------------------------------- brand loyalty

def brand_loyalty(star: Star, threshold: float = 0.5) -> DataFrame:
    """Per commodity and brand: buyers, and buyers giving it at least ``threshold`` of their
    commodity spend. Spend totals are aggregated first, so no window spans a household."""
    f = star.sales("household", product=["commodity", "brand"]).where(_known_household())
    brand_spend = f.groupBy("household", "commodity", "brand").agg(
        F.sum("dollar_sales").alias("brand_spend"))
    commodity_spend = brand_spend.groupBy("household", "commodity").agg(
        F.sum("brand_spend").alias("commodity_spend"))
    share = F.lit(Decimal(str(threshold)))
    joined = brand_spend.join(commodity_spend, ["household", "commodity"])
    buyer = F.col("brand_spend") > 0
    return joined.groupBy("commodity", "brand").agg(
        F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & (F.col("brand_spend") >= F.col("commodity_spend") * share))
        .alias("loyal_buyers"),
    ).where(F.col("buyers") > 0).select(
        "commodity", "brand", "buyers", "loyal_buyers",
        _ratio(F.col("loyal_buyers"), F.col("buyers")).alias("loyalty_share"))


# ---------------------------------------------------------------- commodity cross-shopping

def commodity_cross_shopping(star: Star) -> DataFrame:
    """For each ordered pair of commodities, the share of one's buyers also buying the other.

    Each household contributes its distinct commodities (a handful, bounded by the category
    list), so pairing them per household stays small whatever the household's row count.
    """
    hc = (star.sales("household", product=["commodity"])
          .where(_known_household())
          .select("household", "commodity").distinct())
    buyers = hc.groupBy("commodity").agg(F.count(F.lit(1)).alias("buyers_a"))
    a = hc.select("household", F.col("commodity").alias("commodity_a"))
    b = hc.select("household", F.col("commodity").alias("commodity_b"))
    both = (a.join(b, "household").where(F.col("commodity_a") != F.col("commodity_b"))
            .groupBy("commodity_a", "commodity_b").agg(F.count(F.lit(1)).alias("buyers_both")))
    # All commodities with buyers, as one array (bounded by the category list).
    catalogue = buyers.agg(F.collect_set("commodity").alias("_all"))
    pairs = (buyers.crossJoin(F.broadcast(catalogue))
             .select(F.col("commodity").alias("commodity_a"), "buyers_a",
                     F.explode("_all").alias("commodity_b"))
             .where(F.col("commodity_a") != F.col("commodity_b")))
    return pairs.join(both, ["commodity_a", "commodity_b"], "left").select(
        "commodity_a", "commodity_b", "buyers_a",
        F.coalesce(F.col("buyers_both"), F.lit(0)).cast("bigint").alias("buyers_both"),
        _ratio(F.coalesce(F.col("buyers_both"), F.lit(0)), F.col("buyers_a")).alias("cross_share"))


# ------------------------------------------------------------------------------ sales trend

def _with_time(df: DataFrame, star: Star, *attrs: str) -> DataFrame:
    t = star.attributes("time", "time_key", *attrs)
    return df.join(t, "time_key", "left")


def sales_trend(star: Star, by: str = "commodity") -> DataFrame:
    """Weekly sales, units and baskets per ``by`` value, with the change from the previous
    week that had sales. A NULL week is its own row without a previous week."""
    f = star.sales("week", product=[by])
    weekly = f.groupBy(by, "week").agg(
        _money_sum().alias("dollar_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct(F.when(F.col("basket") != SENTINEL_ID, F.col("basket"))).alias("baskets"),
    )
    w = Window.partitionBy(by, F.col("week").isNull()).orderBy("week")
    has_week = F.col("week").isNotNull()
    prev_week = F.when(has_week, F.lag("week").over(w))
    prev_sales = F.when(has_week, F.lag("dollar_sales").over(w))
    out = weekly.select(by, "week", "dollar_sales", "units", "baskets",
                        prev_week.alias("prev_week"), prev_sales.alias("_prev_sales"))
    change = (F.col("dollar_sales") - F.col("_prev_sales")).cast(MONEY_TOTAL)
    return out.select(
        by, "week", "dollar_sales", "units", "baskets", "prev_week",
        change.alias("sales_change"),
        F.when(F.col("_prev_sales") != 0,
               _ratio(F.col("dollar_sales") - F.col("_prev_sales"), F.col("_prev_sales")))
        .alias("sales_change_pct"))


# ----------------------------------------------------------------------------- promotions

def promotion_sales_by_feature_display(star: Star) -> DataFrame:
    """Sales by promotion feature and display; lines without promotion form their own group."""
    f = star.with_promotion(star.sales("household", "store", "week")).select("*", "promotion.*")
    return f.groupBy("feature_desc", "display_desc").agg(
        F.count(F.lit(1)).alias("lines"),
        _money_sum().alias("dollar_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_if(F.col("coupon") == 1).alias("coupon_lines"),
        F.count_distinct(F.when(_known_household(), F.col("household"))).alias("households"),
    )


def promotion_lift(star: Star, by: str = "commodity") -> DataFrame:
    """Average units per line when promoted in that store and week versus when not."""
    f = star.with_promotion(star.sales("store", "week", product=[by]))
    promoted = F.col("promotion").isNotNull()
    out = f.groupBy(by).agg(
        F.count_if(promoted).alias("promo_lines"),
        F.count_if(~promoted).alias("base_lines"),
        F.avg(F.when(promoted, F.col("units"))).alias("promo_avg_units"),
        F.avg(F.when(~promoted, F.col("units"))).alias("base_avg_units"),
    )
    return out.withColumn("lift", F.try_divide(F.col("promo_avg_units"), F.col("base_avg_units")))


def promotion_halo(star: Star, by: str = "commodity") -> DataFrame:
    """Sales of unpromoted products in baskets that also hold a product promoted in that store and week.

    A product counts as promoted in a basket if any of its lines there is. Lines without a known product
    can make a basket promoted, but are not sales of any ``by`` value. Lines without a basket are left out.
    """
    facts = star.with_promotion(star.sales("store", "week").where(F.col("basket") != SENTINEL_ID))
    bought = facts.groupBy("basket", "upc").agg(
        F.bool_or(F.col("promotion").isNotNull()).alias("promoted"),
        F.count("*").alias("lines"), F.sum("units").alias("units"),
        _money_sum().alias("dollar_sales"))
    # One row per product of a basket, so a basket's rows are bounded by the catalogue.
    halo = F.bool_or("promoted").over(Window.partitionBy("basket"))
    plain = (bought.withColumn("halo", halo).where(~F.col("promoted"))
             .join(shipped(star.silver_products.select("upc", by)), "upc"))

    def in_halo(c: str) -> Column:
        return F.when(F.col("halo"), F.col(c))

    sales = F.coalesce(F.sum(in_halo("dollar_sales")), F.lit(0)).cast(MONEY_TOTAL)
    return plain.groupBy(by).agg(
        F.count_distinct(in_halo("basket")).alias("halo_baskets"),
        F.coalesce(F.sum(in_halo("lines")), F.lit(0)).alias("halo_lines"),
        F.coalesce(F.sum(in_halo("units")), F.lit(0)).cast("bigint").alias("halo_units"),
        sales.alias("halo_dollar_sales"),
        _ratio(sales, F.sum("dollar_sales")).alias("halo_share"))


# ------------------------------------------------------------------------ store and time

def store_weekly_sales(star: Star) -> DataFrame:
    """Weekly sales, baskets and shoppers per store (natural ids; -1 and NULL are values)."""
    return star.sales("store", "week", "household").groupBy("store", "week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("basket") != SENTINEL_ID, F.col("basket"))).alias("baskets"),
        F.count_distinct(F.when(_known_household(), F.col("household"))).alias("households"),
        _money_sum().alias("dollar_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_if(F.col("coupon") == 1).alias("coupon_lines"),
    )


def time_of_day_profile(star: Star, by: str = "commodity") -> DataFrame:
    """Sales per ``by`` value and hour of day, with each hour's share of the value's sales."""
    f = star.sales("time_of_transaction", product=[by])
    hourly = f.groupBy(by, F.hour("time_of_transaction").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), _money_sum().alias("dollar_sales"))
    total = F.sum("dollar_sales").over(Window.partitionBy(by))
    return hourly.select(
        by, F.col("hour").cast("int"), "lines", "dollar_sales",
        F.when(total != 0, _ratio(F.col("dollar_sales"), total)).alias("sales_share"))


def top_products(star: Star, k: int = 10, by: str = "commodity") -> DataFrame:
    """The ``k`` best-selling products by dollar sales per ``by`` value (ties by upc)."""
    per_product = star.sales(product=[by, "brand"]).groupBy(by, "upc", "brand").agg(
        F.coalesce(_money_sum(), F.lit(0).cast(MONEY_TOTAL)).alias("dollar_sales"),
        F.sum("units").cast("bigint").alias("units"))
    w = Window.partitionBy(by).orderBy(F.col("dollar_sales").desc(), F.col("upc").asc_nulls_last())
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(by, "rank", "upc", "brand", "dollar_sales", "units"))


def sales_rollup(star: Star) -> DataFrame:
    """Totals by geography, commodity and brand with subtotals at each level (0 = finest,
    3 = grand total)."""
    store = star.attributes("store", "store_key", "geography")
    f = with_product(star, "commodity", "brand", keys=["store_key"]).join(store, "store_key", "inner")
    rolled = f.rollup("geography", "commodity", "brand").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        _money_sum().alias("dollar_sales"),
        F.sum("units").cast("bigint").alias("units"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "geography", "commodity", "brand",
                         "lines", "dollar_sales", "units")


def price_per_ounce(star: Star) -> DataFrame:
    """Average price paid per ounce per commodity and brand, from the standardised size."""
    f = with_product(star, "commodity", "brand", "product_size_standardized")
    oz = ounces_per_unit("product_size_standardized")
    usable = f.where(oz.isNotNull() & F.col("dollar_sales").isNotNull() & F.col("units").isNotNull())
    out = usable.groupBy("commodity", "brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("units") * oz).alias("ounces"),
        _money_sum().alias("dollar_sales"))
    return out.withColumn("price_per_ounce", _ratio(F.col("dollar_sales"), F.col("ounces")))


# ------------------------------------------------------------------------------ star query

# Where each attribute lives: (dimension name, key column).
DIMENSION_ATTRIBUTES = {
    "time": ("time_key", ["day", "week", "time_of_transaction"]),
    "product": ("product_key", ["upc", "product_description", "commodity", "brand",
                                "product_size", "product_size_standardized"]),
    "household": ("household_key", ["household"]),
    "store": ("store_key", ["store"]),
    "trade": ("trade_key", ["feature_desc", "display_desc"]),
}

MEASURES = {
    "lines": lambda: F.count(F.lit(1)),
    "dollar_sales": lambda: _money_sum(),
    "units": lambda: F.sum("units").cast("bigint"),
    "coupon_lines": lambda: F.count_if(F.col("coupon") == 1),
    "baskets": lambda: F.count_distinct("basket"),  # known ones
}


def star_query(star: Star, by: Sequence[str | tuple[str, str]],
               measures: Sequence[str] = ("lines", "dollar_sales", "units")) -> DataFrame:
    """Aggregate fact measures by dimension attributes, joining only the dimensions needed.

    ``by`` names attributes, or (dimension, attribute) pairs where a name is ambiguous
    (geography lives in household, store and trade). Fact rows without a member are kept with
    NULL attributes (left joins).
    """
    needed: dict[str, list[tuple[str, str]]] = {}
    out_cols = []
    for item in by:
        if isinstance(item, tuple):
            dim, attr = item
        else:
            attr = item
            dim = next((d for d, (_, attrs) in DIMENSION_ATTRIBUTES.items() if attr in attrs), None)
            if dim is None:
                raise ValueError(f"unknown attribute {attr!r}")
        alias = attr if isinstance(item, str) else f"{dim}_{attr}"
        needed.setdefault(dim, []).append((attr, alias))
        out_cols.append(alias)
    f = star.fact_with(*[DIMENSION_ATTRIBUTES[d][0] for d in needed])
    for dim, attrs in needed.items():
        key = DIMENSION_ATTRIBUTES[dim][0]
        d = star.attributes(dim, key, *[F.col(a).alias(al) for a, al in attrs])
        f = f.join(d, key, "left")
    if "baskets" in measures:  # each task remembers those it has seen, so tasks hold a bounded number of rows
        known = f.withColumn("basket", F.when(F.col("basket") != SENTINEL_ID, F.col("basket")))
        f = dealt(known, [*out_cols, "basket"], star.size)
    return f.groupBy(*out_cols).agg(*[MEASURES[m]().alias(m) for m in measures])


# ------------------------------------------------------------------------ checks on the fact

def fact_reconciliation(star: Star) -> DataFrame:
    """Per week: cleaned lines' totals next to the fact's totals, and whether they agree."""
    fact = _with_time(star.fact_with("time_key"), star, "week").groupBy("week").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _money_sum().alias("fact_dollar_sales"),
        F.sum("units").cast("bigint").alias("fact_units"))
    silver = star.silver_transactions.groupBy("week").agg(  # written for the fact by now
        F.count(F.lit(1)).alias("silver_lines"),
        _money_sum().alias("silver_dollar_sales"),
        F.sum("units").cast("bigint").alias("silver_units"))
    s, f = silver.alias("s"), fact.alias("f")
    joined = s.join(f, F.col("s.week").eqNullSafe(F.col("f.week")), "full")
    return joined.select(
        F.coalesce(F.col("s.week"), F.col("f.week")).alias("week"),
        F.coalesce(F.col("silver_lines"), F.lit(0)).cast("bigint").alias("silver_lines"),
        "silver_dollar_sales",
        "silver_units",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        "fact_dollar_sales",
        "fact_units",
        (F.col("silver_dollar_sales").eqNullSafe(F.col("fact_dollar_sales"))
         & F.col("silver_units").eqNullSafe(F.col("fact_units"))).alias("matches"),
    )


FOREIGN_KEYS = ["time_key", "product_key", "household_key", "store_key", "trade_key"]


def orphan_fact_keys(star: Star) -> DataFrame:
    """Per foreign key: fact rows that found no member, all rows, and the orphans' sales."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for k in FOREIGN_KEYS:
        aggs.append(F.count_if(F.col(k).isNull()).alias(f"{k}__n"))
        aggs.append(F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("dollar_sales"))),
                               F.lit(0)).cast(MONEY_TOTAL).alias(f"{k}__s"))
    wide = star.fact.agg(*aggs)
    stacked = ", ".join(f"'{k}', `{k}__n`, `{k}__s`" for k in FOREIGN_KEYS)
    return wide.selectExpr(
        f"stack({len(FOREIGN_KEYS)}, {stacked}) as (fk_name, null_rows, null_dollar_sales)",
        "total_rows",
    ).select("fk_name", "null_rows", "total_rows", "null_dollar_sales")
