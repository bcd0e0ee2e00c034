"""What happens on the shelves of each store: how price moves demand, and products that ran out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.cleaning import SENTINEL_ID
from shelfstar.plans.star import Star


def _known_store_week() -> Column:
    return F.col("store").isNotNull() & (F.col("store") != SENTINEL_ID) & F.col("week").isNotNull()


# ------------------------------------------------------------------------ price elasticity

def shelf_prices(star: Star) -> DataFrame:
    """``quantity`` sold and average ``price`` per product, store and week, at the regular price.

    Lines with a coupon, and weeks in which the store promoted the product, are left out. Lines are summed
    before products and promotions are looked up, so those joins move no single lines.
    """
    lines = star.sales("store", "week").where(
        _known_store_week() & (F.col("coupon") == 0) & (F.col("dollar_sales") > 0) & (F.col("units") > 0))
    weeks = lines.groupBy("upc", "store", "week").agg(
        F.sum("units").alias("quantity"),
        F.round(F.sum("dollar_sales") / F.sum("units"), 2).alias("price")).where("price > 0")
    return (weeks.join(star.silver_products.select("upc"), "upc", "left_semi")
            .join(star.silver_promotions.select("upc", "store", "week"), ["upc", "store", "week"],
                  "left_anti"))


def price_elasticity(star: Star) -> DataFrame:
    """Per product, the percentage by which units sold change when its price rises by one percent.

    The least-squares slope of log quantity on log price, with a level of its own for each store: only weeks
    of the same store are compared, so dear stores with many customers don't blur it. Spreads around each
    store's mean add up, so every store is one small row before the stores of a product meet. Without two
    prices in any store both figures are NULL; the standard error also without a degree of freedom.
    """
    price, quantity = F.log(F.col("price").cast("double")), F.log(F.col("quantity").cast("double"))
    stores = shelf_prices(star).groupBy("upc", "store").agg(
        F.count("*").alias("n"), (F.min("price") < F.max("price")).alias("varies"),
        (F.var_pop(price) * F.count("*")).alias("xx"), (F.var_pop(quantity) * F.count("*")).alias("yy"),
        (F.covar_pop(price, quantity) * F.count("*")).alias("xy"))
    fits = stores.groupBy("upc").agg(
        F.sum("n").alias("observations"), F.count("*").alias("stores"),
        F.sum(F.when(F.col("varies"), F.col("xx"))).alias("xx"), F.sum("yy").alias("yy"),
        F.sum(F.when(F.col("varies"), F.col("xy"))).alias("xy"))
    slope, freedom = F.col("xy") / F.col("xx"), F.col("observations") - F.col("stores") - 1
    unexplained = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    error = F.when(freedom > 0, F.sqrt(F.try_divide(unexplained, freedom * F.col("xx"))))
    return fits.select("upc", "observations", "stores", F.round(slope, 4).alias("elasticity"),
                       F.round(F.when(F.col("xx").isNotNull(), error), 4).alias("std_error"))


# ------------------------------------------------------------------------------- stockouts

def suspected_stockouts(silver_txn: DataFrame, max_chance: float = 0.002) -> DataFrame:
    """Runs of open weeks in which a store sold none of a product, too long to be chance.

    A store is open in the weeks in which it sold anything. ``chance`` is how likely so long a run is for a
    product that sells in as many of the store's weeks as this one does since its first sale. ``missed_units``
    takes the product's usual units of the other weeks. Only weeks with sales are held; each knows the open
    week after it, so no row is built for weeks without sales.
    """
    sold = (silver_txn.where(_known_store_week()).groupBy("store", "upc", "week")
            .agg(F.sum("units").alias("units")).checkpoint())
    by_week = Window.partitionBy("store").orderBy("week")
    store = by_week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    calendar = sold.select("store", "week").distinct().select(
        "store", "week", F.row_number().over(by_week).alias("at"),
        F.lag("week").over(by_week).alias("week_before"), F.lead("week").over(by_week).alias("from_week"),
        F.count("*").over(store).alias("last_at"), F.max("week").over(store).alias("last_week"))

    sales = Window.partitionBy("store", "upc").orderBy("at")
    product = sales.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_at = F.lead("at").over(sales)
    gaps = sold.join(calendar, ["store", "week"]).select(
        "store", "upc", "from_week", "last_week",
        F.when(next_at.isNull(), F.col("last_week")).otherwise(F.lead("week_before").over(sales))
        .alias("to_week"),
        (F.coalesce(next_at, F.col("last_at") + 1) - F.col("at") - 1).cast("int").alias("gap_weeks"),
        (F.col("last_at") - F.min("at").over(product) + 1).alias("open_weeks"),
        F.count("*").over(product).alias("sold_weeks"), F.sum("units").over(product).alias("units"),
    ).where("gap_weeks > 0")
    chance = F.pow(1 - F.col("sold_weeks") / F.col("open_weeks"), F.col("gap_weeks"))
    return gaps.select(
        "store", "upc", "from_week", "to_week", "gap_weeks",
        (F.col("to_week") == F.col("last_week")).alias("ongoing"), chance.alias("chance"),
        (F.col("gap_weeks") * F.col("units") / (F.col("open_weeks") - F.col("gap_weeks")))
        .alias("missed_units")).where(F.col("chance") < max_chance)
