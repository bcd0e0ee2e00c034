"""Household segmentation and sales forecasting over the star schema.

Segments use recency, frequency and monetary (RFM) scores of 1-5 from approximate quintile
cut points (one aggregated row of sketches, so no global sort of households), plus coupon use.
Forecasts fit a linear trend to each commodity-and-store weekly series with the built-in
regression aggregates, so each series is reduced map-side and never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.cleaning import SENTINEL_ID
from shelfstar.plans.star import Star
from shelfstar.session import written_once

QUINTILES = [0.2, 0.4, 0.6, 0.8]


def _score(value: Column, cuts: Column) -> Column:
    """1 + the number of quintile cut points strictly below the value (1-5)."""
    return (F.lit(1) + F.size(F.filter(cuts, lambda c: c < value))).cast("int")


def household_segments(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row per known household: RFM measures, 1-5 scores and a named segment."""
    known = silver.where(F.col("household").isNotNull() & (F.col("household") != SENTINEL_ID))
    horizon = known.agg(F.max("day").alias("_last_day_overall"))
    per = known.groupBy("household").agg(
        F.coalesce(F.sum("dollar_sales"), F.lit(0)).cast("double").alias("dollar_sales"),
        F.count_distinct(F.when(F.col("basket") != SENTINEL_ID, F.col("basket"))).alias("baskets"),
        F.max("day").alias("last_day"),
        F.avg(F.col("coupon").cast("double")).alias("coupon_share"),
    )
    per = per.crossJoin(F.broadcast(horizon)).withColumn(
        "recency_days", F.col("_last_day_overall") - F.col("last_day")).drop("_last_day_overall")
    cuts = per.agg(
        F.percentile_approx("recency_days", QUINTILES, accuracy).alias("_r"),
        F.percentile_approx("baskets", QUINTILES, accuracy).alias("_f"),
        F.percentile_approx("dollar_sales", QUINTILES, accuracy).alias("_m"))
    scored = per.crossJoin(F.broadcast(cuts)).select(
        "household", "dollar_sales", "baskets", "last_day", "recency_days", "coupon_share",
        (F.lit(6) - _score(F.col("recency_days"), F.col("_r"))).alias("r_score"),
        _score(F.col("baskets"), F.col("_f")).alias("f_score"),
        _score(F.col("dollar_sales"), F.col("_m")).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
               .when((r <= 2) & (f >= 3), "at_risk")
               .when((r <= 2), "lapsed")
               .when((r >= 4) & (f <= 2), "new_or_occasional")
               .when(F.col("coupon_share") >= 0.5, "coupon_driven")
               .when(f >= 4, "loyal")
               .when(m >= 4, "big_spenders")
               .otherwise("regular"))
    return scored.withColumn("segment", segment)


def weekly_sales_forecast(star: Star, history_weeks: int = 13, horizon: int = 4) -> DataFrame:
    """Sales per commodity and store for the ``horizon`` weeks after the latest week in the data.

    A linear trend over the last ``history_weeks`` weeks, clipped at zero, next to their average. A
    week without sales counts as zero from the series' first week on; a series that had no sales in
    those weeks is left out.
    """
    weekly = written_once(
        star.sales("store", "week", product=["commodity"]).where(F.col("week").isNotNull())
        .groupBy("commodity", "store", "week")
        .agg(F.coalesce(F.sum("dollar_sales"), F.lit(0)).cast("double").alias("sales")), "weekly-sales")
    latest = weekly.agg(F.max("week").alias("last_week"))
    series = (weekly.groupBy("commodity", "store")
              .agg(F.min("week").alias("_first"), F.max("week").alias("_last"))
              .crossJoin(F.broadcast(latest))
              .where(F.col("_last") > F.col("last_week") - history_weeks)
              .withColumn("week", F.explode(F.sequence(
                  F.greatest("_first", F.col("last_week") - (history_weeks - 1)), "last_week"))))
    history = (series.alias("s").join(
        weekly.alias("w"), F.expr("s.commodity <=> w.commodity AND s.store <=> w.store "
                                  "AND s.week = w.week"), "left")
        .select("s.commodity", "s.store", "s.week", "s.last_week",
                F.coalesce("w.sales", F.lit(0.0)).alias("sales")))
    fit = history.groupBy("commodity", "store").agg(
        F.max("last_week").alias("last_week"),
        F.count(F.lit(1)).alias("weeks_used"),
        F.regr_slope("sales", "week").alias("slope"),
        F.regr_intercept("sales", "week").alias("intercept"),
        F.avg("sales").alias("recent_avg_sales"))
    steps = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    week = F.col("last_week") + F.col("horizon")
    trend = F.col("intercept") + F.col("slope") * week
    forecast = F.greatest(F.lit(0.0), F.coalesce(trend, F.col("recent_avg_sales")))
    return steps.select("commodity", "store", week.cast("int").alias("forecast_week"),
                        F.col("horizon").cast("int"), forecast.alias("forecast_dollar_sales"),
                        "slope", "recent_avg_sales", "weeks_used")
