"""Recover values that cleaning would lose, from a line's own text and from its basket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.parsing import is_number_text, pad_upc
from shelfstar.operators.cleaning import enforce_transaction_types
from shelfstar.session import written_once

# What all lines of one basket have in common.
OF_BASKET = ["household", "store", "geography", "week", "day", "time_of_transaction"]


def _present(name: str) -> Column:
    """The value, or NULL where it is missing or no valid geography."""
    return F.when(F.col(name).isin(1, 2), F.col(name)) if name == "geography" else F.col(name)


def _names(changed: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(changed[c], F.lit(c)) for c in sorted(changed)])).alias("repaired")


def repaired_lines(raw: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Landed lines in their silver types, with lost values put back; ``repaired`` names those columns.

    * Amounts written with a dollar sign are read without it.
    * A product code that is no number becomes its digits, if a known product has them as its code.
    * A value missing in a line is taken from its basket, if the other lines agree on one. Lines without a
      basket keep their gaps.

    Every line comes back once, and no readable value changes. Only lines that lack something are shuffled,
    to meet one row per basket. The typed lines are written once, since parsing their text takes most of the
    time and they are read three times.
    """
    amount = F.trim("dollar_sales")
    typed = enforce_transaction_types(
        raw.withColumn("signed", F.coalesce(amount.startswith("$"), F.lit(False)))
        .withColumn("dollar_sales", F.when(amount.startswith("$"), F.substr(amount, F.lit(2))).otherwise(amount)))
    changed = {"dollar_sales": F.col("signed") & F.col("dollar_sales").isNotNull()}
    lines = written_once(typed.withColumns({
        "faulty": F.col("upc").isNotNull() & ~is_number_text("upc"),
        "gap": F.col("basket").isNotNull() & F.greatest(*[_present(c).isNull() for c in OF_BASKET]),
    }), "typed-lines")

    faulty, gap = F.col("faulty"), F.col("gap")
    whole = lines.where(~(faulty | gap)).select(*raw.columns, _names(changed))

    baskets = lines.where("basket IS NOT NULL").groupBy("basket").agg(*[
        F.when(F.min(_present(c)) == F.max(_present(c)), F.min(_present(c))).alias(f"basket_{c}")
        for c in OF_BASKET])
    codes = silver_products.select(F.col("upc").alias("code"), F.lit(True).alias("known"))
    digits = pad_upc(F.nullif(F.regexp_replace("upc", "[^0-9]", ""), F.lit("")))
    found = (lines.where(faulty | gap).withColumn("code", F.when(faulty, digits).otherwise(F.col("upc")))
             .join(baskets, "basket", "left").join(codes, "code", "left"))
    values = {c: F.coalesce(_present(c), F.col(f"basket_{c}"), F.col(c)) for c in OF_BASKET}
    changed |= {c: _present(c).isNull() & F.col(f"basket_{c}").isNotNull() for c in OF_BASKET}
    changed["upc"] = faulty & F.col("known").isNotNull()
    values["upc"] = F.when(changed["upc"], F.col("code")).otherwise(F.col("upc"))
    return whole.unionByName(found.select(
        *[values.get(c, F.col(c)).alias(c) for c in raw.columns], _names(changed)))
