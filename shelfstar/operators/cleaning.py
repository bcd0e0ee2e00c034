"""Row-level cleaning operators: imputation, default filling, validation filters and casts.

All of them are narrow transformations (no shuffle) except ``impute_mean``, which adds one
partially aggregated global (or per-batch) aggregate joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.parsing import (
    coupon_flag,
    is_number_text,
    parse_hhmm,
    parse_integer,
    parse_money,
)
from shelfstar.functions.text import KNOWN_COMMODITIES, UNKNOWN, whitelist

SENTINEL_ID = -1
ID_COLUMNS = ["household", "store", "basket"]

PRODUCT_DEFAULTS = {
    "product_description": "Unknown",
    "commodity": "Unknown",
    "brand": "Unknown",
    "product_size": "N/A",
}
PROMOTION_DEFAULTS = {"feature_desc": "Not Specified", "display_desc": "Not Specified"}


def _replace_columns(df: DataFrame, new: Mapping[str, object]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select(*[F.col(c) if c not in new else new[c].alias(c) for c in df.columns])


def impute_mean(df: DataFrame, money: str = "dollar_sales", count: str = "units",
                by: Sequence[str] = ()) -> DataFrame:
    """Parse the money column and fill missing money and count values with column means.

    ``money`` holds text: it is trimmed and parsed as a decimal rounded half-up to cents. A NULL
    source value takes the mean of all parseable values (rounded half-up to cents); unparseable
    text stays NULL. A NULL ``count`` takes the mean of the non-NULL counts truncated toward
    zero. Means are taken over every input row, or within each ``by`` group (few, such as the
    landed batches). A column with no usable value keeps its NULLs.

    The means are exact: the decimal sum over the count, never a floating average.
    """
    parsed = parse_money(money)
    stats = df.groupBy(*by).agg(
        F.sum(parsed).alias("_money_sum"),
        F.count(parsed).alias("_money_n"),
        F.sum(F.col(count).cast("bigint")).alias("_count_sum"),
        F.count(count).alias("_count_n"),
    ).select(
        *by,
        F.round(F.try_divide(F.col("_money_sum"), F.col("_money_n")), 2)
        .cast("decimal(12,2)").alias("_money_mean"),
        F.when(F.col("_count_n") > 0, F.expr("_count_sum div _count_n")).cast("int").alias("_count_mean"),
    )
    # One row per group, shipped to every task: a shuffle by group would send a large batch to one task.
    joined = (df.join(F.broadcast(stats), list(by), "left") if by
              else df.crossJoin(F.broadcast(stats)))
    out = _replace_columns(joined, {
        money: F.when(F.col(money).isNull(), F.col("_money_mean")).otherwise(parsed),
        count: F.coalesce(F.col(count), F.col("_count_mean")),
    })
    return out.select(*df.columns)


def fill_sentinel(df: DataFrame, columns: Sequence[str] = ID_COLUMNS,
                  value: int = SENTINEL_ID) -> DataFrame:
    """Missing ids become the sentinel (as text for text columns); other values are kept."""
    types = dict(df.dtypes)
    return _replace_columns(df, {
        c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in columns
    })


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = PRODUCT_DEFAULTS) -> DataFrame:
    """NULLs take fixed default labels; empty or blank strings are kept as they are."""
    return _replace_columns(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def filter_numeric_key(df: DataFrame, column: str = "upc") -> DataFrame:
    """Keep rows whose key, trimmed, reads as a number ('1e3' included); drop NULL and junk."""
    return df.where(is_number_text(column))


def filter_domain(df: DataFrame, coupon: str = "coupon", geography: str = "geography",
                  geographies: Sequence[int] = (1, 2)) -> DataFrame:
    """Keep rows with a known coupon flag and a valid geography; NULLs are dropped."""
    return df.where(F.col(coupon).isNotNull() & F.col(geography).isin(list(geographies)))


def filter_range(df: DataFrame, week_range: tuple[int, int] = (1, 104),
                 geography_range: tuple[int, int] = (1, 2), week: str = "week",
                 geography: str = "geography") -> DataFrame:
    """Keep rows whose week and geography lie in inclusive ranges; NULLs are dropped."""
    return df.where(F.col(week).between(*week_range) & F.col(geography).between(*geography_range))


def whitelist_category(df: DataFrame, column: str = "commodity",
                       allowed: Sequence[str] = KNOWN_COMMODITIES) -> DataFrame:
    """Values outside the allowed categories (exact match), NULL included, become 'Unknown'."""
    return _replace_columns(df, {column: whitelist(column, allowed, UNKNOWN)})


def enforce_transaction_types(df: DataFrame) -> DataFrame:
    """Cast raw transaction lines to the silver types without dropping rows.

    Unreadable values become NULL; upc text, units, geography, week and extra columns (such as
    batch_id) pass through unchanged.
    """
    return _replace_columns(df, {
        "dollar_sales": parse_money(F.col("dollar_sales").cast("string")),
        "time_of_transaction": parse_hhmm("time_of_transaction"),
        "household": parse_integer("household"),
        "store": parse_integer("store"),
        "basket": parse_integer("basket"),
        "day": parse_integer("day", "int"),
        "coupon": coupon_flag("coupon"),
    })
