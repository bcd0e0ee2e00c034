"""The star schema over the three landed tables, built on demand.

The silver transactions table feeds three dimensions and the fact, so it is checkpointed once
to the shared checkpoint folder (standing in for the written silver table) instead of being
recomputed from bronze by every consumer. Dimensions are built the first time they are needed,
and a report resolves only the foreign keys it uses: the fact's rows are one per transaction
key whatever keys are attached, so a report over products and households never joins (or
builds) the time and trade dimensions.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.keys import transaction_key
from shelfstar.operators.lookups import lookup, shipped
from shelfstar.plans.gold import (
    DIM_HOUSEHOLD,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_TIME,
    DIM_TRADE,
    Dimensions,
    build_dimension,
    fact_grain,
    household_members,
    product_members,
    store_members,
    summed_lines,
    time_members,
    trade_members,
)
from shelfstar.plans.silver import silver_products, silver_promotions, silver_transactions
from shelfstar.schemas import SALES_FACT_COLUMNS
from shelfstar.session import written_once

# Foreign key -> (dimension, natural key columns of the fact grain).
FOREIGN_KEYS = {
    "time_key": ("time", ["day", "week", "time_of_transaction"]),
    "product_key": ("product", ["upc"]),
    "household_key": ("household", ["household"]),
    "store_key": ("store", ["store"]),
    "trade_key": ("trade", ["upc", "store", "week"]),
}
MEASURES = ["dollar_sales", "units", "coupon", "basket"]


class Star:
    """Silver tables, dimensions (built on first use) and the sales fact."""

    def __init__(self, silver_txn: DataFrame, silver_prod: DataFrame, silver_promo: DataFrame,
                 stored: dict[str, DataFrame] | None = None, landed: DataFrame | None = None):
        """``stored`` holds dimensions that a warehouse keeps; its lines are read as they are. ``landed`` are
        the lines before cleaning, which are quick to count."""
        self.silver_transactions = silver_txn
        self.silver_products = silver_prod
        self.silver_promotions = silver_promo
        self._written = stored is not None
        self._dims: dict[str, DataFrame] = dict(stored or {})
        self._grain: DataFrame | None = None
        self._fact: DataFrame | None = None
        self._countable = silver_txn if landed is None else landed

    @functools.cached_property
    def size(self) -> int:
        """About how many lines there are, and not fewer than fact rows."""
        return self._countable.count()

    def _write_lines(self) -> None:
        """Write the silver lines once, as columns, for a star that reads them more than once."""
        if not self._written:
            self._written = True
            self.silver_transactions = written_once(self.silver_transactions, "star-lines")

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            if name in ("time", "household", "store"):  # members come from the lines themselves
                self._write_lines()
            st, sp, spr = self.silver_transactions, self.silver_products, self.silver_promotions
            builders = {
                "time": lambda: build_dimension(time_members(st), DIM_TIME),
                "product": lambda: build_dimension(product_members(sp), DIM_PRODUCT),
                "household": lambda: build_dimension(household_members(st), DIM_HOUSEHOLD),
                "store": lambda: build_dimension(store_members(st), DIM_STORE),
                "trade": lambda: build_dimension(trade_members(spr), DIM_TRADE),
            }
            self._dims[name] = builders[name]()
        return self._dims[name]

    def attributes(self, name: str, *columns: str) -> DataFrame:
        """A narrow projection of a dimension for joining attributes onto fact rows."""
        return self.dim(name).select(*columns)

    @property
    def dims(self) -> Dimensions:
        return Dimensions(self.dim("time"), self.dim("product"), self.dim("household"),
                          self.dim("store"), self.dim("trade"))

    def grain(self) -> DataFrame:
        if self._grain is None:
            self._grain = fact_grain(self.silver_transactions)
        return self._grain

    def sales(self, *columns: str, product: Sequence[str] = ()) -> DataFrame:
        """Fact rows with the natural ``columns`` of their members instead of keys, so no member is
        numbered or looked up. With ``product`` attributes, only rows whose product is known."""
        rows = self.grain().select("transaction_key", *dict.fromkeys([*columns, "upc"]), *MEASURES)
        if not product:
            return rows
        attributes = dict.fromkeys(["upc", *product])
        return rows.join(shipped(self.silver_products.select(*attributes)), "upc")

    def with_promotion(self, rows: DataFrame) -> DataFrame:
        """``rows`` of ``sales`` by upc, store and week, with the labels of the ``promotion`` that the product
        had there (NULL: none)."""
        members = self._dims.get("trade", self.silver_promotions)
        labelled = members.withColumn("promotion", F.struct("feature_desc", "display_desc"))
        return lookup(rows, labelled, DIM_TRADE.natural_key, "promotion", rows=self.size)

    def fact_with(self, *keys: str) -> DataFrame:
        """Fact rows (transaction key, measures) with only the requested foreign keys."""
        for key in keys:  # before the lines are read, since dimensions may write them
            self.dim(FOREIGN_KEYS[key][0])
        lines = out = summed_lines(self.silver_transactions)
        for key in keys:
            dim, natural = FOREIGN_KEYS[key]
            out = lookup(out, self.dim(dim), natural, key, rows=self.size)
        keyed = out.withColumn("transaction_key", transaction_key(lines.schema))  # moved by no join
        return keyed.select("transaction_key", *keys, *MEASURES)

    @property
    def fact(self) -> DataFrame:
        """The full sales fact, all five foreign keys resolved."""
        if self._fact is None:
            self._fact = self.fact_with(*FOREIGN_KEYS).select(*SALES_FACT_COLUMNS)
        return self._fact


def build_star(transactions: DataFrame, products: DataFrame, promotions: DataFrame) -> Star:
    """The star over all landed rows. Lines are copied only where a report also numbers
    members found in them; it then reads the columns it needs."""
    return Star(silver_transactions(transactions), silver_products(products),
                silver_promotions(promotions), landed=transactions)
