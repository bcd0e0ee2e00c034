"""The warehouse refresh: landed batches to silver tables, dimensions and the sales fact.

A refresh applies every landed batch not applied before. It first records which batches it will
apply and whether it is a full load, and last that it has finished. A refresh that stops part-way is
simply run again: it carries out the recorded load once more, in which a batch replaces its own rows,
and then whatever has landed since. A refresh without new batches writes nothing.

All pending batches are applied in one Spark job per table. Applying batches one at a time in
ascending batch order and replacing rows by key is the same as keeping, per key, the rows of
the newest batch, so the set of pending batches is handled at once:

* silver transactions (partitioned by ``day_block``, the 7-day block of ``day``, which is part
  of the line key): each batch is cleaned on its own (means per batch); per line key the rows of
  the newest batch win, rewriting the touched blocks only;
* silver products: one current row per UPC, newest snapshot first;
* silver promotions (partitioned by ``week``): per (upc, store, week) the newest survivor wins,
  and a key whose newest survivor is out of range has no row;
* dimensions grow insert-only, new members numbered after the current maximum key and stored as a
  partition of their own;
* the fact (also partitioned by ``day_block``) is upserted on ``transaction_key`` for the
  touched line keys, plus the lines whose product or promotion member arrived in this refresh,
  rewriting only the blocks holding them. Two small tables name the blocks in which lines wait for a
  product or promotion, so a refresh reads no older lines unless such a member arrives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.cleaning import filter_range
from shelfstar.operators.dedup import keep_newest_rows
from shelfstar.operators.merge import anti_join, semi_join
from shelfstar.plans.gold import (
    DIM_HOUSEHOLD,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_TIME,
    DIM_TRADE,
    Dimensions,
    DimensionSpec,
    build_dimension,
    household_members,
    max_key,
    overwrite_attributes,
    product_members,
    resolve_keys,
    store_members,
    summed_lines,
    time_members,
    trade_members,
)
from shelfstar.plans.silver import (
    promotion_survivors,
    silver_products,
    silver_transactions_with_batch,
)
from shelfstar.plans.star import Star
from shelfstar.schemas import (
    PROMOTION_KEY_COLUMNS,
    SALES_FACT_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
)
from shelfstar.session import catalog_prefix, work_dir
from shelfstar.sources.catalog import (
    COMPRESSION,
    TableStore,
    clustered,
    file_system,
    in_partitions,
)
from shelfstar.sources.present import read_if_present

SILVER_TABLES = ["silver_transactions", "silver_products", "silver_promotions"]
GOLD_TABLES = ["dim_time", "dim_product", "dim_household", "dim_store", "dim_trade", "sales_fact"]
BLOCK = ["day_block"]


def with_day_block(df: DataFrame) -> DataFrame:
    """Add the 7-day block of ``day`` (NULL for a NULL day), the partition column of the
    line-level tables; being a function of ``day`` it is a function of the line key."""
    return df.withColumn("day_block", F.expr("(day - 1) div 7").cast("int"))


@dataclass
class Load:
    """What a refresh set out to do, recorded before it writes anything."""

    number: int
    full: bool
    transactions: list[str]
    products: list[str]
    promotions: list[str]


LOAD_SCHEMA = ("number int, finished boolean, full boolean, transactions array<string>, "
               "products array<string>, promotions array<string>")


@dataclass
class RefreshResult:
    transactions_batches: list[str]
    products_batches: list[str]
    promotions_batches: list[str]

    @property
    def applied_anything(self) -> bool:
        return bool(self.transactions_batches or self.products_batches or self.promotions_batches)


def with_short_key(fact: DataFrame) -> DataFrame:
    """Fact rows with the transaction key as bytes, half as long as its text, for rows that move."""
    return fact.withColumn("transaction_key", F.unhex("transaction_key"))


def with_text_key(fact: DataFrame) -> DataFrame:
    return fact.withColumn("transaction_key", F.lower(F.hex("transaction_key")))


def blocks_of(lines: DataFrame) -> list[tuple]:
    """The blocks that lines lie in: at most one per stored week."""
    return [tuple(r) for r in lines.select(*BLOCK).distinct().collect()]


class Warehouse:
    """Silver and gold tables under ``root``, registered in the catalog as
    ``<prefix>silver.<table>`` and ``<prefix>gold.<table>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "",
                 update_products: bool = False):
        self.spark = spark
        self.store = TableStore(spark, root, prefix)
        self.root = root.rstrip("/")
        self.update_products = update_products
        self._copies: list[str] = []  # folders of rows that a refresh reads more than once

    def _written(self, rows: DataFrame) -> DataFrame:
        """``rows`` written once as columns, until ``drop_copies``: a checkpoint of whole lines takes many
        times the disk."""
        path = work_dir(self.spark, "refresh")
        self._copies.append(path)
        rows.write.option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop_copies(self) -> None:
        """Delete what this warehouse has written for its own refreshes, also for one that stopped."""
        while self._copies:
            files, path = file_system(self.spark, self._copies[-1])
            files.delete(path, True)
            self._copies.pop()

    # ------------------------------------------------------------------- applied batches
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_applied_batches"

    def applied_batches(self, source: str) -> DataFrame:
        schema = "source string, batch_id string"
        log = read_if_present(lambda: self.spark.read.schema(schema).parquet(self._log_path))
        if log is None:
            log = self.spark.createDataFrame([], schema)
        return log.where(F.col("source") == source).select("batch_id")

    def record_applied(self, source: str, batches: list[str]) -> None:
        if batches:
            rows = [(source, b) for b in batches]
            (self.spark.createDataFrame(rows, "source string, batch_id string")
             .coalesce(1).write.mode("append").parquet(self._log_path))

    def pending(self, bronze: DataFrame, source: str) -> list[str]:
        """Landed batch ids not applied yet, ascending (a short list: one id per run)."""
        ids = bronze.select("batch_id").distinct().join(
            self.applied_batches(source), "batch_id", "left_anti")
        return sorted(r[0] for r in ids.collect())

    # ------------------------------------------------------------------- loads in progress
    def _last_load(self, finished: bool) -> Row | None:
        """The latest started, or finished, load; the log has two rows per refresh."""
        log = read_if_present(lambda: self.spark.read.schema(LOAD_SCHEMA).parquet(
            f"{self.root}/_loads"))
        if log is None:  # nothing has been loaded yet
            return None
        return log.where(F.col("finished") == finished).orderBy(F.desc("number")).first()

    def _record_load(self, load: Load, finished: bool) -> None:
        row = (load.number, finished, load.full, load.transactions, load.products,
               load.promotions)
        (self.spark.createDataFrame([row], LOAD_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_loads"))

    def _open_load(self, pending: RefreshResult) -> Load:
        """The load that an earlier refresh began and did not finish, else a new one."""
        started, done = self._last_load(False), self._last_load(True)
        number = started["number"] if started else 0
        if started and (done is None or done["number"] < number):
            return Load(number, started["full"], started["transactions"], started["products"],
                        started["promotions"])
        load = Load(number + 1, not self.store.exists("silver", "silver_transactions"),
                    pending.transactions_batches, pending.products_batches,
                    pending.promotions_batches)
        self._record_load(load, False)
        return load

    # ------------------------------------------------------------------------- silver
    def refresh_silver_transactions(self, transactions: DataFrame,
                                    upto: str | None = None) -> list[str]:
        """Apply the pending transaction batches (those up to ``upto`` when given), each
        cleaned on its own, and record them as applied; returns the applied batch ids."""
        self.store.create_layers()
        pending = [b for b in self.pending(transactions, "transactions") if upto is None or b <= upto]
        if pending:
            self.apply_transactions(transactions.where(F.col("batch_id").isin(pending)))
            self.record_applied("transactions", pending)
            self.drop_copies()
        return pending

    def apply_transactions(self, rows: DataFrame,
                           full: bool = False) -> list[tuple] | None:
        """Merge landed transaction batches into silver; returns the blocks that hold their lines (None
        when the table was created, every line being new).

        Each batch is cleaned on its own. A ``full`` load cleans all landed rows together and writes
        the whole table. A batch that is applied again replaces its own rows.
        """
        cleaned = with_day_block(silver_transactions_with_batch(
            rows, () if full else ("batch_id",)))
        if full or not self.store.exists("silver", "silver_transactions"):
            # A first load touches every key: write the table directly.
            self.store.save("silver", "silver_transactions", cleaned, BLOCK)
            return None
        cleaned = self._written(cleaned)
        current = self.store.read("silver", "silver_transactions")
        applied = [r[0] for r in rows.select("batch_id").distinct().collect()]  # one id per run
        blocks = blocks_of(cleaned)
        in_blocks = in_partitions(current, blocks, BLOCK).where(~F.col("batch_id").isin(applied))
        merged = keep_newest_rows(
            in_blocks.unionByName(cleaned.select(*current.columns)),
            TRANSACTION_KEY_COLUMNS, "batch_id").distinct()
        self.store.replace_partitions("silver", "silver_transactions", merged, BLOCK, blocks)
        return blocks

    def apply_products(self, rows: DataFrame) -> None:
        fresh = silver_products(rows)
        self.store.upsert("silver", "silver_products", fresh, ["upc"])

    def apply_promotions(self, rows: DataFrame) -> None:
        survivors = promotion_survivors(rows)
        valid = filter_range(survivors).drop("batch_id")
        if not self.store.exists("silver", "silver_promotions"):
            self.store.save("silver", "silver_promotions", valid, ["week"])
            return
        current = self.store.read("silver", "silver_promotions")
        weeks = [tuple(r) for r in survivors.select("week").distinct().collect()]
        merged = anti_join(in_partitions(current, weeks, ["week"]), survivors, PROMOTION_KEY_COLUMNS).unionByName(
            valid.select(*current.columns))
        self.store.replace_partitions("silver", "silver_promotions", merged, ["week"], weeks)

    # --------------------------------------------------------------------------- gold
    def _add(self, name: str, rows: DataFrame, load: int) -> None:
        """Make ``rows`` what a load adds to a gold table: a partition of its own, so that a load that
        is run again replaces it."""
        rows = rows.withColumn("added", F.lit(load))
        if self.store.exists("gold", name):
            self.store.replace_partitions("gold", name, rows, ["added"], [(load,)])
        else:
            self.store.save("gold", name, rows, ["added"])

    def _grow(self, spec: DimensionSpec, candidates: DataFrame, load: int,
              update: bool = False) -> None:
        """Insert new members, and overwrite attributes when ``update``."""
        if not self.store.exists("gold", spec.name):
            self._add(spec.name, build_dimension(candidates, spec), load)
            return
        existing = self.store.read("gold", spec.name).where(F.col("added") != load)
        fresh = anti_join(candidates, existing, list(spec.natural_key)).checkpoint(eager=True)
        if update:
            kept = overwrite_attributes(existing.drop("added"), candidates, spec)
            kept = kept.join(existing.select(spec.key_name, "added"), spec.key_name)
            grown = build_dimension(fresh, spec, max_key(existing, spec))
            self.store.save("gold", spec.name, kept.unionByName(
                grown.withColumn("added", F.lit(load))), ["added"])
        elif not fresh.isEmpty():
            self._add(spec.name, build_dimension(fresh, spec, max_key(existing, spec)), load)

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        return self.store.read("gold", spec.name).drop("added")

    def dimensions(self) -> Dimensions:
        return Dimensions(*map(self.dimension, (DIM_TIME, DIM_PRODUCT, DIM_HOUSEHOLD, DIM_STORE,
                                                DIM_TRADE)))

    def refresh(self, transactions: DataFrame, products: DataFrame,
                promotions: DataFrame) -> RefreshResult:
        """Apply every landed batch not applied before, silver first, then dimensions, then
        the fact. The first refresh is a full load: all landed lines are cleaned together;
        later refreshes clean each new batch on its own."""
        self.store.create_layers()

        def pending() -> RefreshResult:
            return RefreshResult(self.pending(transactions, "transactions"),
                                 self.pending(products, "products"),
                                 self.pending(promotions, "promotions"))

        waiting = pending()
        if not waiting.applied_anything:
            return waiting
        load = self._open_load(waiting)
        self._apply(load, transactions, products, promotions)
        result = RefreshResult(load.transactions, load.products, load.promotions)
        rest = pending()  # landed after a load that had stopped
        if rest.applied_anything:
            more = self.refresh(transactions, products, promotions)
            result = RefreshResult(*(getattr(result, f) + getattr(more, f) for f in (
                "transactions_batches", "products_batches", "promotions_batches")))
        return result

    def _apply(self, load: Load, transactions: DataFrame, products: DataFrame,
               promotions: DataFrame) -> None:
        """Carry out one load. Every step can be repeated, so a stopped load is run again whole."""

        def batch_rows(df: DataFrame, batches: list[str]) -> DataFrame:
            return df.where(F.col("batch_id").isin(batches))

        blocks = None
        if load.transactions:
            blocks = self.apply_transactions(batch_rows(transactions, load.transactions), load.full)
        if load.products:
            self.apply_products(batch_rows(products, load.products))
        if load.promotions:
            self.apply_promotions(batch_rows(promotions, load.promotions))

        lines = self.store.read("silver", "silver_transactions")
        first_build = load.full or not self.store.exists("gold", "sales_fact")
        if first_build:
            new = lines
        elif blocks is None:  # no new transactions
            new = None
        else:  # a line that a newer batch had landed before stays as it is, with its fact row
            new = batch_rows(in_partitions(lines, blocks, BLOCK), load.transactions)
        if new is not None:
            self._grow(DIM_TIME, time_members(new), load.number)
            self._grow(DIM_HOUSEHOLD, household_members(new), load.number)
            self._grow(DIM_STORE, store_members(new), load.number)
        if load.products or first_build:
            self._grow(DIM_PRODUCT, product_members(self.store.read("silver", "silver_products")),
                       load.number, update=self.update_products)
        if load.promotions or first_build:
            self._grow(DIM_TRADE, trade_members(self.store.read("silver", "silver_promotions")),
                       load.number)

        if first_build:
            # With product code and week, so that waiting lines are found in the stored rows.
            self.store.save("gold", "sales_fact", self._fact_rows(lines, BLOCK), BLOCK, is_clustered=True)
            self._note_waiting(self.store.read("gold", "sales_fact"), load.number)
        else:
            self._refresh_fact(lines, new, load)
        self.record_applied("transactions", load.transactions)
        self.record_applied("products", load.products)
        self.record_applied("promotions", load.promotions)
        self._record_load(load, True)
        self.drop_copies()

    def _note_waiting(self, rows: DataFrame, load: int) -> None:
        """Remember where lines wait for a member: the blocks of each unknown product, and those of each
        week that has lines without promotion."""
        self._add("waiting_products", rows.where("product_key IS NULL").select("upc", *BLOCK)
                  .distinct(), load)
        self._add("waiting_weeks", rows.where("trade_key IS NULL").select("week", *BLOCK)
                  .distinct(), load)

    def _late_lines(self, lines: DataFrame, load: int) -> list[DataFrame]:
        """Keys of the lines whose product or promotion came with this load, read only from the blocks
        where such lines wait."""
        found = []
        for spec, waiting, column in ((DIM_PRODUCT, "waiting_products", "upc"),
                                      (DIM_TRADE, "waiting_weeks", "week")):
            members = self.store.read("gold", spec.name).where(F.col("added") == load).select(
                *spec.natural_key)
            blocks = blocks_of(semi_join(self.store.read("gold", waiting), members.select(column)
                                         .distinct(), [column]))
            if blocks:
                found.append(semi_join(in_partitions(lines, blocks, BLOCK), members,
                                       list(spec.natural_key)).select(*TRANSACTION_KEY_COLUMNS))
        return found

    def _refresh_fact(self, lines: DataFrame, new: DataFrame | None, load: Load) -> None:
        """Build the fact rows of all lines that came with the new batches or whose member arrived."""
        late = self._late_lines(lines, load.number)
        parts = [] if new is None else [new]
        if late:
            keys = self._written(reduce(DataFrame.unionByName, late).distinct())
            # All lines of one key come from one batch, so no key is in both parts.
            older = in_partitions(lines, blocks_of(with_day_block(keys)), BLOCK).where(
                ~F.col("batch_id").isin(load.transactions))
            parts.append(semi_join(older, keys, TRANSACTION_KEY_COLUMNS))
        if not parts:
            return
        rows = self._written(with_short_key(self._fact_rows(reduce(DataFrame.unionByName, parts))))
        blocks = blocks_of(rows)
        current = in_partitions(self.store.read("gold", "sales_fact"), blocks, BLOCK)
        merged = anti_join(with_short_key(current), rows, ["transaction_key"]).unionByName(
            rows.select(*current.columns))
        self.store.replace_partitions("gold", "sales_fact", with_text_key(clustered(merged, BLOCK)), BLOCK,
                                      blocks, is_clustered=True)
        self._note_waiting(rows, load.number)

    def _fact_rows(self, lines: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Fact rows with their product code, week and block (the fact grain keeps ``day``, which fixes
        the block)."""
        return resolve_keys(with_day_block(summed_lines(lines)), self.dimensions(),
                            carry=["upc", "week", *BLOCK], cluster_by=cluster_by)

    # -------------------------------------------------------------------------- reads
    def silver_transactions(self) -> DataFrame:
        return self.store.read("silver", "silver_transactions").select(*SILVER_TRANSACTION_COLUMNS)

    def sales_fact(self) -> DataFrame:
        return self.store.read("gold", "sales_fact").select(*SALES_FACT_COLUMNS)

    def star(self) -> Star:
        """The stored tables, for reports that then read no landed rows."""
        dims = self.dimensions()
        return Star(self.silver_transactions(), self.store.read("silver", "silver_products"),
                    self.store.read("silver", "silver_promotions"), stored=vars(dims))

    def row_counts(self) -> DataFrame:
        """One row per table: (table_name, row_count), from the stored tables."""
        counts = None
        for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
            for name in names:
                c = self.store.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), "row_count")
                counts = c if counts is None else counts.unionByName(c)
        return counts


def maintained_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse kept beside the landed tables of ``folder``, whether or not it has been built."""
    return Warehouse(spark, f"{folder.rstrip('/')}/warehouse", catalog_prefix(folder))
