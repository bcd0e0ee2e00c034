"""Incremental maintenance checked against brute-force replays of the batches, in order."""

from __future__ import annotations

import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfstar.jobs import common
from shelfstar.plans import incremental, silver
from shelfstar.plans.warehouse import Warehouse


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_household_keys_match_sequential_numbering(spark, tiny):
    txn = common.transactions(spark, tiny)
    # Each batch cleaned on its own: its valid lines, before any rule across batches.
    cleaned = silver.typed_lines(txn, mean_by=("batch_id",)).select("household", "geography", "batch_id")
    by_batch = {}
    for h, g, b in cleaned.collect():
        by_batch.setdefault(b, {}).setdefault(h, []).append(g)
    want, next_key = {}, 1
    for b in sorted(by_batch):
        for h in sorted((h for h in by_batch[b] if h not in want), key=lambda x: (x is None, x)):
            want[h] = (min(by_batch[b][h]), next_key)
            next_key += 1
    got = {r.household: (r.geography, r.household_key)
           for r in incremental.household_keys_by_batch(txn).collect()}
    assert got == want


def test_promotion_upserts_match_replay(spark, tiny):
    promos = common.promotions(spark, tiny)
    rows = [r.asDict() for r in promos.collect()]
    table = {}

    def order(r):
        return tuple((r[c] is None, r[c] or "" if c != "geography" else r[c] or 0)
                     for c in ("feature_desc", "display_desc", "geography"))

    for b, group in itertools.groupby(sorted(rows, key=lambda r: r["batch_id"]),
                                      key=lambda r: r["batch_id"]):
        chosen = {}
        for r in sorted(group, key=order):
            chosen.setdefault((r["upc"], r["store"], r["week"]), r)
        table.update(chosen)
    want = sorted((tuple(r.values()) for r in table.values()), key=repr)
    got = _rows(incremental.promotion_upserts(promos),
                ["upc", "store", "week", "feature_desc", "display_desc", "geography", "batch_id"])
    assert got == sorted(want, key=repr)


def test_silver_incremental_runs_equal_closed_form_and_replays_change_nothing(spark, tiny):
    txn = common.transactions(spark, tiny)
    batches = sorted(r[0] for r in txn.select("batch_id").distinct().collect())
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="t_inc_")
    wh.refresh_silver_transactions(txn, upto=batches[0])
    wh.refresh_silver_transactions(txn, upto=batches[len(batches) // 2])
    wh.refresh_silver_transactions(txn)
    want = _rows(silver.silver_transactions(txn, mean_by=("batch_id",)))
    assert _rows(wh.silver_transactions()) == want
    assert wh.refresh_silver_transactions(txn) == []
    wh.apply_transactions(txn.where(F.col("batch_id") == batches[-1]))
    assert _rows(wh.silver_transactions()) == want


def test_warehouse_in_two_refreshes_matches_full_fact(spark, tiny):
    txn, prod, promo = (common.transactions(spark, tiny), common.products(spark, tiny),
                        common.promotions(spark, tiny))
    first = txn.agg(F.min("batch_id")).first()[0]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="t_two_")
    wh.refresh(txn.where(F.col("batch_id") <= first),
               prod.where(F.regexp_replace("batch_id", "^full_load_", "") <= first),
               promo.where(F.col("batch_id") <= first))
    wh.refresh(txn, prod, promo)
    dims = wh.dimensions()
    fact = wh.sales_fact()

    from shelfstar.plans.star import Star
    final_silver = wh.silver_transactions()

    def natural(f, d):
        return (f.join(d.time.select("time_key", "day", "time_of_transaction"), "time_key", "left")
                .join(d.product.select("product_key", "upc"), "product_key", "left")
                .join(d.trade.select("trade_key", F.col("week").alias("trade_week")), "trade_key", "left")
                .select("transaction_key", "dollar_sales", "units", "coupon", "basket", "day",
                        "time_of_transaction", "upc", "trade_week"))

    ref_star = Star(final_silver, silver.silver_products(prod), silver.silver_promotions(promo))
    assert _rows(natural(fact, dims)) == _rows(natural(ref_star.fact, ref_star.dims))
    # A refresh without new batches changes nothing.
    assert not wh.refresh(txn, prod, promo).applied_anything
    assert fact.count() == fact.select("transaction_key").distinct().count()


class Stopped(Exception):
    pass


def _tables(wh):
    """Row sets of silver and fact, the fact with its product code instead of the key."""
    fact = wh.sales_fact().join(wh.dimensions().product.select("product_key", "upc"),
                                "product_key", "left")
    return (_rows(wh.silver_transactions()),
            _rows(fact, ["transaction_key", "dollar_sales", "units", "basket", "upc"]))


@pytest.mark.parametrize("stop_at", ["apply_products", "_refresh_fact"])
def test_a_stopped_refresh_is_resumed(spark, tiny, monkeypatch, stop_at):
    txn, prod, promo = (common.transactions(spark, tiny), common.products(spark, tiny),
                        common.promotions(spark, tiny))
    first = txn.agg(F.min("batch_id")).first()[0]
    early = (txn.where(F.col("batch_id") <= first),
             prod.where(F.regexp_replace("batch_id", "^full_load_", "") <= first),
             promo.where(F.col("batch_id") <= first))
    found = []
    for stops in (False, True):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix=f"t_{stop_at}_{stops}_")
        loads = [(txn, prod, promo)] if stop_at == "apply_products" else [early, (txn, prod, promo)]
        for load in loads[:-1]:
            wh.refresh(*load)
        if stops:
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                def stop(*args):
                    raise Stopped
                patch.setattr(wh, stop_at, stop)
                wh.refresh(*loads[-1])
        wh.refresh(*loads[-1])
        found.append(_tables(wh))
    assert found[0] == found[1]
