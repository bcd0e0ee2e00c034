"""Queries without a SQL statement, checked against brute-force Python over collected rows of
the smallest tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

from shelfstar.jobs import common
from shelfstar.plans import baskets, incremental, reports, silver


def _silver_rows(spark, tiny):
    return [r.asDict() for r in silver.silver_transactions(common.transactions(spark, tiny)).collect()]


def _basket_sets(rows):
    sets = defaultdict(set)
    for r in rows:
        if r["basket"] is not None and r["basket"] != -1 and r["upc"] is not None:
            sets[r["basket"]].add(r["upc"])
    return list(sets.values())


def test_frequent_itemsets(spark, tiny):
    st = silver.silver_transactions(common.transactions(spark, tiny))
    sets = _basket_sets([r.asDict() for r in st.collect()])
    n = len(sets)
    threshold = math.ceil(0.002 * n)
    counts = Counter()
    for s in sets:
        for k in (1, 2, 3):
            for combo in itertools.combinations(sorted(s), k):
                counts[combo] += 1
    want = {c: v for c, v in counts.items() if v >= threshold}
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_itemsets(st).collect()}
    assert got == want


def test_product_pair_affinity(spark, tiny):
    st = silver.silver_transactions(common.transactions(spark, tiny))
    sets = _basket_sets([r.asDict() for r in st.collect()])
    singles = Counter(u for s in sets for u in s)
    pairs = Counter(c for s in sets for c in itertools.combinations(sorted(s), 2))
    for min_baskets in (2, 3):
        want = {p: v for p, v in pairs.items() if v >= min_baskets}
        got = baskets.product_pair_affinity(st, min_baskets=min_baskets).collect()
        assert {(r.upc_a, r.upc_b): r.pair_baskets for r in got} == want
        for r in got:
            assert (r.baskets_a, r.baskets_b) == (singles[r.upc_a], singles[r.upc_b])
            assert math.isclose(r.lift, r.pair_baskets * len(sets) / (r.baskets_a * r.baskets_b))


def test_brand_switching(spark, tiny):
    txn, prod = common.transactions(spark, tiny), common.products(spark, tiny)
    st = silver.silver_transactions(txn)
    sp = silver.silver_products(prod)
    products = {r.upc: (r.commodity, r.brand) for r in sp.collect() if r.upc is not None}
    spend = defaultdict(lambda: defaultdict(float))
    day = {}
    for r in st.collect():
        if r.household in (None, -1) or r.basket in (None, -1) or r.upc not in products:
            continue
        commodity, brand = products[r.upc]
        key = (r.household, commodity, r.basket)
        spend[key][brand] += float(r.dollar_sales or 0)
        if r.day is not None:
            day[key] = min(day.get(key, r.day), r.day)
        else:
            day.setdefault(key, None)
    seqs = defaultdict(list)
    for (h, c, b), brands in spend.items():
        best = sorted(brands.items(), key=lambda kv: (-round(kv[1], 2), kv[0]))[0][0]
        seqs[(h, c)].append(((day[(h, c, b)] is not None, day[(h, c, b)] or 0), b, best))
    transitions = Counter()
    households = defaultdict(set)
    for (h, c), seq in seqs.items():
        seq.sort()
        for (_, _, a), (_, _, b) in zip(seq, seq[1:]):
            transitions[(c, a, b)] += 1
            households[(c, a, b)].add(h)
    got = {(r.commodity, r.from_brand, r.to_brand): (r.transitions, r.households)
           for r in baskets.brand_switching(st, sp).collect()}
    assert got == {k: (v, len(households[k])) for k, v in transitions.items()}


def _snapshots(spark, tiny):
    rows = [r.asDict() for r in common.products(spark, tiny).collect()]
    snaps = defaultdict(dict)
    for r in sorted(rows, key=lambda r: tuple((r[c] is None, r[c] or "") for c in
                                              ("product_description", "commodity", "brand", "product_size"))):
        if r["upc"] is not None:
            snaps[r["batch_id"]].setdefault(r["upc"], r)
    return snaps


def test_product_snapshot_diff(spark, tiny):
    snaps = _snapshots(spark, tiny)
    cols = ("product_description", "commodity", "brand", "product_size")
    want = {}
    order = sorted(snaps)
    for prev, cur in zip(order, order[1:]):
        a, b = snaps[prev], snaps[cur]
        for u in set(a) | set(b):
            if u not in a:
                want[(cur, u)] = "added"
            elif u not in b:
                want[(cur, u)] = "removed"
            elif any(a[u][c] != b[u][c] for c in cols):
                want[(cur, u)] = "changed"
    got = {(r.batch_id, r.upc): r.change
           for r in reports.product_snapshot_diff(common.products(spark, tiny)).collect()}
    assert got == want


def test_product_history_versions_cover_snapshots(spark, tiny):
    prod = common.products(spark, tiny)
    hist = reports.product_history(prod).collect()
    snaps = _snapshots(spark, tiny)
    holding = defaultdict(list)
    for b in sorted(snaps):
        for u in snaps[b]:
            holding[str(u).zfill(10)].append(b)
    by_upc = defaultdict(list)
    for r in hist:
        by_upc[r.upc].append(r)
    assert set(by_upc) == set(holding)
    for u, versions in by_upc.items():
        versions.sort(key=lambda r: r.valid_from)
        assert versions[0].valid_from == holding[u][0]
        assert [v.valid_to for v in versions[:-1]] == [v.valid_from for v in versions[1:]]
        assert versions[-1].valid_to is None and versions[-1].is_current
        assert not any(v.is_current for v in versions[:-1])
        attrs = [(v.product_description, v.commodity, v.brand, v.product_size,
                  v.product_size_standardized) for v in versions]
        assert all(x != y for x, y in zip(attrs, attrs[1:]))


def test_product_dimension_by_snapshot(spark, tiny):
    prod = common.products(spark, tiny)
    first = {}
    for r in prod.collect():
        u = None if r.upc is None else str(r.upc).zfill(10)
        first[u] = min(first.get(u, r.batch_id), r.batch_id)
    order = sorted(first, key=lambda u: (first[u], u is None, u or ""))
    want = {u: i + 1 for i, u in enumerate(order)}
    dim = incremental.product_dimension_by_snapshot(prod)
    got = {r.upc: r.product_key for r in dim.collect()}
    assert got == want
    current = {tuple(r) for r in silver.silver_products(prod).collect()}
    assert {tuple(r)[:-1] for r in dim.collect()} == current
