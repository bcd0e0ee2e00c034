"""Reports on single households: hand-written histories, SQL, and held-out weeks."""

from __future__ import annotations

import pandas as pd
from shelfstar.jobs import analytics, common
from shelfstar.plans import silver
from shelfstar.plans.warehouse import maintained_warehouse


def chance_of_higher(risk: pd.Series, churned: pd.Series) -> float:
    """How often a churned household ranks above another one, ties counting half."""
    ranks, n = risk.rank(), churned.sum()
    return (ranks[churned].sum() - n * (n + 1) / 2) / (n * (~churned).sum())


def test_reports_read_a_maintained_warehouse(spark, tiny, tmp_path):
    wanted = [tuple(r) for r in analytics.coupon_effectiveness(spark, tiny).collect()]
    maintained_warehouse(spark, str(tmp_path)).refresh(
        common.transactions(spark, tiny), common.products(spark, tiny), common.promotions(spark, tiny))
    # This folder holds no landed tables at all.
    found = analytics.coupon_effectiveness(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert all(file.startswith(f"file://{tmp_path}/warehouse/silver") for file in found.inputFiles())
    assert analytics.promotion_lift(spark, str(tmp_path)).count() == len(wanted)
