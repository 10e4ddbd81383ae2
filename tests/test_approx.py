"""Sketch-based queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import ledger, market


def _rank_bounds(sorted_values, q):
    n = len(sorted_values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return sorted_values[lo - 1], sorted_values[hi - 1]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_accounts_within_five_percent(spark, folder):
    rows = ledger.ledger_run(spark, folder).rows
    moves = rows.filter("kind = 'movement' and account_id is not null")
    exact = {r.value_date: r.n for r in moves.groupBy("value_date").agg(F.count_distinct("account_id").alias("n")).collect()}
    approx = {r.value_date: r.approx_accounts for r in ledger.distinct_accounts_per_day_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_movement_quantiles_within_rank_bounds(spark, folder):
    rows = ledger.ledger_run(spark, folder).rows.filter("kind = 'movement' and amount is not null")
    values = {}
    for r in rows.select("value_date", "amount").collect():
        values.setdefault(r.value_date, []).append(float(r.amount))
    for r in ledger.movement_quantiles_approx(spark, folder).collect():
        v = sorted(values[r.value_date])
        assert r.lines == len(v)
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            lo, hi = _rank_bounds(v, q)
            assert lo <= got <= hi


def test_return_quantiles_within_rank_bounds(spark, folder):
    values = {}
    for r in market.daily_returns(spark, folder).collect():
        values.setdefault((r.symbol, r.asset_class), []).append(r.daily_return)
    for r in market.return_quantiles_approx(spark, folder).collect():
        v = sorted(values[(r.symbol, r.asset_class)])
        assert r.returns == len(v)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = _rank_bounds(v, q)
            assert lo <= got <= hi
