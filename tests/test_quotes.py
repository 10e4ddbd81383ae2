"""Quote cleaning, checks, analytics and calendar gaps on small hand-made histories."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators import quotes as qt

D = dt.date
T = dt.datetime


def q(symbol, day, close, fetched, open_=None, high=None, low=None, volume=100, cls="stock"):
    o = close if open_ is None else open_
    if o is None:
        o = 1.0
    h = max(x for x in (o, close) if x is not None) if high is None else high
    lo = min(x for x in (o, close) if x is not None) if low is None else low
    return (symbol, cls, day, o, h, lo, close, volume, fetched)


@settings(max_examples=8, deadline=None)
@given(
    trading=st.sets(st.integers(0, 40), min_size=1, max_size=30),
    present=st.dictionaries(st.sampled_from(["A", "B", "C"]), st.sets(st.integers(0, 40), max_size=20), max_size=3),
    window=st.tuples(st.integers(0, 40), st.integers(0, 40)),
)
def test_missing_quotes_equal_brute_force(spark, trading, present, window):
    start_day = D(2022, 1, 3)
    def day(i):
        return start_day + dt.timedelta(days=i)

    lo, hi = min(window), max(window)
    calendar = spark.createDataFrame([("stock", day(i)) for i in trading], "market string, trade_date date")
    assets = spark.createDataFrame([(s, "stock") for s in ["A", "B", "C"]], "symbol string, asset_class string")
    rows = [(s, "stock", day(i)) for s, days in present.items() for i in days]
    quote_days = spark.createDataFrame(rows, "symbol string, asset_class string, quote_date date")
    got = sorted((r.symbol, r.quote_date) for r in qt.missing_quotes(assets, quote_days, calendar, day(lo), day(hi)).collect())
    expected = sorted(
        (s, day(i)) for s in ["A", "B", "C"] for i in trading if lo <= i <= hi and i not in present.get(s, set())
    )
    assert got == expected


def test_correlation_with_a_constant_coin_is_null(spark):
    day = lambda i: dt.date(2023, 1, 1) + dt.timedelta(days=i)
    rows = [(c, "crypto", day(i), r) for i in range(40) for c, r in (("a", i % 5 / 10), ("b", i % 5 / 5), ("fixed", 0.0))]
    returns = spark.createDataFrame(rows, "symbol string, asset_class string, quote_date date, daily_return double")
    got = {(r.coin_a, r.coin_b): r.correlation for r in qt.return_correlation(returns, ["a", "b", "fixed"]).collect()}
    assert abs(got.pop(("a", "b")) - 1) < 1e-9
    assert got == {("a", "fixed"): None, ("b", "fixed"): None}


def test_market_index_compounds_mean_returns(spark):
    day = lambda i: dt.date(2023, 1, i)
    rows = [("a", "stock", day(1), 0.1), ("b", "stock", day(1), 0.3), ("a", "stock", day(3), -0.5), ("a", "stock", day(2), None)]
    returns = spark.createDataFrame(rows, "symbol string, asset_class string, quote_date date, daily_return double")
    got = qt.market_index(returns).orderBy("quote_date").collect()
    assert [(r.assets, round(r.index_level, 6)) for r in got] == [(2, 120.0), (1, 60.0)]


def test_momentum_holds_past_winners_and_a_vanished_asset_returns_nothing(spark):
    closes = {"up": [1, 1, 1, 1, 1, 1, 3], "flat": [2] * 8, "down": [4, 4, 4, 4, 4, 4, 2, 3]}
    rows = [(s, "stock", dt.date(2022, m + 1, 5), float(c)) for s, values in closes.items() for m, c in enumerate(values)]
    valid = spark.createDataFrame(rows, "symbol string, asset_class string, quote_date date, close double")
    (got,) = qt.momentum_backtest(valid).collect()
    assert (got.month, got.candidates, got.held, got.momentum_return, round(got.market_return, 6)) == ("2022-08", 3, 1, 0.0, 0.166667)
    assert round(got.momentum_level, 6) == 100.0 and round(got.market_level, 4) == 116.6667


def test_scorecard_compares_with_the_latest_close_old_enough(spark):
    last = dt.date(2023, 6, 1)
    back = {0: (10.0, None), 29: (9.0, 4), 31: (8.0, 6), 364: (7.0, None), 365: (5.0, 1000)}
    rows = [("s", "stock", last - dt.timedelta(days=d), c + 1, c - 1, c, v) for d, (c, v) in back.items()]
    valid = spark.createDataFrame(rows, "symbol string, asset_class string, quote_date date, high double, low double, close double, volume long")
    listed = spark.createDataFrame([("s", "crypto", "other", 1.0)], "symbol string, asset_class string, name string, market_cap double")
    (got,) = qt.asset_scorecard(valid, listed).collect()
    assert (got.name, got.last_date, got.last_close) == (None, last, 10.0)
    assert [round(x, 6) for x in (got.return_30d, got.return_91d, got.return_365d)] == [0.25, 0.428571, 1.0]
    assert (got.high_1y, got.low_1y, got.mean_volume_1y) == (11.0, 6.0, 5.0)
