"""Screener and coin snapshots: tiers, latest file, upserts, tier runs and rankings."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow.operators import listings as lst

T = dt.datetime


def test_coin_ranks_and_changes(spark):
    rows = []
    for snap, caps in [(T(2023, 6, 1), {"a": 3.0, "b": 2.0, "c": None}), (T(2023, 6, 2), {"a": 1.0, "b": 2.0, "c": 2.0})]:
        rows += [(snap, f"{c}-id", c.upper() if c != "c" else "B", c, 1.0, cap, None, 1.0, snap) for c, cap in caps.items()]
    coins = spark.createDataFrame(rows, "snapshot_at timestamp, coin_id string, symbol string, name string, current_price double, market_cap double, market_cap_rank int, total_volume double, last_updated timestamp")
    hist = {(r.snapshot_at.day, r.coin_id): (r.rank, r.previous_rank, r.rank_change) for r in lst.coin_rank_history(coins).collect()}
    assert hist == {(1, "a-id"): (1, None, None), (1, "b-id"): (2, None, None),
                    (2, "b-id"): (1, 2, 1), (2, "c-id"): (2, None, None), (2, "a-id"): (3, 1, -2)}
    assert [r.coin_id for r in lst.top_assets(coins, 2).collect()] == ["b-id", "c-id"]
    assert [tuple(r) for r in lst.coin_symbol_collisions(coins).collect()] == [("B", 2, ["b-id", "c-id"])]


def test_snapshots_applied_one_by_one_in_any_order_equal_all_at_once(spark, data_root):
    screens = spark.read.parquet(f"{data_root}/sf0.001/stock_screens.parquet")
    paths = [r[0] for r in screens.select("snapshot_path").distinct().orderBy("snapshot_path").limit(4).collect()]
    chosen = screens.filter(screens.snapshot_path.isin(paths))
    table = None
    for path in reversed(paths):
        table = lst.upsert_listings(screens.filter(screens.snapshot_path == path), table).cache()
    expected = lst.upsert_listings(chosen)
    assert sorted(map(str, table.collect())) == sorted(map(str, expected.collect()))


def test_largest_cap_move_skips_unknown_caps_and_prefers_the_latest(spark):
    columns = "snapshot_path string, snapshot_modified_at timestamp, symbol string, market_cap double"
    caps = {"A": [10.0, None, 4.0, 10.0], "B": [None, 3.0, None, None]}
    rows = [(f"s{i}", dt.datetime(2023, 1, 1 + i), s, cap) for s, known in caps.items() for i, cap in enumerate(known)]
    got = {r.symbol: tuple(r)[1:] for r in lst.listing_cap_moves(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"A": ("s2", "s3", 4.0, 10.0, 6.0), "B": (None,) * 5}
