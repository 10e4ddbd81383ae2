"""Stock screener snapshots and coin-market snapshots: screening, ranking, history and changes.

Snapshots are files (stocks) or timestamps (coins). The list of snapshots is small metadata, one row
per snapshot, so it is ordered once and joined back; the rows themselves are only ever filtered,
grouped or ranked within their own snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Cap tier cut-offs: large from 10e9 inclusive, mega from 200e9 inclusive.
LARGE_CAP = 10_000_000_000.0
MEGA_CAP = 200_000_000_000.0


class NoSnapshotError(RuntimeError):
    """Raised when no snapshot file is available."""


def cap_tier(market_cap: Column, large: float = LARGE_CAP, mega: float = MEGA_CAP) -> Column:
    """'mega', 'large' or 'other' (also for a null cap)."""
    return F.when(market_cap >= mega, "mega").when(market_cap >= large, "large").otherwise("other")


def screen_by_cap(screens: DataFrame, large: float = LARGE_CAP, mega: float = MEGA_CAP) -> DataFrame:
    """Rows with a market cap of at least ``large``, labelled 'mega' or 'large'.

    A plain range predicate on the stored column, so it reaches the Parquet scan as a pushed filter.
    """
    return screens.filter(F.col("market_cap") >= large).select(
        "snapshot_path", "symbol", "name", "market_cap", cap_tier(F.col("market_cap"), large, mega).alias("cap_tier")
    )


def snapshot_files(screens: DataFrame, suffix: str | None = ".csv") -> DataFrame:
    """Distinct snapshot files ``(snapshot_path, snapshot_modified_at)``, optionally by file suffix."""
    files = screens.select("snapshot_path", "snapshot_modified_at").distinct()
    if suffix:
        files = files.filter(F.col("snapshot_path").endswith(suffix))
    return files


def ordered_snapshots(screens: DataFrame, suffix: str | None = None) -> DataFrame:
    """Snapshot files numbered ``snapshot_no`` 1, 2, ... by modification time, ties by path.

    One row per snapshot file, so the ordering window runs over a small table.
    """
    w = Window.orderBy("snapshot_modified_at", "snapshot_path")
    return snapshot_files(screens, suffix).withColumn("snapshot_no", F.row_number().over(w).cast("int"))


def latest_snapshot_path(screens: DataFrame, suffix: str = ".csv") -> str:
    """Path of the newest snapshot file by modification time (ties: greatest path)."""
    newest = (
        snapshot_files(screens, suffix)
        .orderBy(F.col("snapshot_modified_at").desc(), F.col("snapshot_path").desc())
        .limit(1)
        .collect()
    )
    if not newest:
        raise NoSnapshotError("no snapshot file found")
    return newest[0]["snapshot_path"]


def latest_snapshot(screens: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Rows of the newest snapshot file. The chosen path becomes a literal filter pushed to the scan."""
    return screens.filter(F.col("snapshot_path") == F.lit(latest_snapshot_path(screens, suffix)))


def upsert_listings(screens: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge snapshots into a listing table keyed by symbol; ``current`` is the table so far (or None).

    Each symbol keeps the name and cap of the newest snapshot that holds it, by modification time, then
    path, and ``last_path`` names that snapshot. So the outcome is the same whether snapshots come one by
    one, all at once, late or repeatedly. ``active`` marks presence in the newest snapshot of all.
    """
    rows = screens.select(
        "symbol",
        F.struct("name", "market_cap").alias("listing"),
        F.col("snapshot_modified_at").alias("first_seen_at"),
        F.struct(F.col("snapshot_modified_at").alias("at"), F.col("snapshot_path").alias("path")).alias("seen"),
    )
    if current is not None:
        stored = F.struct(F.col("last_seen_at").alias("at"), F.col("last_path").alias("path"))
        rows = rows.unionByName(
            current.select("symbol", F.struct("name", "market_cap").alias("listing"), "first_seen_at", stored.alias("seen"))
        )
    newest = rows.agg(F.max("seen").alias("newest"))
    merged = rows.groupBy("symbol").agg(
        F.max_by("listing", "seen").alias("listing"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("seen").alias("seen"),
    )
    merged = merged.join(newest.select("newest", F.lit(True).alias("active")), merged["seen"] == newest["newest"], "left")
    return merged.select(
        "symbol",
        "listing.name",
        "listing.market_cap",
        "first_seen_at",
        F.col("seen.at").alias("last_seen_at"),
        F.coalesce("active", F.lit(False)).alias("active"),
        F.col("seen.path").alias("last_path"),
    )


def listing_cap_moves(screens: DataFrame) -> DataFrame:
    """Per symbol, the largest change of market cap between snapshots in a row that know its cap."""
    in_order = Window.partitionBy("symbol").orderBy("snapshot_modified_at", "snapshot_path")
    known = screens.filter("market_cap is not null")
    moves = known.select(
        "symbol",
        F.lag("snapshot_path").over(in_order).alias("from_snapshot"),
        F.col("snapshot_path").alias("to_snapshot"),
        F.lag("market_cap").over(in_order).alias("old_cap"),
        F.col("market_cap").alias("new_cap"),
        F.row_number().over(in_order).alias("place"),
    ).filter("place > 1")
    moves = moves.withColumn("cap_change", F.col("new_cap") - F.col("old_cap"))
    columns = ["from_snapshot", "to_snapshot", "old_cap", "new_cap", "cap_change"]
    largest = moves.groupBy("symbol").agg(
        F.max_by(F.struct(*columns), F.struct(F.abs("cap_change"), "place")).alias("move")
    )
    return screens.select("symbol").distinct().join(largest, "symbol", "left").select("symbol", *[f"move.{c}" for c in columns])


def listing_tier_history(screens: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which a symbol keeps the same cap tier, with validity intervals.

    Gaps and islands per symbol: a run breaks when the tier changes or the symbol misses a snapshot.
    """
    order = ordered_snapshots(screens)
    rows = screens.join(order, ["snapshot_path", "snapshot_modified_at"]).select(
        "symbol", "snapshot_no", "snapshot_modified_at", cap_tier(F.col("market_cap")).alias("tier")
    )
    w = Window.partitionBy("symbol").orderBy("snapshot_no")
    starts = rows.withColumn(
        "_new_run",
        F.when(
            (F.lag("snapshot_no").over(w) == F.col("snapshot_no") - 1) & (F.lag("tier").over(w) == F.col("tier")),
            F.lit(0),
        ).otherwise(F.lit(1)),
    ).withColumn("_run", F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("symbol", "_run").agg(
        F.first("tier").alias("tier"),
        F.min("snapshot_modified_at").alias("valid_from"),
        F.max("snapshot_no").alias("_last_no"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
    )
    nxt = order.select(F.col("snapshot_no").alias("_next_no"), F.col("snapshot_modified_at").alias("valid_to"))
    return runs.join(nxt, runs["_last_no"] + 1 == nxt["_next_no"], "left").select(
        "symbol", "tier", "valid_from", "valid_to", "snapshots"
    )


def listing_changes(screens: DataFrame) -> DataFrame:
    """Symbols added, removed or moved between cap tiers from the second-newest to the newest snapshot."""
    order = ordered_snapshots(screens)
    newest = order.agg(F.max("snapshot_no")).first()[0]
    if newest is None:
        raise NoSnapshotError("no snapshot file found")
    pick = order.filter(F.col("snapshot_no") >= newest - 1)
    rows = screens.join(pick, ["snapshot_path", "snapshot_modified_at"]).select(
        "symbol", "snapshot_no", cap_tier(F.col("market_cap")).alias("tier")
    )
    old = rows.filter(F.col("snapshot_no") == newest - 1).select("symbol", F.col("tier").alias("old_tier"))
    new = rows.filter(F.col("snapshot_no") == newest).select("symbol", F.col("tier").alias("new_tier"))
    both = old.join(new, "symbol", "full")
    change = (
        F.when(F.col("old_tier").isNull(), "added")
        .when(F.col("new_tier").isNull(), "removed")
        .when(F.col("old_tier") != F.col("new_tier"), "tier_changed")
    )
    return both.select("symbol", change.alias("change"), "old_tier", "new_tier").filter(F.col("change").isNotNull())


def sector_cap_summary(screens: DataFrame) -> DataFrame:
    """Per snapshot and sector: stocks, stocks with a cap, total and largest cap."""
    return screens.groupBy("snapshot_path", "sector").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count("market_cap").alias("with_cap"),
        F.sum("market_cap").alias("total_cap"),
        F.max("market_cap").alias("max_cap"),
    )


# ---- coin-market snapshots ----------------------------------------------------------------------


def coin_order() -> list[Column]:
    """Ranking order of coins within a snapshot: cap descending, then symbol, then coin id."""
    return [F.col("market_cap").desc(), F.col("symbol").asc(), F.col("coin_id").asc()]


def latest_coin_snapshot(coins: DataFrame) -> DataFrame:
    """Rows of the newest snapshot; the one-row maximum is broadcast to filter the rows."""
    newest = coins.agg(F.max("snapshot_at").alias("_newest"))
    return coins.join(F.broadcast(newest), coins["snapshot_at"] == newest["_newest"]).drop("_newest")


def top_assets(coins: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` coins with the largest market cap in the newest snapshot, ranked 1..k."""
    latest = latest_coin_snapshot(coins).filter(F.col("market_cap").isNotNull())
    w = Window.orderBy(*coin_order())
    return (
        latest.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "coin_id", "symbol", "name", "market_cap", "current_price")
    )


def ranked_coins(coins: DataFrame) -> DataFrame:
    """Every coin with a cap ranked within its snapshot."""
    w = Window.partitionBy("snapshot_at").orderBy(*coin_order())
    return coins.filter(F.col("market_cap").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))


def top_assets_per_snapshot(coins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest coins of every snapshot (a per-snapshot group limit)."""
    return ranked_coins(coins).filter(F.col("rank") <= k).select("snapshot_at", "rank", "coin_id", "market_cap")


def coin_rank_history(coins: DataFrame) -> DataFrame:
    """Each coin's rank per snapshot and its change since the preceding snapshot in the table."""
    snapshots = coins.select("snapshot_at").distinct()
    prev = snapshots.withColumn("previous_at", F.lag("snapshot_at").over(Window.orderBy("snapshot_at")))
    ranked = ranked_coins(coins).select("snapshot_at", "coin_id", "rank")
    current = ranked.join(prev, "snapshot_at")
    before = ranked.select(
        F.col("snapshot_at").alias("previous_at"), F.col("coin_id").alias("_coin"), F.col("rank").alias("previous_rank")
    )
    return current.join(
        before,
        (current["previous_at"] == before["previous_at"]) & (current["coin_id"] == before["_coin"]),
        "left",
    ).select(
        "snapshot_at", "coin_id", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change")
    )


def coin_symbol_collisions(coins: DataFrame) -> DataFrame:
    """Ticker symbols carried by two or more distinct coins in the newest snapshot."""
    per_coin = latest_coin_snapshot(coins).select("symbol", "coin_id").distinct()
    return (
        per_coin.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("coins"), F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
        .filter(F.col("coins") >= 2)
    )
