"""Trading calendars as positions, so gaps and missing days are interval arithmetic, not pair lists.

Each market's trading days are numbered 1, 2, ... in date order. For any calendar day, ``below`` is
the number of that market's trading days on or before it. Runs of missing trading days between two
known positions are then the integers strictly between them, and only those runs are expanded, so
the work grows with the output rather than with assets times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def trading_positions(trading_days: DataFrame) -> DataFrame:
    """``(market, trade_date, position)``: each market's distinct trading days numbered in date order.

    The calendar holds one row per market and day, so each window partition is one market's days.
    """
    days = trading_days.select("market", "trade_date").distinct()
    by_date = Window.partitionBy("market").orderBy("trade_date")
    return days.withColumn("position", F.row_number().over(by_date).cast("int"))


def day_positions(trading_days: DataFrame, other_dates: DataFrame | None = None) -> DataFrame:
    """``(market, day, below, is_trading)`` for every calendar day of each market's span.

    The span covers the market's trading days and, when given, the dates in ``other_dates``
    (columns ``market``, ``day``), so every date looked up later has a row.
    """
    spans = trading_days.select("market", F.col("trade_date").alias("day"))
    if other_dates is not None:
        spans = spans.unionByName(other_dates.select("market", "day"))
    bounds = spans.groupBy("market").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every_day = bounds.select("market", F.explode(F.sequence("first", "last")).alias("day"))
    trading = trading_days.select("market", F.col("trade_date").alias("day"), F.lit(True).alias("is_trading")).distinct()
    upto = Window.partitionBy("market").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        every_day.join(trading, ["market", "day"], "left")
        .withColumn("is_trading", F.coalesce("is_trading", F.lit(False)))
        .withColumn("below", F.sum(F.col("is_trading").cast("int")).over(upto).cast("int"))
    )


def missing_runs(
    boundaries: DataFrame,
    present: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Runs of positions strictly between consecutive known positions of each key.

    ``boundaries`` gives ``(keys, lo, hi)``: positions ``lo + 1 .. hi`` are considered. ``present``
    gives ``(keys, position)`` for positions that are filled, each once. Returns ``(keys, run_start, run_end)``
    for every maximal run of considered positions that are not present.
    """
    marks = boundaries.select(*keys, F.col("lo").alias("position")).unionByName(
        boundaries.select(*keys, (F.col("hi") + 1).alias("position"))
    )
    inside = present.join(boundaries, keys).filter(
        (F.col("position") > F.col("lo")) & (F.col("position") <= F.col("hi"))
    ).select(*keys, "position")
    points = marks.unionByName(inside)
    nxt = F.lead("position").over(Window.partitionBy(*keys).orderBy("position"))
    return (
        points.select(*keys, "position", nxt.alias("next_position"))
        .filter(F.col("next_position") - F.col("position") > 1)
        .select(*keys, (F.col("position") + 1).alias("run_start"), (F.col("next_position") - 1).alias("run_end"))
    )


def expand_runs(runs: DataFrame, positions: DataFrame, keys: list[str], market_col: str) -> DataFrame:
    """One row per position of each run, with its trading date (``quote_date``)."""
    by_position = positions.select("market", "trade_date", "position")
    expanded = runs.select(*keys, F.explode(F.sequence("run_start", "run_end")).alias("position"))
    return expanded.join(
        by_position,
        (expanded[market_col] == by_position["market"]) & (expanded["position"] == by_position["position"]),
    ).select(*keys, F.col("trade_date").alias("quote_date"))
