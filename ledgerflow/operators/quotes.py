"""Quote history: deduplication, price checks, returns and per-asset analytics, gaps and coverage.

Raw history (RAW) holds every fetched row; refetches restate days and deliveries repeat. The gold
table keeps one quote per asset and day, the latest fetch, and only if it passes the price checks.
Analytics run per asset ``(symbol, asset_class)`` in date order, one shuffle by asset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.operators.calendar import day_positions, expand_runs, missing_runs, trading_positions

ASSET = ["symbol", "asset_class"]
DAY_KEY = ["symbol", "asset_class", "quote_date"]
QUOTE_COLUMNS = ["symbol", "asset_class", "quote_date", "open", "high", "low", "close", "volume", "fetched_at"]
# Quantile sketch accuracy: a relative rank error of 1/10000, well inside a 1% bound.
QUANTILE_ACCURACY = 10_000


def latest_fetch_first() -> list[Column]:
    """Order that makes the winning fetch of a day come first: newest fetch, then greatest close and
    volume with nulls last; the remaining prices only make exact ties deterministic."""
    return [
        F.col("fetched_at").desc(),
        F.col("close").desc_nulls_last(),
        F.col("volume").desc_nulls_last(),
        F.col("open").desc_nulls_last(),
        F.col("high").desc_nulls_last(),
        F.col("low").desc_nulls_last(),
    ]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order``.

    ``row_number() = 1`` is planned as a group limit that also runs before the shuffle, so a key with
    very many rows is cut to one row per input partition before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def clean_quotes(history: DataFrame) -> DataFrame:
    """One quote per asset and day: the latest fetch wins; repeated deliveries count once."""
    return keep_first(history.select(*QUOTE_COLUMNS), DAY_KEY, latest_fetch_first())


def quote_problems(df: DataFrame) -> Column:
    """Names of the failed price checks of a row, in a fixed order (empty when the row is valid)."""
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    non_positive = F.coalesce(o <= 0, F.lit(False)) | F.coalesce(h <= 0, F.lit(False)) | F.coalesce(
        lo <= 0, F.lit(False)
    ) | F.coalesce(c <= 0, F.lit(False))
    high_below_low = F.coalesce(h < lo, F.lit(False))
    outside = (
        (F.coalesce((o < lo) | (o > h), F.lit(False)) | F.coalesce((c < lo) | (c > h), F.lit(False)))
        & F.coalesce(h >= lo, F.lit(False))
    )
    checks = [
        ("close_missing", c.isNull()),
        ("non_positive", non_positive),
        ("high_below_low", high_below_low),
        ("outside_range", outside),
        ("volume_negative", F.coalesce(v < 0, F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull())


def quote_validation(history: DataFrame) -> DataFrame:
    """Raw rows failing at least one price check, each with the list of failed checks."""
    return (
        history.select(*QUOTE_COLUMNS)
        .withColumn("problems", quote_problems(history))
        .filter(F.size("problems") > 0)
    )


def valid_quotes(history: DataFrame) -> DataFrame:
    """The gold table: the deduplicated quotes whose winning fetch passes every price check."""
    clean = clean_quotes(history)
    return clean.filter(F.size(quote_problems(clean)) == 0)


def daily_returns(valid: DataFrame) -> DataFrame:
    """Close-to-close return against each asset's previous quote, however many days back."""
    w = Window.partitionBy(*ASSET).orderBy("quote_date")
    return (
        valid.select(
            *ASSET,
            "quote_date",
            F.lag("quote_date").over(w).alias("prev_date"),
            "close",
            F.lag("close").over(w).alias("prev_close"),
        )
        .filter(F.col("prev_date").isNotNull())
        .withColumn("daily_return", F.col("close") / F.col("prev_close") - 1)
    )


def moving_averages(valid: DataFrame, windows: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Simple moving averages of the close over the last ``n`` quotes, null until ``n`` quotes exist."""
    w = Window.partitionBy(*ASSET).orderBy("quote_date")
    cols = []
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        cols.append(
            F.when(F.count("close").over(frame) == n, F.avg("close").over(frame)).alias(f"ma_{n}")
        )
    return valid.select(*ASSET, "quote_date", "close", *cols)


def volatility(returns: DataFrame) -> DataFrame:
    """Per asset: number of returns, their mean and sample standard deviation (null for one return)."""
    return returns.groupBy(*ASSET).agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("stddev_return"),
    )


def max_drawdown(valid: DataFrame) -> DataFrame:
    """Per asset: the largest fall of the close from its running peak, with peak and trough dates.

    The running peak and the date it was first reached come from growing windows; the trough is the
    earliest date with the largest drawdown. Both dates are null when the close never falls.
    """
    w = Window.partitionBy(*ASSET).orderBy("quote_date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prior_peak = F.max("close").over(before)
    new_peak_date = F.when(prior_peak.isNull() | (F.col("close") > prior_peak), F.col("quote_date"))
    staged = valid.select(
        *ASSET,
        "quote_date",
        (1 - F.col("close") / F.max("close").over(upto)).alias("drawdown"),
        new_peak_date.alias("_new_peak"),
    ).withColumn("peak_date", F.last("_new_peak", ignorenulls=True).over(upto))
    return staged.groupBy(*ASSET).agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min_by(F.struct("quote_date", "peak_date"), F.struct(F.negative("drawdown"), F.col("quote_date"))).alias("_at"),
    ).select(
        *ASSET,
        "max_drawdown",
        F.when(F.col("max_drawdown") > 0, F.col("_at.peak_date")).alias("peak_date"),
        F.when(F.col("max_drawdown") > 0, F.col("_at.quote_date")).alias("trough_date"),
    )


def monthly_ohlc(valid: DataFrame) -> DataFrame:
    """Monthly bars per asset: first open, greatest high, least low, last close, summed volume, days."""
    return (
        valid.withColumn("month", F.date_format("quote_date", "yyyy-MM"))
        .groupBy(*ASSET, "month")
        .agg(
            F.min_by("open", "quote_date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "quote_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Each day's ``k`` largest and ``k`` smallest returns per asset class, ties to the smaller symbol.

    Each direction is its own ranked group limit, so only ``k`` rows per group and input partition
    reach the shuffle.
    """
    group = ["quote_date", "asset_class"]

    def ranked(direction: str, order: Column) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(order, F.col("symbol").asc())
        return (
            returns.select(*group, "symbol", "daily_return")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(*group, F.lit(direction).alias("direction"), F.col("rank").cast("int"), "symbol", "daily_return")
        )

    return ranked("up", F.col("daily_return").desc()).unionByName(ranked("down", F.col("daily_return").asc()))


def return_quantiles_approx(returns: DataFrame) -> DataFrame:
    """Per asset: exact return count and sketch-based 5th, 50th and 95th percentiles."""
    q = F.percentile_approx("daily_return", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), QUANTILE_ACCURACY)
    return (
        returns.groupBy(*ASSET)
        .agg(F.count(F.lit(1)).alias("returns"), q.alias("q"))
        .select(*ASSET, "returns", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def return_correlation(returns: DataFrame, coins: list[str], min_days: int = 30) -> DataFrame:
    """Pearson correlation of daily returns for every pair of the given coins.

    ``coins`` is a short list, so a date has few pairs: returns are joined with themselves by date and
    grouped by pair. A side that is constant over the common days gives a null correlation.
    """
    own = returns.filter((F.col("asset_class") == "crypto") & F.col("symbol").isin(coins) & F.col("daily_return").isNotNull())
    a = own.select("quote_date", F.col("symbol").alias("coin_a"), F.col("daily_return").alias("x"))
    b = own.select("quote_date", F.col("symbol").alias("coin_b"), F.col("daily_return").alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    pairs = a.join(b, "quote_date").filter("coin_a < coin_b").groupBy("coin_a", "coin_b")
    pairs = pairs.agg(F.count(F.lit(1)).cast("int").alias("common_days"), F.when(varies, correlation).alias("correlation"))
    return pairs.filter(F.col("common_days") >= min_days)


def compounded(change: Column, window: WindowSpec, base: float) -> Column:
    """``base`` grown by every relative ``change`` of the window; a change of -1 takes it to 0 for good."""
    growth = 1 + change
    level = F.exp(F.sum(F.when(growth > 0, F.log(growth)).otherwise(0.0)).over(window))
    return F.when(F.max(growth <= 0).over(window), 0.0).otherwise(base * level)


def market_index(returns: DataFrame, base: float = 100.0) -> DataFrame:
    """Daily equal-weighted index of each asset class, from the mean return of its assets.

    The level is a running product over the dates of a class.
    """
    days = returns.filter("daily_return is not null").groupBy("asset_class", "quote_date")
    days = days.agg(F.count(F.lit(1)).alias("assets"), F.avg("daily_return").alias("mean_return"))
    upto = Window.partitionBy("asset_class").orderBy("quote_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("index_level", compounded(F.col("mean_return"), upto, base))


def momentum_backtest(valid: DataFrame, months_back: int = 6, held_part: int = 5, base: float = 100.0) -> DataFrame:
    """Each month, hold the fifth of a class's assets that rose most over the half year before, against holding all.

    Assets are ranked by closes known when the month begins: the last of the month before and the last ``months_back``
    months earlier. An asset without a quote in the month returns 0. Needed closes are read off one window per asset.
    """
    month = F.year("quote_date") * 12 + F.month("quote_date") - 1
    closes = valid.groupBy(*ASSET, month.alias("month_no")).agg(F.max_by("close", "quote_date").alias("close"))
    by_month = Window.partitionBy(*ASSET).orderBy("month_no")

    def close_at(distance: int) -> Column:
        return F.first("close").over(by_month.rangeBetween(distance, distance))

    last = valid.groupBy("asset_class").agg(F.max(month).alias("last_month"))
    candidates = (
        closes.select(
            *ASSET,
            (F.col("month_no") + 1).alias("month_no"),
            (F.col("close") / close_at(-months_back)).alias("momentum"),
            F.coalesce(close_at(1) / F.col("close") - 1, F.lit(0.0)).alias("month_return"),
        )
        .filter("momentum is not null")
        .join(last, "asset_class")
        .filter("month_no <= last_month")
    )
    group = Window.partitionBy("asset_class", "month_no")
    place = F.row_number().over(group.orderBy(F.col("momentum").desc(), "symbol"))
    held = place <= F.ceil(F.count(F.lit(1)).over(group) / held_part)
    months = (
        candidates.withColumn("is_held", held)
        .groupBy("asset_class", "month_no")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count_if("is_held").alias("held"),
            F.avg(F.when(F.col("is_held"), F.col("month_return"))).alias("momentum_return"),
            F.avg("month_return").alias("market_return"),
        )
    )
    upto = Window.partitionBy("asset_class").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    name = F.format_string("%04d-%02d", F.floor(F.col("month_no") / 12), F.col("month_no") % 12 + 1)
    return months.select(
        "asset_class",
        name.alias("month"),
        "candidates",
        "held",
        "momentum_return",
        "market_return",
        compounded(F.col("momentum_return"), upto, base).alias("momentum_level"),
        compounded(F.col("market_return"), upto, base).alias("market_level"),
    )


def asset_scorecard(valid: DataFrame, listed: DataFrame) -> DataFrame:
    """Per asset: latest close, returns over a month, a quarter and a year, and the year's high, low and mean volume.

    A return compares the latest close with the latest one at least that many days older, and is null without one.
    ``listed`` adds ``name`` and ``market_cap`` by symbol and asset class where it has them.
    """
    dated = valid.withColumn("last_date", F.max("quote_date").over(Window.partitionBy(*ASSET)))

    def since(days: int) -> Column:
        old = F.when(F.col("quote_date") <= F.date_sub("last_date", days), F.col("quote_date"))
        return F.max_by("close", "quote_date") / F.max_by("close", old) - 1

    def past_year(column: str) -> Column:
        return F.when(F.col("quote_date") > F.date_sub("last_date", 365), F.col(column))

    cards = dated.groupBy(*ASSET).agg(
        F.max("quote_date").alias("last_date"),
        F.max_by("close", "quote_date").alias("last_close"),
        *[since(days).alias(f"return_{days}d") for days in (30, 91, 365)],
        F.max(past_year("high")).alias("high_1y"),
        F.min(past_year("low")).alias("low_1y"),
        F.avg(past_year("volume")).alias("mean_volume_1y"),
    )
    figures = [column for column in cards.columns if column not in ASSET]
    return cards.join(listed, ASSET, "left").select(*ASSET, "name", "market_cap", *figures)


def refetch_stats(history: DataFrame) -> DataFrame:
    """Per asset and month: days with a quote, days fetched more than once, and those whose close changed.

    A day's first and latest fetch are reduced to one row per day before months are counted.
    """
    fetches = history.groupBy(*DAY_KEY, "fetched_at").agg(F.max("close").alias("close"))
    days = fetches.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by(F.struct("close"), "fetched_at").alias("first"),
        F.max_by(F.struct("close"), "fetched_at").alias("latest"),
    )
    changed = (F.col("fetches") > 1) & ~F.col("first.close").eqNullSafe(F.col("latest.close"))
    return days.groupBy(*ASSET, F.date_format("quote_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("fetches") > 1).alias("refetched_days"),
        F.count_if(changed).alias("changed_days"),
    )


def quote_day_positions(quote_days: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Quote days ``(symbol, asset_class, quote_date)`` with ``below`` and ``is_trading`` of their market."""
    dates = quote_days.select(F.col("asset_class").alias("market"), F.col("quote_date").alias("day")).distinct()
    days = day_positions(trading_days, dates)
    return quote_days.join(
        days,
        (quote_days["asset_class"] == days["market"]) & (quote_days["quote_date"] == days["day"]),
    ).select(*DAY_KEY, "below", "is_trading")


def _asset_bounds(positioned: DataFrame) -> DataFrame:
    """Per asset: first and last quote dates and the trading positions just inside them."""
    return positioned.groupBy(*ASSET).agg(
        F.min_by(F.struct("quote_date", "below", "is_trading"), "quote_date").alias("first"),
        F.max_by(F.struct("quote_date", "below", "is_trading"), "quote_date").alias("last"),
        F.count_if("is_trading").cast("int").alias("present_days"),
    )


def quote_gaps(clean: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Runs of the market's trading days without a quote strictly between each asset's first and last quote.

    Non-trading days neither count nor break a run. Only the runs' endpoints are computed; the
    calendar is never joined to every asset.
    """
    positioned = quote_day_positions(clean.select(*DAY_KEY).distinct(), trading_days)
    bounds = _asset_bounds(positioned).select(
        *ASSET,
        F.col("first.below").alias("lo"),
        (F.col("last.below") - F.col("last.is_trading").cast("int")).alias("hi"),
    )
    present = positioned.filter("is_trading").select(*ASSET, F.col("below").alias("position"))
    runs = missing_runs(bounds, present, ASSET)
    positions = trading_positions(trading_days)
    start = positions.select(F.col("market").alias("m1"), F.col("position").alias("p1"), F.col("trade_date").alias("gap_start"))
    end = positions.select(F.col("market").alias("m2"), F.col("position").alias("p2"), F.col("trade_date").alias("gap_end"))
    return (
        runs.join(start, (runs["asset_class"] == start["m1"]) & (runs["run_start"] == start["p1"]))
        .join(end, (runs["asset_class"] == end["m2"]) & (runs["run_end"] == end["p2"]))
        .select(*ASSET, "gap_start", "gap_end", (F.col("run_end") - F.col("run_start") + 1).cast("int").alias("missing_days"))
    )


def quote_coverage(clean: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Per asset: share of the market's trading days between its first and last quote that have a quote."""
    positioned = quote_day_positions(clean.select(*DAY_KEY).distinct(), trading_days)
    expected = F.col("last.below") - F.col("first.below") + F.col("first.is_trading").cast("int")
    return _asset_bounds(positioned).select(
        *ASSET,
        F.col("first.quote_date").alias("first_date"),
        F.col("last.quote_date").alias("last_date"),
        expected.cast("int").alias("expected_days"),
        "present_days",
        F.try_divide(F.col("present_days").cast("double"), expected.cast("double")).alias("coverage"),
    )


def missing_quotes(assets: DataFrame, quote_days: DataFrame, trading_days: DataFrame, start, end) -> DataFrame:
    """Trading days of each asset's market in ``[start, end]`` without any quote row for the asset.

    ``assets`` has ``(symbol, asset_class)``; ``quote_days`` has ``(symbol, asset_class, quote_date)``,
    any row counting. Missing days are expanded run by run, so the work follows the output size.
    """
    positions = trading_positions(trading_days)
    window = (
        positions.filter((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") <= F.lit(end)))
        .groupBy("market")
        .agg((F.min("position") - 1).alias("lo"), F.max("position").alias("hi"))
    )
    listed = assets.select(*ASSET).distinct()
    bounds = listed.join(window, listed["asset_class"] == window["market"]).select(*ASSET, "lo", "hi")
    inside = quote_days.select(*DAY_KEY).filter(F.col("quote_date").between(F.lit(start), F.lit(end)))
    present = (
        inside.join(listed, ASSET, "left_semi")
        .join(positions, (F.col("asset_class") == F.col("market")) & (F.col("quote_date") == F.col("trade_date")))
        .select(*ASSET, "position")
        .distinct()
    )
    runs = missing_runs(bounds, present, ASSET)
    return expand_runs(runs, positions, ASSET, "asset_class").select(*DAY_KEY)
