"""Market store jobs: screener snapshots, coin rankings, the quote RAW and GOLD tables and the fetch work list.

Each ``(spark, sf_dir)`` function runs one job over the tables stored in ``sf_dir``; jobs that write
do so in a new run folder under the shared work root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import listings as lst
from ledgerflow.operators import quotes as qt
from ledgerflow.session import checkpointed, configure, run_folder
from ledgerflow.sinks import jdbc
from ledgerflow.sinks.archive import live_files, merge_small_files, read_archive
from ledgerflow.sinks.files import append_unseen, publish_csv, read_published, show_version, write_version
from ledgerflow.sources.tables import read_table

# History window the fetchers maintain, and the split of fetched rows into two delivery batches.
HISTORY_START = dt.date(2022, 1, 3)
HISTORY_END = dt.date(2023, 6, 30)
SECOND_BATCH_FROM = dt.datetime(2023, 1, 1)
TOP_COINS = 100
CORRELATED_COINS = 20


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, sf_dir, name)


# ---- screener snapshots -------------------------------------------------------------------------


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.latest_snapshot(_table(spark, sf_dir, "stock_screens"))


def screen_by_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.screen_by_cap(_table(spark, sf_dir, "stock_screens"))


def publish_latest(screens: DataFrame, root: str) -> DataFrame:
    """Publish the newest snapshot under ``<root>/published/<file name>`` and read it back."""
    spark = screens.sparkSession
    path = lst.latest_snapshot_path(screens)
    rows = screens.filter(F.col("snapshot_path") == F.lit(path))
    target = f"{root}/published/{path.rsplit('/', 1)[-1]}"
    publish_csv(rows, target)
    return read_published(spark, target, rows.schema)


def publish_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return publish_latest(_table(spark, sf_dir, "stock_screens"), run_folder(spark, "publish_snapshot"))


def current_listings(screens: DataFrame) -> DataFrame:
    """Mega- and large-cap stocks of the newest snapshot."""
    return lst.screen_by_cap(lst.latest_snapshot(screens)).select(
        "symbol", "name", "market_cap", "cap_tier", "snapshot_path"
    )


def refresh_listings_into(screens: DataFrame, root: str) -> DataFrame:
    """Screen the newest snapshot and publish it to ``<root>/published/listings``, replacing the old list."""
    listings = current_listings(screens)
    target = f"{root}/published/listings"
    publish_csv(listings, target)
    return read_published(screens.sparkSession, target, listings.schema)


def replace_listings(
    listings: DataFrame, target: str, url: str, table: str = "listings", properties: dict[str, str] | None = None
) -> None:
    """Replace the published stock list both in the folder ``target`` and in the database ``table``.

    Both copies are written in full before either is shown, so readers of both keep the last complete list if a run breaks.
    """
    version = write_version(listings, target)
    jdbc.write_incoming(listings, url, table, properties)
    jdbc.swap_in(listings.sparkSession, url, table, properties)
    show_version(listings.sparkSession, version)


def refresh_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return refresh_listings_into(_table(spark, sf_dir, "stock_screens"), run_folder(spark, "refresh_listings"))


def upsert_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge every snapshot into a stored listing table, then re-apply them to show it changes nothing."""
    screens = _table(spark, sf_dir, "stock_screens")
    target = run_folder(spark, "upsert_listings")
    lst.upsert_listings(screens).write.parquet(f"{target}/v1")
    again = lst.upsert_listings(screens, spark.read.parquet(f"{target}/v1"))
    again.write.parquet(f"{target}/v2")
    return spark.read.parquet(f"{target}/v2").select(
        "symbol", "name", "market_cap", "first_seen_at", "last_seen_at", "active"
    )


def listing_cap_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stock's largest change of market cap from one snapshot to the next."""
    return lst.listing_cap_moves(_table(spark, sf_dir, "stock_screens"))


def listing_tier_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.listing_tier_history(_table(spark, sf_dir, "stock_screens"))


def listing_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.listing_changes(_table(spark, sf_dir, "stock_screens"))


def sector_cap_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.sector_cap_summary(_table(spark, sf_dir, "stock_screens"))


# ---- coin snapshots -----------------------------------------------------------------------------


def top_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.top_assets(_table(spark, sf_dir, "coin_markets"), TOP_COINS)


def top_assets_per_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.top_assets_per_snapshot(_table(spark, sf_dir, "coin_markets"))


def coin_rank_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.coin_rank_history(_table(spark, sf_dir, "coin_markets"))


def coin_symbol_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lst.coin_symbol_collisions(_table(spark, sf_dir, "coin_markets"))


# ---- quotes -------------------------------------------------------------------------------------


def clean_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.clean_quotes(_table(spark, sf_dir, "quote_history"))


def quote_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine table of raw rows failing price checks, written to a run folder and read back."""
    target = run_folder(spark, "quote_validation")
    qt.quote_validation(_table(spark, sf_dir, "quote_history")).write.parquet(target)
    return spark.read.parquet(target)


def valid_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gold quote table, written to a run folder and read back."""
    target = run_folder(spark, "valid_quotes")
    qt.valid_quotes(_table(spark, sf_dir, "quote_history")).write.parquet(target)
    return spark.read.parquet(target)


def _gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.valid_quotes(_table(spark, sf_dir, "quote_history"))


def daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.daily_returns(_gold(spark, sf_dir))


def moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.moving_averages(_gold(spark, sf_dir))


def volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.volatility(qt.daily_returns(_gold(spark, sf_dir)))


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.max_drawdown(_gold(spark, sf_dir))


def monthly_ohlc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.monthly_ohlc(_gold(spark, sf_dir))


def top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.top_movers(qt.daily_returns(_gold(spark, sf_dir)))


def return_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.return_quantiles_approx(qt.daily_returns(_gold(spark, sf_dir)))


def return_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlations among the coins ranked 1 to 20 in the newest coin snapshot."""
    top = lst.top_assets(_table(spark, sf_dir, "coin_markets"), CORRELATED_COINS)
    coins = [r.coin_id for r in top.select("coin_id").collect()]
    return qt.return_correlation(qt.daily_returns(_gold(spark, sf_dir)), coins)


def quote_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.quote_gaps(_table(spark, sf_dir, "quote_history"), _table(spark, sf_dir, "trading_days"))


def quote_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return qt.quote_coverage(_table(spark, sf_dir, "quote_history"), _table(spark, sf_dir, "trading_days"))


def market_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily equal-weighted index of stocks and of coins."""
    return qt.market_index(qt.daily_returns(_gold(spark, sf_dir)))


def momentum_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly momentum strategy against holding everything, for stocks and for coins."""
    return qt.momentum_backtest(checkpointed(_gold(spark, sf_dir).select(*qt.DAY_KEY, "close")))


def newest_listings(screens: DataFrame, coins: DataFrame) -> DataFrame:
    """``symbol, asset_class, name, market_cap`` of every stock and coin in the newest snapshot of its kind."""
    stocks = lst.latest_snapshot(screens).select("symbol", F.lit("stock").alias("asset_class"), "name", "market_cap")
    newest = coins.agg(F.max("snapshot_at")).first()[0]
    latest = coins.filter(F.col("snapshot_at") == F.lit(newest))
    return stocks.unionByName(
        latest.select(F.col("coin_id").alias("symbol"), F.lit("crypto").alias("asset_class"), "name", "market_cap")
    ).distinct()


def asset_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The dashboard's main table: one row per asset with a valid quote."""
    listed = newest_listings(_table(spark, sf_dir, "stock_screens"), _table(spark, sf_dir, "coin_markets"))
    return qt.asset_scorecard(_gold(spark, sf_dir), listed)


def quote_refetch_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often days were fetched again, and with what effect on the close."""
    return qt.refetch_stats(_table(spark, sf_dir, "quote_history"))


def tracked_assets(screens: DataFrame, coins: DataFrame) -> DataFrame:
    """Assets the fetchers track: current large-cap stocks and the top coins (by coin id)."""
    stocks = current_listings(screens).select("symbol", F.lit("stock").alias("asset_class"))
    top = lst.top_assets(coins, TOP_COINS).select(F.col("coin_id").alias("symbol"), F.lit("crypto").alias("asset_class"))
    return stocks.unionByName(top)


def missing_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    assets = tracked_assets(_table(spark, sf_dir, "stock_screens"), _table(spark, sf_dir, "coin_markets"))
    history = _table(spark, sf_dir, "quote_history")
    return qt.missing_quotes(assets, history, _table(spark, sf_dir, "trading_days"), HISTORY_START, HISTORY_END)


def listed_latest_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest valid close of every current large-cap stock (null when it has no valid quote)."""
    listings = current_listings(_table(spark, sf_dir, "stock_screens")).select("symbol", "cap_tier")
    last = (
        _gold(spark, sf_dir)
        .filter(F.col("asset_class") == "stock")
        .groupBy("symbol")
        .agg(F.max("quote_date").alias("last_date"), F.max_by("close", "quote_date").alias("last_close"))
    )
    return listings.join(last, "symbol", "left")


def raw_batches(history: DataFrame) -> list[DataFrame]:
    """The delivery batches applied to the RAW table: older fetches, newer fetches, the newer again."""
    first = history.filter(F.col("fetched_at") < F.lit(SECOND_BATCH_FROM))
    second = history.filter(F.col("fetched_at") >= F.lit(SECOND_BATCH_FROM))
    return [first, second, second]


RAW_KEY = ["symbol", "asset_class", "quote_date", "fetched_at"]


def raw_order():
    return [F.col("close").desc_nulls_last(), F.col("volume").desc_nulls_last(), F.col("open").desc_nulls_last(),
            F.col("high").desc_nulls_last(), F.col("low").desc_nulls_last()]


def append_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the delivery batches to an empty RAW table; overlapping and repeated batches add nothing."""
    target = run_folder(spark, "append_raw")
    for batch in raw_batches(_table(spark, sf_dir, "quote_history").select(*qt.QUOTE_COLUMNS)):
        append_unseen(with_year_month(batch), target, RAW_KEY, raw_order(), partition_by=["year", "month"])
    return spark.read.parquet(target).select(*qt.QUOTE_COLUMNS)


def refresh_market(
    screens: DataFrame, coins: DataFrame, fetched: DataFrame, trading_days: DataFrame, root: str
) -> DataFrame:
    """One scheduled run over the store at ``root``; returns one row per listed asset.

    Publishes the stock list, adds the ``fetched`` quotes not yet stored to ``raw`` and ``archive``, and rebuilds the
    ``gold`` quotes and the ``to_fetch`` list from all stored ones. A repeated run leaves every table as it was.
    """
    spark = screens.sparkSession
    asset = ["symbol", "asset_class", "name", "market_cap"]
    stocks = refresh_listings_into(screens, root).withColumn("asset_class", F.lit("stock")).select(*asset)
    top = lst.top_assets(coins, TOP_COINS).drop("symbol").withColumnRenamed("coin_id", "symbol")
    listed = checkpointed(stocks.unionByName(top.withColumn("asset_class", F.lit("crypto")).select(*asset)))
    batch = with_year_month(fetched.select(*qt.QUOTE_COLUMNS))
    for store in ("raw", "archive"):
        append_unseen(batch, f"{root}/{store}", RAW_KEY, raw_order(), partition_by=["year", "month"])
    raw = read_archive(spark, f"{root}/raw")
    qt.valid_quotes(raw).write.mode("overwrite").parquet(f"{root}/gold")
    missing = qt.missing_quotes(listed, raw, trading_days, HISTORY_START, HISTORY_END)
    missing.write.mode("overwrite").parquet(f"{root}/to_fetch")
    last = spark.read.parquet(f"{root}/gold").groupBy(*qt.ASSET).agg(
        F.max("quote_date").alias("last_date"), F.max_by("close", "quote_date").alias("last_close")
    )
    gaps = spark.read.parquet(f"{root}/to_fetch").groupBy(*qt.ASSET).agg(F.count(F.lit(1)).alias("missing_days"))
    return listed.join(last, qt.ASSET, "left").join(gaps, qt.ASSET, "left").select(
        *asset, "last_date", "last_close", F.coalesce("missing_days", F.lit(0)).cast("bigint").alias("missing_days")
    )


def market_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A scheduled market run into an empty store."""
    tables = [_table(spark, sf_dir, name) for name in ("stock_screens", "coin_markets", "quote_history", "trading_days")]
    return refresh_market(*tables, run_folder(spark, "market_refresh"))


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("quote_date")).withColumn("month", F.month("quote_date"))


def archive_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive each RAW batch to Parquet partitioned by year and month, never rewriting archived rows."""
    target = run_folder(spark, "archive_parquet")
    for batch in raw_batches(_table(spark, sf_dir, "quote_history").select(*qt.QUOTE_COLUMNS)):
        append_unseen(with_year_month(batch), target, RAW_KEY, raw_order(), partition_by=["year", "month"])
    return spark.read.parquet(target).select(*qt.QUOTE_COLUMNS, "year", "month")


def compact_quote_archive(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of the quote archive at ``root``; returns what each month holds, and its files before and after."""
    configure(spark)
    files = F.count(F.lit(1))
    before = checkpointed(live_files(spark, root).groupBy("partition").agg(files.alias("files_before")))
    merge_small_files(spark, root, sort_by=["asset_class", "symbol", "quote_date", "fetched_at"])
    after = live_files(spark, root).groupBy("partition").agg(files.alias("files_after"))
    months = read_archive(spark, root).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_distinct(F.struct("symbol", "asset_class")).alias("assets"),
        F.sum(F.col("volume").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_volume"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    partition = F.format_string("year=%d/month=%d", "year", "month")
    return months.withColumn("partition", partition).join(before, "partition").join(after, "partition").drop("partition")
