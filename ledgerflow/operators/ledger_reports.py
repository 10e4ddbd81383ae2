"""Monitoring and audit reports over the ledger's files, lines, cells and balances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import AMOUNT_TYPE, SERIES, TOTAL_TYPE
from ledgerflow.sources.ledger import fitting

# Quantile sketch accuracy: a relative rank error of 1/10000, well inside a 1% bound.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 1% keeps estimates far inside 5%.
DISTINCT_RSD = 0.01


def late_corrections(cells: DataFrame) -> DataFrame:
    """Account-date cells restated by a later file, with the first and final values and files involved."""
    known = cells.filter(
        F.col("amount").isNotNull() & F.col("name").isNotNull() & F.col("account_id").isNotNull()
    )
    return (
        known.groupBy("name", "account_id", "value_date")
        .agg(
            F.min_by("amount", "batch_seq").alias("first_amount"),
            F.min("batch_seq").alias("first_batch_seq"),
            F.max_by("amount", "batch_seq").alias("final_amount"),
            F.max("batch_seq").alias("final_batch_seq"),
            F.count(F.lit(1)).alias("files"),
        )
        .filter(F.col("files") >= 2)
        .withColumn("changed", F.col("final_amount") != F.col("first_amount"))
    )


def resent_file_changes(contract: DataFrame, ordered: DataFrame, line_cells: DataFrame) -> DataFrame:
    """Cells in which a date's kept movement file differs from each valid file that it replaced.

    Both files' cells meet in one group per replaced file and cell, so null names and ids match each other. Only dates
    with several valid files are read further than the file list.
    """
    kept = ordered.filter(F.col("kind") == "movement").select("batch_date", F.col("file_path").alias("kept_path"))
    valid = contract.filter(F.col("ok") & (F.col("kind") == "movement")).select("batch_date", "file_path")
    pairs = valid.join(kept, "batch_date").filter(F.col("file_path") != F.col("kept_path"))
    pairs = pairs.select("batch_date", F.col("file_path").alias("replaced_path"), "kept_path")
    sides = pairs.select("*", F.explode(F.array("replaced_path", "kept_path")).alias("file_path"))
    amount = fitting(F.col("total").cast(AMOUNT_TYPE), F.col("too_wide") > 0)
    is_new = F.col("file_path") == F.col("kept_path")
    cells = line_cells.join(sides, "file_path").withColumn("amount", amount)
    compared = cells.groupBy("batch_date", "replaced_path", "kept_path", "name", "account_id", "value_date").agg(
        F.bool_or(~is_new).alias("was"),
        F.bool_or(is_new).alias("is"),
        F.max(F.when(~is_new, F.col("amount"))).alias("old_amount"),
        F.max(F.when(is_new, F.col("amount"))).alias("new_amount"),
    )
    change = (
        F.when(~F.col("was"), "added")
        .when(~F.col("is"), "removed")
        .when(~F.col("old_amount").eqNullSafe(F.col("new_amount")), "changed")
    )
    return compared.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "batch_date", "replaced_path", "kept_path", "name", "account_id", "value_date", "change", "old_amount", "new_amount"
    )


def month_end_balances(spans: DataFrame, dates: DataFrame) -> DataFrame:
    """Each series' carried value on the last ledger date of every month that has ledger dates.

    Month ends are numbered, so a span tells which of them it covers and only those rows are built.
    """
    month = F.date_format("value_date", "yyyy-MM")
    is_end = F.coalesce(F.lead(month).over(Window.orderBy("date_order")) != month, F.lit(True)).cast("int")
    numbered = dates.select("*", month.alias("month"), is_end.alias("is_end"))
    numbered = numbered.withColumn("end_no", F.sum("is_end").over(Window.orderBy("date_order")))
    before = numbered.select(F.col("date_order").alias("start"), (F.col("end_no") - F.col("is_end")).alias("before"))
    upto = numbered.select(F.col("date_order").alias("stop"), F.col("end_no").alias("upto"))
    first = F.when(F.col("is_first"), F.lit(0)).otherwise(F.col("before")).cast("long")
    covered = spans.join(before, "start").join(upto, "stop").filter(first < F.col("upto"))
    rows = covered.select(*SERIES, "amount", "before", F.explode(F.sequence(first + 1, "upto")).alias("end_no"))
    ends = numbered.filter("is_end = 1").select("end_no", "month", "value_date")
    amount = F.when(F.col("end_no") > F.col("before"), F.col("amount"))
    return rows.join(ends, "end_no").select(*SERIES, "month", "value_date", amount.alias("amount"))


def ledger_daily_totals(spans: DataFrame, dates: DataFrame) -> DataFrame:
    """Per value date: the exact total of carried amounts and counts of series with and without one.

    Every cell changes the total by what its series carries from then on, less what it carried before,
    so the totals are a running sum over the dates. A date on which no series has a value has no total.
    """
    changes = spans.groupBy("value_date").agg(
        F.sum(F.coalesce("amount", F.lit(0)) - F.coalesce("previous", F.lit(0))).alias("change"),
        F.sum(F.col("amount").isNotNull().cast("long") - F.col("previous").isNotNull().cast("long")).alias("more"),
        F.count_if("is_first").alias("series"),
    )
    upto = Window.orderBy("date_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_value = F.sum("more").over(upto)
    total = F.when(with_value > 0, F.sum("change").over(upto)).cast(TOTAL_TYPE)
    all_series = F.sum("series").over(Window.partitionBy())
    return dates.join(changes, "value_date", "left").select(
        "value_date",
        total.alias("total"),
        with_value.alias("series_with_value"),
        (all_series - with_value).alias("series_null"),
    )


def account_activity(rows: DataFrame) -> DataFrame:
    """Per account over the movement files: lines, days with a non-null amount, and the value-date span."""
    moves = rows.filter(
        (F.col("kind") == "movement") & F.col("name").isNotNull() & F.col("account_id").isNotNull()
    )
    return moves.groupBy("name", "account_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("amount").isNotNull(), F.col("value_date"))).alias("active_days"),
        F.min("value_date").alias("first_value_date"),
        F.max("value_date").alias("last_value_date"),
    )


def account_name_variants(rows: DataFrame) -> DataFrame:
    """Account ids written under two or more exact names, with the names in byte order.

    Names are first counted per id (a partial aggregate), so an id with very many lines is reduced to
    its few distinct names before the second grouping.
    """
    per_name = (
        rows.filter(F.col("name").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id", "name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_name.groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.count(F.lit(1)).alias("name_count"),
            F.sum("lines").alias("lines"),
        )
        .filter(F.col("name_count") >= 2)
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines repeated verbatim within a file (nulls equal), with their count and first line number."""
    return (
        lines.groupBy("file_path", "nome", "cpf", "valor", "data")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("copies") >= 2)
    )


def back_dated_rows(ordered: DataFrame, rows: DataFrame) -> DataFrame:
    """Per chosen movement file: lines, lines dated before and after the file's date, least value date."""
    per_file = (
        rows.filter(F.col("kind") == "movement")
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("value_date") < F.col("batch_date")).alias("earlier_lines"),
            F.count_if(F.col("value_date") > F.col("batch_date")).alias("later_lines"),
            F.min("value_date").alias("min_value_date"),
        )
    )
    files = ordered.filter(F.col("kind") == "movement").select("file_path", "batch_date")
    return files.join(per_file, "file_path", "left").select(
        "file_path",
        "batch_date",
        *[_zero_if_null(c) for c in ("lines", "earlier_lines", "later_lines")],
        "min_value_date",
    )


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def ledger_batch_stats(ordered: DataFrame, rows: DataFrame) -> DataFrame:
    """Per chosen file: lines, distinct complete accounts, null amounts, exact total and value dates."""
    complete = F.col("name").isNotNull() & F.col("account_id").isNotNull()
    per_file = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(complete, F.struct("name", "account_id"))).alias("accounts"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total"),
        F.count_distinct("value_date").alias("value_dates"),
    )
    return ordered.select("file_path", "batch_seq").join(per_file, "file_path", "left").select(
        "file_path",
        "batch_seq",
        _zero_if_null("lines"),
        _zero_if_null("accounts"),
        _zero_if_null("null_amounts"),
        "total",
        _zero_if_null("value_dates"),
    )


def file_arrival_lag(tags: DataFrame, files: DataFrame) -> DataFrame:
    """In-scope movement files: days from the name's date to the modification date, and out-of-order flags.

    A file is out of order when another file has an earlier name date but a later modification time,
    or the reverse. Running extremes over the (small) file listing ordered by name date answer that
    without comparing every pair.
    """
    moves = tags.filter(F.col("in_scope") & (F.col("kind") == "movement")).join(
        files.select("file_path", "modified_at"), "file_path"
    )
    day = F.unix_date("batch_date")
    before = Window.orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    late_before = F.max("modified_at").over(before) > F.col("modified_at")
    early_after = F.min("modified_at").over(after) < F.col("modified_at")
    return moves.select(
        "file_path",
        "batch_date",
        "modified_at",
        F.datediff(F.to_date("modified_at"), F.col("batch_date")).cast("int").alias("lag_days"),
        (F.coalesce(late_before, F.lit(False)) | F.coalesce(early_after, F.lit(False))).alias("out_of_order"),
    )


def balance_changes(spans: DataFrame) -> DataFrame:
    """Dates on which a series' carried value differs from its value on the previous ledger date."""
    return spans.filter(~F.col("amount").eqNullSafe(F.col("previous"))).select(
        *SERIES, "value_date", F.col("previous").alias("previous_amount"), "amount"
    )


def series_restatements(corrections: DataFrame) -> DataFrame:
    """Per account: how many cells later files restated, by how much, and its rank by the total change.

    ``corrections`` comes from :func:`late_corrections`. Ranks are counted from the distinct totals.
    """
    change = F.col("final_amount") - F.col("first_amount")
    series = corrections.groupBy("name", "account_id").agg(
        F.count(F.lit(1)).alias("restated_cells"),
        F.count_if("changed").alias("changed_cells"),
        F.sum(F.abs(change)).cast(TOTAL_TYPE).alias("total_change"),
        F.sum(change).cast(TOTAL_TYPE).alias("net_change"),
    )
    totals = series.groupBy("total_change").agg(F.count(F.lit(1)).alias("n"))
    greater = F.sum("n").over(Window.orderBy(F.desc("total_change"))) - F.col("n")
    return series.join(totals.select("total_change", (greater + 1).alias("rank")), "total_change").select(
        "name", "account_id", "restated_cells", "changed_cells", "total_change", "net_change", "rank"
    )


def distinct_accounts_per_day_approx(rows: DataFrame) -> DataFrame:
    """Sketch-based count of distinct accounts moving money per value date (HyperLogLog++)."""
    return (
        rows.filter((F.col("kind") == "movement") & F.col("account_id").isNotNull())
        .groupBy("value_date")
        .agg(F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("approx_accounts"))
    )


def movement_quantiles_approx(rows: DataFrame) -> DataFrame:
    """Per value date: exact line count and sketch-based median and 99th percentile of amounts."""
    q = F.percentile_approx(
        F.col("amount").cast("double"), F.array(F.lit(0.5), F.lit(0.99)), QUANTILE_ACCURACY
    )
    return (
        rows.filter((F.col("kind") == "movement") & F.col("amount").isNotNull())
        .groupBy("value_date")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("value_date", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
    )


ACCOUNT = ["name", "account_id"]


def account_movements(cells: DataFrame) -> DataFrame:
    """Per account with a complete key and value date, the movement that counts: the newest file's that is not null."""
    known = cells.filter("kind = 'movement' and amount is not null and name is not null and account_id is not null")
    return known.groupBy(*ACCOUNT, "value_date").agg(F.max_by("amount", "batch_seq").alias("amount"))


def account_statements(cells: DataFrame) -> DataFrame:
    """Monthly statements: balance at the start, money in, money out, balance at the end.

    Movements add up from the latest opening balance on; those dated on or before it are already in it. An account without
    an opening balance starts at 0. Months without a movement have no row.
    """
    opening = (
        cells.filter("kind = 'opening' and amount is not null")
        .groupBy(*ACCOUNT)
        .agg(F.max("value_date").alias("opened_on"), F.max_by("amount", "value_date").alias("opening"))
    )
    counted = account_movements(cells).join(opening, ACCOUNT, "left").filter("opened_on is null or value_date > opened_on")
    money = F.col("amount").cast("decimal(28,2)")
    none = F.lit(0).cast("decimal(28,2)")
    months = counted.groupBy(*ACCOUNT, F.date_format("value_date", "yyyy-MM").alias("month")).agg(
        F.first("opening").alias("opening"),
        F.sum(F.greatest(money, none)).alias("money_in"),
        F.sum(F.least(money, none)).alias("money_out"),
    )
    upto = Window.partitionBy(*ACCOUNT).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    end = F.coalesce("opening", none) + F.sum(F.col("money_in") + F.col("money_out")).over(upto)
    amounts = {"start_balance": end - F.col("money_in") - F.col("money_out"), "money_in": F.col("money_in"),
               "money_out": F.col("money_out"), "end_balance": end}
    return months.select(*ACCOUNT, "month", *[amount.cast("decimal(28,2)").alias(name) for name, amount in amounts.items()])


def _median(ordered: Column) -> Column:
    """The exact median of a sorted array of decimals: the middle value, or the mean of the two middle ones."""
    last = F.size(ordered) - 1
    middle = F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))
    return (middle * F.lit(Decimal("0.5"))).cast("decimal(22,4)")


def unusual_movements(cells: DataFrame, min_days: int = 10, times: int = 20) -> DataFrame:
    """Account days whose movement is further from the account's median than ``times`` its median distance.

    An account's amounts meet in one array of at most one entry per calendar day. Accounts with fewer than ``min_days``
    days are not judged.
    """
    accounts = (
        account_movements(cells)
        .groupBy(*ACCOUNT)
        .agg(F.sort_array(F.collect_list(F.struct("amount", "value_date"))).alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumn("usual", _median(F.col("days.amount")))
        .withColumn("spread", _median(F.sort_array(F.transform("days", lambda day: F.abs(day["amount"] - F.col("usual"))))))
    )
    far = F.filter("days", lambda day: F.abs(day["amount"] - F.col("usual")) > times * F.col("spread"))
    return accounts.select(*ACCOUNT, F.explode(far).alias("day"), "usual", "spread").select(
        *ACCOUNT, "day.value_date", "day.amount", "usual", "spread"
    )
