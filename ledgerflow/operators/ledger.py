"""Ledger operators: file contract, batch choice and order, per-file cells, merge, fill and report.

The ledger is kept in long form ``(series, value_date, amount)`` until it is shown. A series is an
account ``(name, account_id)`` compared exactly; when either part is null the series is further split
by file (``series_file``), because such keys never match across files.

Semantics kept on purpose:

* nothing accumulates: a day without a movement repeats the previous cell, it is not a running total;
* within a file, movements are summed and opening balances take the maximum;
* across files, the newest file with a non-null value replaces the cell; zero replaces, null does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed
from ledgerflow.sources.ledger import fitting


# Expected header of each file kind: the opening-balance file and the daily movement files.
OPENING_HEADER = "Nome;CPF;Saldo_Inicial_CC;data"
MOVEMENT_HEADER = "Nome;CPF;Movimentacao_dia;data"

SERIES = ["name", "account_id", "series_file"]
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


class MissingOpeningFileError(RuntimeError):
    """Raised when no valid opening-balance file is available."""


def bad_fields() -> Column:
    """How many fields of a typed line break the file contract."""
    return F.col("bad_cpf").cast("long") + F.col("bad_valor").cast("long") + F.col("bad_data").cast("long")


def file_counts(lines: DataFrame) -> DataFrame:
    """Lines and bad values per file. Only these counts are shuffled, so choosing files costs one scan."""
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.sum(bad_fields()).alias("bad_values"))


def line_cells(lines: DataFrame) -> DataFrame:
    """Reduce typed lines to one row per file, account and value date: all that later stages need of them.

    Holds the amounts' sum and maximum with the counts the file contract asks for. Rows of the same
    key from several reductions can be reduced again by :func:`combined_cells`.

    Lines are dealt by that key before they are reduced. A task that reduced them as it read them would hold
    all cells of a Parquet row group, which Spark can't split and which may have millions of lines.
    """
    return lines.repartition(*CELL_KEY).groupBy(*CELL_KEY).agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("total"),
        F.max("amount").alias("largest"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(bad_fields()).alias("bad_values"),
        F.count_if("too_wide").alias("too_wide"),
    )


CELL_KEY = ["file_path", "name", "account_id", "value_date"]


def combined_cells(cells: DataFrame) -> DataFrame:
    """Line cells of several deliveries as if all their lines had come at once."""
    return cells.groupBy(*CELL_KEY).agg(
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.max("largest").alias("largest"),
        *[F.sum(c).alias(c) for c in ("lines", "bad_values", "too_wide")],
    )


def check_contract(tags: DataFrame, files: DataFrame, counts: DataFrame) -> DataFrame:
    """Validate each in-scope file's header and values; one row per file, also files without lines.

    ``tags`` comes from :func:`ledgerflow.sources.ledger.tag_batches` and ``counts`` from
    :func:`file_counts` or :func:`line_cells`. Bad values are counted per field (a line with two
    bad fields counts two). ``ok`` needs a correct header, no bad value and a real date in the file
    name. All files are reported; nothing stops at the first failure.
    """
    tags = tags.filter("in_scope")
    stats = counts.groupBy("file_path").agg(F.sum("lines").alias("lines"), F.sum("bad_values").alias("bad_values"))
    expected = F.when(F.col("kind").isin("movement", "bad_date"), MOVEMENT_HEADER).otherwise(OPENING_HEADER)
    header_ok = F.coalesce(F.col("header") == expected, F.lit(False))
    joined = tags.join(files.select("file_path", "header"), "file_path").join(stats, "file_path", "left")
    bad_values = F.coalesce(F.col("bad_values"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_path",
        "kind",
        header_ok.alias("header_ok"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        bad_values.alias("bad_values"),
        (header_ok & (bad_values == 0) & (F.col("kind") != "bad_date")).alias("ok"),
        "batch_date",
    )


def contract_failures(contract: DataFrame) -> DataFrame:
    """The files a run leaves out, each with the reasons it failed the contract."""
    reasons = F.filter(
        F.array(
            F.when(~F.col("header_ok"), F.lit("header")),
            F.when(F.col("bad_values") > 0, F.lit("values")),
            F.when(F.col("kind") == "bad_date", F.lit("name_date")),
        ),
        lambda r: r.isNotNull(),
    )
    return contract.filter(~F.col("ok")).select(
        "file_path", "kind", "header_ok", "lines", "bad_values", reasons.alias("reasons")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one bad value, with the names of the fields at fault, in field order."""
    fields = F.filter(
        F.array(
            F.when(F.col("bad_cpf"), F.lit("cpf")),
            F.when(F.col("bad_valor"), F.lit("valor")),
            F.when(F.col("bad_data"), F.lit("data")),
        ),
        lambda f: f.isNotNull(),
    )
    return lines.filter(F.col("bad_cpf") | F.col("bad_valor") | F.col("bad_data")).select(
        "file_path", "line_no", "nome", "cpf", "valor", "data", fields.alias("bad_fields")
    )


def select_batches(contract: DataFrame) -> DataFrame:
    """Keep the valid opening file and, per batch date, the valid movement file with the greatest path.

    The contract table has one row per file, so the window partitions are tiny.
    """
    latest_first = Window.partitionBy("kind", "batch_date").orderBy(F.col("file_path").desc())
    return (
        contract.filter(F.col("ok") & F.col("kind").isin("opening", "movement"))
        .withColumn("_pick", F.row_number().over(latest_first))
        .filter("_pick = 1")
        .select("file_path", "kind", "batch_date")
    )


def require_opening(chosen: DataFrame) -> None:
    """Raise :class:`MissingOpeningFileError` when the chosen files hold no opening file."""
    if chosen.filter(F.col("kind") == "opening").limit(1).count() == 0:
        raise MissingOpeningFileError("no valid opening-balance file among the ledger files")


def order_batches(chosen: DataFrame) -> DataFrame:
    """Merge precedence: ``batch_seq`` 0 for the opening file, then 1, 2, ... by the name's date.

    Modification times never matter. A higher ``batch_seq`` is newer and wins in :func:`merge_latest`.
    """
    by_date = Window.partitionBy("kind").orderBy("batch_date", "file_path")
    seq = F.when(F.col("kind") == "opening", F.lit(0)).otherwise(F.row_number().over(by_date))
    return chosen.select("file_path", "kind", "batch_date", seq.cast("int").alias("batch_seq"))


def file_cells(cells: DataFrame, ordered: DataFrame) -> DataFrame:
    """The chosen files' cells: movements summed, opening balances maximised.

    Repeated lines all count; a cell whose amounts are all null stays, with a null amount. An amount
    too wide for its type stops the job with the file's name.
    """
    amount = F.when(F.col("kind") == "opening", F.col("largest")).otherwise(F.col("total")).cast(AMOUNT_TYPE)
    return cells.join(ordered.select("file_path", "kind", "batch_seq"), "file_path").select(
        "file_path",
        "kind",
        "batch_seq",
        "name",
        "account_id",
        "value_date",
        fitting(amount, F.col("too_wide") > 0).alias("amount"),
    )


def align_accounts(cells: DataFrame) -> DataFrame:
    """Full outer match of opening balances and movement totals per account, on exact keys.

    Keys with a null part never match, so each side then keeps its own row.
    """
    opening = (
        cells.filter(F.col("kind") == "opening")
        .groupBy("name", "account_id")
        .agg(F.max("amount").alias("opening_amount"), F.lit(True).alias("from_opening"))
    )
    movements = (
        cells.filter(F.col("kind") == "movement")
        .groupBy("name", "account_id")
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("movement_total"))
    )
    o, m = opening.alias("o"), movements.alias("m")
    on = (F.col("o.name") == F.col("m.name")) & (F.col("o.account_id") == F.col("m.account_id"))
    left_side = F.col("o.from_opening").isNotNull()
    return o.join(m, on, "full").select(
        F.when(left_side, F.col("o.name")).otherwise(F.col("m.name")).alias("name"),
        F.when(left_side, F.col("o.account_id")).otherwise(F.col("m.account_id")).alias("account_id"),
        F.col("o.opening_amount").cast(AMOUNT_TYPE).alias("opening_amount"),
        F.col("m.movement_total").alias("movement_total"),
    )


def series_file(name: Column, account_id: Column, path: Column) -> Column:
    """The file that splits a series whose key has a null part; null for complete keys."""
    return F.when(name.isNull() | account_id.isNull(), path)


def merge_latest(cells: DataFrame) -> DataFrame:
    """Per series and value date, the amount of the newest file whose amount is not null.

    The ordering key is nulled together with the amount, so a newer null never wins; ``winning_seq``
    is null when every file's cell is null. Cells are pre-aggregated per file, and the merge is one
    partial-plus-final aggregate whatever the number of files.
    """
    known_seq = F.when(F.col("amount").isNotNull(), F.col("batch_seq"))
    return (
        cells.withColumn("series_file", series_file(F.col("name"), F.col("account_id"), F.col("file_path")))
        .groupBy(*SERIES, "value_date")
        .agg(
            F.max_by("amount", known_seq).alias("amount"),
            F.max(known_seq).alias("winning_seq"),
        )
        .select(*SERIES, "value_date", "amount", F.col("winning_seq").cast("int"))
    )


def calendar_order(merged: DataFrame) -> DataFrame:
    """The ledger's value dates numbered in calendar order: ``value_date``, ``date_order`` from 1.

    The window runs over distinct days, of which the four-digit years of the contract allow few.
    """
    days = merged.select("value_date").distinct().filter("value_date is not null")
    return checkpointed(days.withColumn("date_order", F.row_number().over(Window.orderBy("value_date"))))


def arrival_order(cells: DataFrame) -> DataFrame:
    """Value dates numbered as they first arrive: by the first file carrying them, then as dd/MM/yyyy text."""
    days = cells.filter("value_date is not null").groupBy("value_date").agg(F.min("batch_seq").alias("first_seq"))
    order = Window.orderBy("first_seq", F.date_format("value_date", "dd/MM/yyyy"))
    return checkpointed(days.select("value_date", F.row_number().over(order).alias("date_order")))


def carried_spans(merged: DataFrame, dates: DataFrame) -> DataFrame:
    """The balance grid in compact form: the runs of dates over which a series carries one value.

    A series has a row per cell: from the cell's position ``start`` to ``stop`` in ``dates`` it carries
    ``amount``; ``previous`` is what it carried before. Before its first cell a series carries nothing.
    One shuffle by series and one sort.
    """
    n = dates.count()
    by_position = Window.partitionBy(*SERIES).orderBy("date_order")
    upto = by_position.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = merged.join(dates, "value_date").select(
        *SERIES,
        "value_date",
        F.last("amount", ignorenulls=True).over(upto).cast(AMOUNT_TYPE).alias("amount"),
        F.col("date_order").alias("start"),
        (F.coalesce(F.lead("date_order").over(by_position), F.lit(n + 1)) - 1).alias("stop"),
        (F.row_number().over(by_position) == 1).alias("is_first"),
    )
    return spans.withColumn("previous", F.lag("amount").over(Window.partitionBy(*SERIES).orderBy("start")))


def fill_forward(
    merged: DataFrame, dates: DataFrame | None = None, keep_order: bool = False, first_order: int = 1
) -> DataFrame:
    """Complete the series-by-date grid, carrying each series' last non-null value forward.

    ``dates`` fixes the grid's dates and their order (calendar order by default). Dates before a
    series' first value are null. The grid is generated from :func:`carried_spans`, not joined, so
    the work follows the size of the output. It begins at the date numbered ``first_order``.
    """
    dates = calendar_order(merged) if dates is None else dates
    spans = carried_spans(merged, dates).filter(F.col("stop") >= first_order)
    begin = F.greatest(F.when(F.col("is_first"), F.lit(1)).otherwise(F.col("start")), F.lit(first_order))
    grid = spans.select(*SERIES, "amount", "start", F.explode(F.sequence(begin, "stop")).alias("date_order"))
    grid = grid.withColumn("amount", F.when(F.col("date_order") >= F.col("start"), F.col("amount")))
    order = ["date_order"] if keep_order else []
    return grid.join(dates, "date_order").select(*SERIES, "value_date", *order, "amount")


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every series and date of two merged tables: whether each has the cell, and whether they differ there."""
    sides = before.withColumn("is_after", F.lit(False)).unionByName(after.withColumn("is_after", F.lit(True)))
    in_before, in_after = F.bool_or(~F.col("is_after")), F.bool_or("is_after")
    old = F.max(F.when(~F.col("is_after"), F.col("amount")))
    new = F.max(F.when(F.col("is_after"), F.col("amount")))
    return sides.groupBy(*SERIES, "value_date").agg(
        in_before.alias("before"),
        in_after.alias("after"),
        (~old.eqNullSafe(new) | (in_before != in_after)).alias("changed"),
    )


def date_column_name(d) -> str:
    """Wide report column name for a date: ``d_yyyyMMdd``."""
    return "d_" + d.strftime("%Y%m%d")


def balance_report(spans: DataFrame, dates: DataFrame, shown: list) -> DataFrame:
    """The wide report: one row per series and one double column per date in ``shown``.

    Each value is read off the span that covers its date, so no other date is built. A date outside
    the ledger gives nulls. Rows are ordered by account id, then name, nulls first.
    """
    places = {r["value_date"]: r["date_order"] for r in dates.filter(F.col("value_date").isin(shown)).collect()}
    cells = [
        F.max(F.when(F.lit(places.get(d)).cast("int").between(F.col("start"), F.col("stop")), F.col("amount")))
        .cast("double")
        .alias(date_column_name(d))
        for d in shown
    ]
    return (
        spans.groupBy(*SERIES)
        .agg(*cells)
        .orderBy(
            F.col("account_id").asc_nulls_first(),
            F.col("name").asc_nulls_first(),
            F.col("series_file").asc_nulls_first(),
        )
    )
