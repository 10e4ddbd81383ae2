"""Keep the ledger balance table current as files land.

The listing and the lines arrive as two streams, in any order and over any number of rounds. Each
micro-batch of lines is reduced to cells (sums, maxima and counts per file, account and date) and
stored in a folder of its own, so lines are read once and a replayed batch replaces itself. Once both
streams have caught up, the files are validated and chosen anew from their line counts. A file that
turns out faulty later, a re-sent file and a late correction therefore count as if everything had come
at once.

All state is partitioned by month and by a hash of the account. New lines, and files that are chosen or
dropped since the last run, name the partitions whose cells may change; only those are merged again. The
balance table holds a row per series and date and is the largest. Only the accounts' parts that changed
are written again, from the month of the earliest change on, starting from the values carried into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as ops
from ledgerflow.plans.ledger import LedgerRun
from ledgerflow.session import changed_setting, checkpointed, stages_dropped_after
from ledgerflow.sinks.files import path_exists
from ledgerflow.sources import ledger as src
from ledgerflow.sources import schemas
from ledgerflow.streaming.common import file_stream, for_each_batch, run_until_caught_up

PLACE = ["month", "part"]
# Partitions that a task writes side by side; it sorts its rows first if it has more.
OPEN_FILES = "50"
CHOSEN = "file_path string, kind string, epoch long"
SERIES_TYPES = "name string, account_id long, series_file string"
AMOUNTS = f"{SERIES_TYPES}, value_date date, amount {ops.AMOUNT_TYPE}, month int, part int"


class LedgerStreamPaths:
    """Folders of one ledger stream: its state below ``state``, the balance table below ``target``.

    ``parts`` is the number of parts the accounts are dealt into: enough that a part of a month is a fair file, and no more.
    It can't change once the state holds lines.
    """

    def __init__(self, state: str, target: str, parts: int = 8):
        self.parts = parts
        self.listing = f"{state}/listing"
        self.cells = f"{state}/cells"
        self.counts = f"{state}/counts"
        self.merged = f"{state}/merged"
        self.series = f"{state}/series"
        self.days = f"{state}/days"
        self.shown = f"{state}/shown"
        self.checkpoints = f"{state}/checkpoints"
        self.target = target
        self.balances = f"{target}/balances"


def placed(rows: DataFrame, paths: LedgerStreamPaths) -> DataFrame:
    """Add the partition of every row: the month of its date, as yyyymm, and the part of its account."""
    part = F.pmod(F.xxhash64("name", "account_id"), F.lit(paths.parts)).cast("int")
    return rows.withColumns({"month": _month(F.col("value_date")), "part": part})


def _month(date: Column) -> Column:
    return F.year(date) * 100 + F.month(date)


def write_placed(rows: DataFrame, path: str, mode: str, columns: list[str] = PLACE, replace: str = "static") -> None:
    """Write rows by partition. Every task writes the rows it has, so a table is not shuffled once more to be stored."""
    with changed_setting(rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        rows.write.mode(mode).option("partitionOverwriteMode", replace).partitionBy(*columns).parquet(path)


def store_cells(batch: DataFrame, epoch: int, paths: LedgerStreamPaths, root: str = src.LEDGER_ROOT) -> None:
    """Reduce one micro-batch of lines, and count them per file; a replay overwrites what the batch stored before."""
    folder = f"{paths.cells}/epoch={epoch}"
    write_placed(placed(ops.line_cells(src.typed_values(batch, root)), paths), folder, "overwrite")
    stored = batch.sparkSession.read.schema("file_path string, lines long, bad_values long").parquet(folder)
    counts = stored.groupBy("file_path").agg(F.sum("lines").alias("lines"), F.sum("bad_values").alias("bad_values"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{paths.counts}/epoch={epoch}")


def read_cells(spark: SparkSession, paths: LedgerStreamPaths) -> DataFrame:
    """All stored cells, with their epoch, month and part."""
    types = f"file_path string, name string, account_id long, value_date date, total {ops.TOTAL_TYPE}, "
    types += f"largest {ops.AMOUNT_TYPE}, lines long, bad_values long, too_wide long, epoch long, month int, part int"
    return spark.read.schema(types).parquet(paths.cells)


def merged_cells(cells: DataFrame, ordered: DataFrame, paths: LedgerStreamPaths) -> DataFrame:
    """The ledger's cells as the chosen files give them, each in its partition.

    Cells are put together per file and then across files; dealt by account and date, they are shuffled once for both.
    """
    dealt = cells.repartition("name", "account_id", "value_date")
    return placed(ops.merge_latest(ops.file_cells(ops.combined_cells(dealt), ordered)).drop("winning_seq"), paths)


def note_shown(chosen: DataFrame | None, epoch: int, paths: LedgerStreamPaths, spark: SparkSession) -> None:
    """Note the files that the table shows and the last epoch in it; nothing while it is being changed."""
    rows = spark.createDataFrame([], CHOSEN) if chosen is None else chosen.select("file_path", "kind", F.lit(epoch).alias("epoch"))
    rows.coalesce(1).write.mode("overwrite").parquet(paths.shown)


def rebuild(spark: SparkSession, ordered: DataFrame, paths: LedgerStreamPaths) -> None:
    """Write the whole state and balance table from all cells."""
    write_placed(merged_cells(read_cells(spark, paths), ordered, paths), paths.merged, "overwrite")
    merged = spark.read.schema(AMOUNTS).parquet(paths.merged)
    write_placed(merged.select(*ops.SERIES, "part").distinct(), paths.series, "overwrite", ["part"])
    days = ops.calendar_order(merged)
    days.select("value_date").coalesce(1).write.mode("overwrite").parquet(paths.days)
    write_placed(placed(ops.fill_forward(merged, days), paths), paths.balances, "overwrite")


def partitions_to_merge(spark: SparkSession, ordered: DataFrame, shown: DataFrame, paths: LedgerStreamPaths) -> tuple[list, list]:
    """The months and parts in which cells may differ from the shown ones.

    Those are the places of new lines of the chosen files, and of all lines of files that were chosen or dropped since.
    """
    last = shown.agg(F.max("epoch")).first()[0]
    both = shown.select("file_path", "kind").intersect(ordered.select("file_path", "kind"))
    either = shown.select("file_path").union(ordered.select("file_path")).distinct()
    kept = both.select("file_path", F.lit(True).alias("kept"))
    counts = spark.read.schema("file_path string, epoch long").parquet(paths.counts)
    asked = counts.join(either, "file_path").join(kept, "file_path", "left").filter((F.col("epoch") > last) | F.col("kept").isNull())
    asked = checkpointed(asked.select("file_path", "epoch"))
    epochs = [row["epoch"] for row in asked.select("epoch").distinct().collect()]
    places = read_cells(spark, paths).filter(F.col("epoch").isin(epochs)).join(asked, ["file_path", "epoch"]).select(*PLACE).distinct()
    found = places.collect()
    return sorted({row["month"] for row in found}), sorted({row["part"] for row in found})


def update_balances(spark: SparkSession, ordered: DataFrame, epoch: int, paths: LedgerStreamPaths) -> None:
    """Bring the balance table in line with the chosen files and all lines up to ``epoch``.

    The whole table is written when every partition is touched, when a cell has gone, as after a file was dropped, or when a
    run stopped half-way.
    """
    shown = spark.read.schema(CHOSEN).parquet(paths.shown) if path_exists(spark, paths.shown) else None
    if shown is None or not shown.head(1):
        rebuild(spark, ordered, paths)
        note_shown(ordered, epoch, paths, spark)
        return
    months, parts = partitions_to_merge(spark, ordered, shown, paths)
    days = spark.read.schema("value_date date").parquet(paths.days)
    if len(parts) == paths.parts and days.filter(~_month(F.col("value_date")).isin(months)).limit(1).count() == 0:
        note_shown(None, epoch, paths, spark)
        rebuild(spark, ordered, paths)
        note_shown(ordered, epoch, paths, spark)
        return
    touched = F.col("month").isin(months) & F.col("part").isin(parts)
    stored = spark.read.schema(AMOUNTS).parquet(paths.merged)
    merged = checkpointed(merged_cells(read_cells(spark, paths).filter(touched), ordered, paths))
    cells = checkpointed(ops.changed_cells(stored.filter(touched).drop(*PLACE), merged.drop(*PLACE)).filter("changed"))
    counts = cells.agg(F.count_if(~F.col("after")).alias("gone"), F.min("value_date").alias("first")).first()
    if counts["first"] is None:
        note_shown(ordered, epoch, paths, spark)
        return
    note_shown(None, epoch, paths, spark)
    if counts["gone"]:
        rebuild(spark, ordered, paths)
    else:
        extend(spark, merged, placed(cells, paths), counts["first"], paths)
    note_shown(ordered, epoch, paths, spark)


def extend(spark: SparkSession, merged: DataFrame, changed: DataFrame, first, paths: LedgerStreamPaths) -> None:
    """Store the newly ``merged`` partitions and write the balances that follow from the ``changed`` cells.

    A date that is new to the ledger adds a row to every series, so all parts are written from its month on.
    """
    days = spark.read.schema("value_date date").parquet(paths.days)
    new_days = checkpointed(changed.select("value_date").distinct().join(days, "value_date", "left_anti"))
    dates = ops.calendar_order(days.unionByName(new_days))
    parts = [row["part"] for row in changed.select("part").distinct().collect()]
    known = spark.read.schema(f"{SERIES_TYPES}, part int").parquet(paths.series).filter(F.col("part").isin(parts))
    same = [changed[c].eqNullSafe(known[c]) for c in ops.SERIES]
    new_series = checkpointed(changed.select(*ops.SERIES, "part").distinct().join(known, same, "left_anti"))
    write_placed(merged, paths.merged, "overwrite", replace="dynamic")
    write_placed(new_series, paths.series, "append", ["part"])
    new_days.coalesce(1).write.mode("append").parquet(paths.days)
    if new_days.head(1):
        parts = list(range(paths.parts))

    month = first.year * 100 + first.month
    earlier, start = dates.filter(_month(F.col("value_date")) < month).agg(F.max("value_date"), F.count("*")).first()
    tail = spark.read.schema(AMOUNTS).parquet(paths.merged).filter((F.col("month") >= month) & F.col("part").isin(parts)).drop(*PLACE)
    if start:
        carried = spark.read.schema(AMOUNTS).parquet(paths.balances).filter(F.col("month") == earlier.year * 100 + earlier.month)
        carried = checkpointed(carried.filter(F.col("part").isin(parts) & (F.col("value_date") == earlier)).drop(*PLACE))
        tail = tail.unionByName(carried)
    write_placed(placed(ops.fill_forward(tail, dates, first_order=start + 1), paths), paths.balances, "overwrite", replace="dynamic")
    if start:
        before = F.explode(F.sequence(F.lit(1), F.lit(start))).alias("date_order")
        rows = new_series.select(*ops.SERIES, before).join(dates, "date_order").select(*ops.SERIES, "value_date")
        write_placed(placed(rows.withColumn("amount", F.lit(None).cast(ops.AMOUNT_TYPE)), paths), paths.balances, "append")


def refresh_balances(spark: SparkSession, paths: LedgerStreamPaths, root: str = src.LEDGER_ROOT) -> bool:
    """Report failing files and update the balance table from all cells and files so far.

    Returns False, and leaves the table as it is, while too few files or no valid opening file are in.
    """
    if not (path_exists(spark, paths.listing) and path_exists(spark, paths.counts)):
        return False
    with stages_dropped_after(spark):
        files = spark.read.schema(schemas.LEDGER_FILES).parquet(paths.listing).dropDuplicates(["file_path"])
        counts = spark.read.schema("file_path string, lines long, bad_values long, epoch long").parquet(paths.counts)
        run = LedgerRun(files, None, root, checkpointed(counts))
        ops.contract_failures(run.contract).write.mode("overwrite").parquet(f"{paths.target}/quarantine_files")
        try:
            ordered = run.ordered
        except (src.TooFewFilesError, ops.MissingOpeningFileError):
            return False
        update_balances(spark, ordered, run.line_cells.agg(F.max("epoch")).first()[0], paths)
    return True


def daily_balances_stream(
    spark: SparkSession,
    files_source: str,
    entries_source: str,
    paths: LedgerStreamPaths,
    root: str = src.LEDGER_ROOT,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in all landed files and lines, then bring the balance table up to date."""
    files = file_stream(spark, files_source, schemas.LEDGER_FILES, max_files_per_trigger)
    run_until_caught_up(files.writeStream.format("parquet").option("path", paths.listing), f"{paths.checkpoints}/files")
    entries = file_stream(spark, entries_source, schemas.LEDGER_ENTRIES, max_files_per_trigger)
    reduce_lines = for_each_batch(entries, lambda batch, epoch: store_cells(batch, epoch, paths, root))
    run_until_caught_up(reduce_lines, f"{paths.checkpoints}/entries")
    refresh_balances(spark, paths, root)


def read_balances(spark: SparkSession, paths: LedgerStreamPaths) -> DataFrame:
    """The balance table in its published column order."""
    return spark.read.schema(AMOUNTS).parquet(paths.balances).select(*ops.SERIES, "value_date", "amount")
