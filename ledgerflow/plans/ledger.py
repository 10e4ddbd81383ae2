"""The ledger job and its reports, from the file listing and line tables to balance tables.

:class:`LedgerRun` wires the stages once: list and tag files, type, check and reduce every line in one pass,
choose one file per date, order the files, merge across files and fill
the grid. The chosen-file table and the merged cells are checkpointed in the shared folder, so a lost
executor only recomputes from there and the date list is read from the small merged table.

Each ``(spark, sf_dir)`` function below runs one job over the tables stored in ``sf_dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as ops
from ledgerflow.operators import ledger_reports as reports
from ledgerflow.session import checkpointed, configure, run_folder, stages_dropped_after
from ledgerflow.sources import ledger as src
from ledgerflow.sources.files import ledger_tables
from ledgerflow.sources.tables import read_table

# The first week shown by the wide report, and the audit cut-off of the as-of rebuild.
REPORT_DATES = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(7)]
AS_OF_CUTOFF = dt.date(2023, 3, 31)


class LedgerRun:
    """All stages of one ledger run over a file listing and its lines."""

    def __init__(
        self,
        files: DataFrame,
        entries: DataFrame | None,
        root: str = src.LEDGER_ROOT,
        line_cells: DataFrame | None = None,
    ):
        self.files = files
        self.entries = entries
        self.root = root
        if line_cells is not None:
            self.line_cells = line_cells

    @cached_property
    def manifest(self) -> DataFrame:
        return src.file_manifest(self.files, self.root)

    @cached_property
    def tags(self) -> DataFrame:
        """File kinds and dates; small, materialised so later filters on kind stay file-level."""
        return checkpointed(src.tag_batches(self.files, self.root))

    @cached_property
    def lines(self) -> DataFrame:
        return src.typed_values(self.entries, self.root)

    @cached_property
    def line_cells(self) -> DataFrame:
        """Every line, read once and reduced per file, account and date; all balances follow from it."""
        return checkpointed(ops.line_cells(self.lines))

    @cached_property
    def contract(self) -> DataFrame:
        """Checked from the stored line cells if the run has them by now, else by counting lines and bad values per file."""
        counts = self.line_cells if "line_cells" in self.__dict__ else ops.file_counts(self.lines)
        return ops.check_contract(self.tags, self.files, counts)

    @cached_property
    def ordered(self) -> DataFrame:
        """Chosen files with their merge precedence; small, materialised once and checked."""
        src.file_manifest(self.files, self.root)
        ordered = checkpointed(ops.order_batches(ops.select_batches(self.contract)))
        ops.require_opening(ordered)
        return ordered

    @cached_property
    def rows(self) -> DataFrame:
        return src.scan_delimited(self.lines, self.ordered)

    @cached_property
    def cells(self) -> DataFrame:
        return ops.file_cells(self.line_cells, self.ordered)

    @cached_property
    def merged(self) -> DataFrame:
        return checkpointed(ops.merge_latest(self.cells))

    @cached_property
    def dates(self) -> DataFrame:
        return ops.calendar_order(self.merged)

    @cached_property
    def spans(self) -> DataFrame:
        return ops.carried_spans(self.merged, self.dates)

    @cached_property
    def balances(self) -> DataFrame:
        return ops.fill_forward(self.merged, self.dates)

    def restricted_to(self, cutoff: dt.date) -> "LedgerRun":
        """The same run limited to the opening file and movement files dated on or before ``cutoff``."""
        run = LedgerRun(self.files, self.entries, self.root, self.line_cells)
        run.__dict__["ordered"] = self.ordered.filter(
            (F.col("kind") == "opening") | (F.col("batch_date") <= F.lit(cutoff))
        )
        return run


def ledger_run(spark: SparkSession, sf_dir: str) -> LedgerRun:
    configure(spark)
    return LedgerRun(read_table(spark, sf_dir, "ledger_files"), read_table(spark, sf_dir, "ledger_entries"))


def write_balances(run: LedgerRun, target: str) -> DataFrame:
    """Write the quarantine report and the balance table under ``target``, replacing earlier content.

    Failing files are reported with their reasons before anything is merged; the balance table is
    written whole and read back.
    """
    spark = run.files.sparkSession
    with stages_dropped_after(spark):
        contract = ops.check_contract(run.tags, run.files, run.line_cells)
        ops.contract_failures(contract).write.mode("overwrite").parquet(f"{target}/quarantine_files")
        run.balances.write.mode("overwrite").parquet(f"{target}/balances")
    return spark.read.parquet(f"{target}/balances")


def balances_from_files(spark: SparkSession, folder: str, target: str, root: str = src.LEDGER_ROOT) -> DataFrame:
    """The whole job from a folder of delivered text files; writes what :func:`write_balances` does."""
    configure(spark)
    with stages_dropped_after(spark):
        files, entries = ledger_tables(spark, folder, root)
        return write_balances(LedgerRun(files, entries, root), target)


# ---- jobs over a table folder -------------------------------------------------------------------


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).manifest


def tag_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return src.tag_batches(run.files, run.root)


def check_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).contract.drop("batch_date")


def ledger_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine table of lines with bad values, written to a run folder and read back."""
    run = ledger_run(spark, sf_dir)
    target = run_folder(spark, "ledger_bad_lines")
    ops.bad_lines(run.lines).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def select_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).ordered.select("file_path", "kind", "batch_date")


def order_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).ordered


def scan_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).rows.drop("kind", "batch_date")


def pivot_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    cells = ledger_run(spark, sf_dir).cells
    return cells.filter(F.col("kind") == "movement").select(
        "file_path", "batch_seq", "name", "account_id", "value_date", "amount"
    )


def pivot_opening(spark: SparkSession, sf_dir: str) -> DataFrame:
    cells = ledger_run(spark, sf_dir).cells
    return cells.filter(F.col("kind") == "opening").select(
        "file_path", "batch_seq", "name", "account_id", "value_date", "amount"
    )


def align_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ops.align_accounts(ledger_run(spark, sf_dir).cells)


def merge_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).merged


def fill_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).balances


def daily_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship job: validate, choose, merge and fill, then write the balance table."""
    return write_balances(ledger_run(spark, sf_dir), run_folder(spark, "daily_balances"))


def daily_balances_arrival_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return ops.fill_forward(run.merged, ops.arrival_order(run.cells), keep_order=True)


def balance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return ops.balance_report(run.spans, run.dates, REPORT_DATES)


def balances_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ledger_run(spark, sf_dir).restricted_to(AS_OF_CUTOFF).balances


def late_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.late_corrections(ledger_run(spark, sf_dir).cells)


def resent_file_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the kept file of a date changed against each valid file it replaced."""
    run = ledger_run(spark, sf_dir)
    cells = run.line_cells
    return reports.resent_file_changes(run.contract, run.ordered, cells)


def series_restatement_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts ranked by how much later files restated their cells."""
    return reports.series_restatements(late_corrections(spark, sf_dir))


def month_end_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return reports.month_end_balances(run.spans, run.dates)


def ledger_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return reports.ledger_daily_totals(run.spans, run.dates)


def account_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.account_activity(ledger_run(spark, sf_dir).rows)


def account_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.account_name_variants(ledger_run(spark, sf_dir).rows)


def ledger_duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    chosen = run.ordered.select("file_path")
    return reports.duplicate_lines(run.entries.join(chosen, "file_path"))


def back_dated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return reports.back_dated_rows(run.ordered, run.rows)


def ledger_batch_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return reports.ledger_batch_stats(run.ordered, run.rows)


def file_arrival_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = ledger_run(spark, sf_dir)
    return reports.file_arrival_lag(run.tags, run.files)


def balance_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.balance_changes(ledger_run(spark, sf_dir).spans)


def distinct_accounts_per_day_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.distinct_accounts_per_day_approx(ledger_run(spark, sf_dir).rows)


def movement_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.movement_quantiles_approx(ledger_run(spark, sf_dir).rows)


def account_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly statement of every account."""
    return reports.account_statements(ledger_run(spark, sf_dir).cells)


def unusual_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movements far outside their account's usual range, for auditors."""
    return reports.unusual_movements(ledger_run(spark, sf_dir).cells)
