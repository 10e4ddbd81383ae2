"""The ledger's file front end: which files exist, what kind each is, and their lines as typed rows.

The store lists files in ``ledger_files`` (path, modification time, first line) and their data lines,
already split on ``;``, in ``ledger_entries``. Everything here is file-level metadata except
``typed_values``, which reads every line once and types it without a Python function.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import (
    ACCOUNT_ID_PATTERN,
    AMOUNT_PATTERN,
    date_from_parts,
    file_name,
    strict_dmy_date,
)

LEDGER_ROOT = "ledger"
# The opening-balance file's exact name and the marker that makes a file a daily movement file.
OPENING_FILE = "tabela_saldo_inicial.txt"
MOVEMENT_MARKER = "movimentacao"


class TooFewFilesError(RuntimeError):
    """Raised when the ledger root holds fewer input files than a run needs."""


def in_scope(path: Column, root: str = LEDGER_ROOT) -> Column:
    """True for ``.txt`` files exactly one folder below ``root`` (case-sensitive extension)."""
    return path.rlike(rf"^{re.escape(root)}/[^/]+/[^/]+\.txt$")


def file_manifest(files: DataFrame, root: str = LEDGER_ROOT, min_files: int = 2) -> DataFrame:
    """List the ledger's input files: ``.txt`` files exactly one folder below ``root``.

    Raises :class:`TooFewFilesError` when fewer than ``min_files`` qualify. The check counts at most
    ``min_files`` rows of the listing, so it stays cheap however many files there are.
    """
    manifest = files.filter(in_scope(F.col("file_path"), root)).select(
        "file_path", file_name(F.col("file_path")).alias("file_name"), "modified_at"
    )
    found = manifest.limit(min_files).count()
    if found < min_files:
        raise TooFewFilesError(f"the ledger needs at least {min_files} input files, found {found}")
    return manifest


def tag_batches(
    files: DataFrame,
    root: str = LEDGER_ROOT,
    opening_file: str = OPENING_FILE,
    movement_marker: str = MOVEMENT_MARKER,
) -> DataFrame:
    """Classify every listed file as ``opening``, ``movement``, ``bad_date`` or ``other``.

    Only the file name counts, never its folders. A movement file is dated by the last three ``_``
    parts of the name before its first dot (day, month, year); a name whose date does not exist in
    the calendar is ``bad_date``. ``in_scope`` marks the files :func:`file_manifest` lists.
    """
    name = file_name(F.col("file_path"))
    parts = F.split(F.substring_index(name, ".", 1), "_")
    day = F.try_element_at(parts, F.lit(-3))
    month = F.try_element_at(parts, F.lit(-2))
    year = F.try_element_at(parts, F.lit(-1))
    well_formed = (
        day.rlike(r"^[0-9]{1,2}$") & month.rlike(r"^[0-9]{1,2}$") & year.rlike(r"^[0-9]{4}$")
    )
    name_date = F.when(F.coalesce(well_formed, F.lit(False)), date_from_parts(day, month, year))
    kind = (
        F.when(name == opening_file, "opening")
        .when(name.contains(movement_marker) & name_date.isNotNull(), "movement")
        .when(name.contains(movement_marker), "bad_date")
        .otherwise("other")
    )
    return files.select(
        "file_path",
        name.alias("file_name"),
        kind.alias("kind"),
        F.when(kind == "movement", name_date).alias("batch_date"),
        in_scope(F.col("file_path"), root).alias("in_scope"),
    )


def line_checks(cpf: Column, valor: Column, data: Column) -> dict[str, Column]:
    """Per-field contract violations of one data line (the name field is never at fault)."""
    return {
        "cpf": cpf.isNotNull() & ~cpf.rlike(ACCOUNT_ID_PATTERN),
        "valor": valor.isNotNull() & ~valor.rlike(AMOUNT_PATTERN),
        "data": strict_dmy_date(data).isNull(),
    }


def typed_values(entries: DataFrame, root: str = LEDGER_ROOT) -> DataFrame:
    """The data lines of in-scope files with typed values and per-field checks.

    Values that break the contract type to null; their files are rejected later. ``too_wide`` marks
    amounts that keep the contract but do not fit the amount type.
    """
    checks = line_checks(F.col("cpf"), F.col("valor"), F.col("data"))
    amount = F.col("valor").try_cast("decimal(18,2)")
    return entries.filter(in_scope(F.col("file_path"), root)).select(
        "file_path",
        "line_no",
        "nome",
        "cpf",
        "valor",
        "data",
        F.col("nome").alias("name"),
        F.when(~checks["cpf"], F.col("cpf").try_cast("bigint")).alias("account_id"),
        F.when(~checks["valor"], amount).alias("amount"),
        (F.col("valor").isNotNull() & ~checks["valor"] & amount.isNull()).alias("too_wide"),
        strict_dmy_date(F.col("data")).alias("value_date"),
        checks["cpf"].alias("bad_cpf"),
        checks["valor"].alias("bad_valor"),
        checks["data"].alias("bad_data"),
    )


def fitting(amount: Column, too_wide: Column) -> Column:
    """``amount``, or an error that names the file when the amount as written does not fit its type."""
    message = F.concat(F.lit("an amount does not fit decimal(18,2) in "), F.col("file_path"))
    return F.when(too_wide, F.raise_error(message)).otherwise(amount)


def scan_delimited(lines: DataFrame, ordered: DataFrame) -> DataFrame:
    """Typed rows of the chosen files: name, account id, amount and value date, with provenance.

    ``ordered`` is the chosen-file table. An amount too wide for its type stops the job.
    """
    chosen = ordered.select("file_path", "kind", "batch_date", "batch_seq")
    return lines.join(chosen, "file_path").select(
        "file_path",
        "line_no",
        "batch_seq",
        "kind",
        "batch_date",
        "name",
        "account_id",
        fitting(F.col("amount"), F.col("too_wide")).alias("amount"),
        "value_date",
    )
