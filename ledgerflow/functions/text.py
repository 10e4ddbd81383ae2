"""Strict parsing of text fields into typed values, written with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers of 1 to 18 digits: the ledger's account id (CPF) column.
ACCOUNT_ID_PATTERN = r"^[0-9]{1,18}\z"
# Amounts: optional minus, digits, and an optional decimal part of one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Dates written dd/MM/yyyy with two-digit day and month and a four-digit year.
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def strict_dmy_date(col: Column) -> Column:
    """``dd/MM/yyyy`` text as a date, or null when the text is not a real calendar date in that form."""
    return F.when(col.rlike(DMY_PATTERN), F.try_to_date(col, "dd/MM/yyyy"))


def date_from_parts(day: Column, month: Column, year: Column) -> Column:
    """The date with the given day, month and year texts, null when it does not exist."""
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(iso, "yyyy-MM-dd")


def file_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def raw_fields(line: Column, separator: str = ",") -> Column:
    """The fields of a delimited line as written. A field may be enclosed in ``"``; there the separator is plain text."""
    field = f'{separator}("(?:[^"]++|"")*+"|[^{separator}]*+)'
    return F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(field), 1)


def unquoted(field: Column) -> Column:
    """A field without its enclosing quotes, doubled quotes undone."""
    enclosed = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(enclosed, F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')).otherwise(field)
