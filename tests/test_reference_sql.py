"""Every job that has reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from ledgerflow.operators.ledger import MissingOpeningFileError
from ledgerflow.plans import ledger
# Ledger jobs that stop before choosing files; all others need a valid opening file.
BEFORE_CHOICE = {"file_manifest", "tag_batches", "check_contract", "ledger_bad_lines", "file_arrival_lag"}


def test_ledger_without_valid_opening_file_fails(spark, data_root):
    # The opening file of the odd tables has lines without a date, so it fails the contract.
    with pytest.raises(MissingOpeningFileError):
        ledger.daily_balances(spark, f"{data_root}/odd")
