"""Ledger semantics on small hand-made files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerflow.operators.ledger_reports import account_statements, resent_file_changes, unusual_movements
from ledgerflow.plans.ledger import ledger_run
from ledgerflow.sources.ledger import TooFewFilesError
from tests.test_plans import plan_of

D = dt.date


def table(df, *cols):
    keys = cols[:-1]
    if len(keys) == 1:
        return {r[keys[0]]: r[cols[-1]] for r in df.collect()}
    return {tuple(r[c] for c in keys): r[cols[-1]] for r in df.collect()}


def _by_name_date(row):
    return (row.name, row.value_date)


def test_ledger_lines_are_scanned_once(spark, data_root):
    run = ledger_run(spark, f"{data_root}/sf0.001")
    assert plan_of(run.line_cells).count("ledger_entries") == 0
    for stage in (run.contract, run.merged, run.balances):
        assert "ledger_entries" not in plan_of(stage)


def test_files_are_judged_alike_with_and_without_line_cells(spark, data_root):
    for folder in ("sf0.001", "odd"):
        counted, reduced = (ledger_run(spark, f"{data_root}/{folder}") for _ in range(2))
        assert reduced.line_cells.columns
        assert sorted(map(str, counted.contract.collect())) == sorted(map(str, reduced.contract.collect()))
        assert "line_cells" not in counted.__dict__


def test_unusual_movements_use_exact_medians(spark):
    def days(name, amounts):
        return [("movement", 1, name, 1, D(2023, 1, i + 1), Decimal(a)) for i, a in enumerate(amounts)]

    rows = [
        *days("steady", ["5.00"] * 9 + ["5.01"]),
        *days("few", ["5.00"] * 8 + ["900.00"]),
        # Median 0.005, median distance 0.005: only distances above 0.10 are listed.
        *days("edge", ["0.00"] * 5 + ["0.01"] * 4 + ["0.10"]),
        *days("far", ["0.00"] * 5 + ["0.01"] * 4 + ["0.11"]),
        ("movement", 1, None, 1, D(2023, 1, 1), Decimal(9)),
    ]
    schema = "kind string, batch_seq int, name string, account_id long, value_date date, amount decimal(18,2)"
    got = unusual_movements(spark.createDataFrame(rows, schema)).collect()
    assert {(r.name, str(r.amount), str(r.usual), str(r.spread)) for r in got} == {
        ("steady", "5.01", "5.0000", "0.0000"),
        ("far", "0.11", "0.0050", "0.0050"),
    }
    assert unusual_movements(spark.createDataFrame([], schema)).count() == 0
