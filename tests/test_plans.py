"""Plan shape: built-in expressions only, no cross products, pushed filters, joins independent of file count."""

from __future__ import annotations

from ledgerflow.operators import listings as lst
from ledgerflow.operators import ledger as ops
from ledgerflow.plans import ledger, market

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_balances_plan_is_jvm_only_and_pair_free(spark, data_root):
    run = ledger.ledger_run(spark, f"{data_root}/sf0.001")
    for df in (run.cells, run.merged, run.balances):
        text = plan_of(df)
        assert not any(node in text for node in PYTHON_NODES + PAIR_NODES), text


def test_tasks_that_read_lines_hold_no_cells(spark, data_root):
    lines = ledger.ledger_run(spark, f"{data_root}/sf0.001").lines
    reducing, *reading = plan_of(ops.line_cells(lines)).split("Exchange ")
    assert "Aggregate" in reducing and len(reading) == 1 and "Aggregate" not in reading[0]


def test_cap_screen_reaches_the_scan(spark, data_root):
    screens = spark.read.parquet(f"{data_root}/sf0.001/stock_screens.parquet")
    text = lst.screen_by_cap(screens)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(market_cap" in text


def test_quote_analytics_are_pair_free(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in (market.missing_quotes(spark, folder), market.quote_gaps(spark, folder), market.return_correlation(spark, folder)):
        text = plan_of(df)
        assert not any(node in text for node in PYTHON_NODES + PAIR_NODES), text
