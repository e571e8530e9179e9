"""Corrections of staged dividends: what changes, what stays, and a run that is started again."""

import datetime as dt

import pytest

from tickerlake.plans.history import apply_dividend_changes, correct_dividends, dividend_changes
from tickerlake.session import new_workspace
from tickerlake.sources.tables import CatalogTable

SERIES = "seq long, run_date date, ticker string, paid_at array<timestamp>, amounts array<double>, error string"


def at(month):
    return dt.datetime(2024, month, 10, 12)


@pytest.fixture
def tables(spark):
    """Invented for the test: ABCD3 is revised, lacks a payment and has one withdrawn; the other tickers stay."""
    staged = spark.createDataFrame([
        (1, "ABCD3.SA", "2024-01-10", 1.0), (2, "abcd3.sa ", "2024-02-10", 2.0), (3, "ABCD3.SA", "2024-03-10", 3.0),
        (4, "ABCD3.SA", None, 9.0), (5, "ABCD3.SA", "soon", 9.0), (6, "ABCD3.SA", "2025-12-01", 9.0),
        (7, "WXYZ4.SA", "2024-01-10", 5.0), (8, "ABCD3.SA", "2024-05-10", 6.0),
    ], "id long, symbol string, paymentDate string, amount double")
    run = dt.date(2025, 1, 1)
    before = spark.createDataFrame([(1, dt.date(2024, 12, 1), "ABCD3.SA", [at(3)], [3.0], None)], SERIES)
    now = spark.createDataFrame([
        (2, run, "ABCD3.SA", [at(1), at(2), at(4), at(5)], [1.0, 2.5, 4.0, float("nan")], None),
        (3, run, "WXYZ4.SA", None, None, "timeout"),
    ], SERIES)
    return staged, [before, now]


def test_changes_follow_the_latest_run_with_payments(tables):
    staged, stores = tables
    changes = {(r.id, r.change, r.paymentDate, r.old_amount, r.new_amount) for r in dividend_changes(staged, *stores).collect()}
    assert changes == {(2, "revised", "2024-02-10", 2.0, 2.5), (3, "withdrawn", "2024-03-10", 3.0, None),
                       (9, "added", "2024-04-10", None, 4.0)}


def test_corrected_rows_keep_their_ids_and_need_no_further_change(tables):
    staged, stores = tables
    corrected = apply_dividend_changes(staged, dividend_changes(staged, *stores))
    assert {r.id: r.amount for r in corrected.collect()} == {1: 1.0, 2: 2.5, 4: 9.0, 5: 9.0, 6: 9.0, 7: 5.0, 8: 6.0, 9: 4.0}
    assert dividend_changes(corrected, *stores).count() == 0


def test_a_run_stopped_before_the_table_is_replaced_ends_the_same(spark, tables, monkeypatch):
    staged, stores = tables
    root = new_workspace(spark, "corrections_test")
    table = CatalogTable(spark, "corrections_test.stock_dividends", f"{root}/table")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(CatalogTable, "replace", stop)
        with pytest.raises(RuntimeError):
            correct_dividends(table, f"{root}/log", staged, stores, "run")
    for _ in range(2):
        assert correct_dividends(table, f"{root}/log", staged, stores, "run").count() == 3
        assert table.read().count() == 8
