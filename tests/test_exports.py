"""Exports are read back from their files, and a new one replaces the one before it."""

import csv
import glob
import os

from pyspark.sql import functions as F

from spendlens.plans import exports, ledger_tables
from spendlens.sources.tables import prepare_ledger
from tests.test_backtest_and_merchants import made_up

# Made-up rows with text that needs quoting, a null category, a tie, a repeat and a sum above ten million.
ROWS = [(1, 1, "2024-01-05", "10.00", 'Tea, "green"', None), (2, 1, "2024-01-05", "20.00", "Two\nlines", "Food"), (3, 1, "2024-02-01", "0.00", " padded ", "Pets"),
        (4, 2, "2024-03-01", "12345678.90", "Tea house", "Home, rent"), (5, 2, "2024-03-01", "9876543.21", "Rent", "Home, rent"), (1, 1, "2024-01-05", "10.00", 'Tea, "green"', None)]
ALL = dict(start="2024-01-01", end="2024-12-31", categories=None, low=0, high=10**9, term=None)


def view(df):
    return [(r["ledger_id"], r["position"], r["description"], r["category"]) for r in df.orderBy("ledger_id", "position").collect()]


def test_filtered_export_keeps_order_and_replaces_the_last(spark, tmp_path):
    target = str(tmp_path / "view")
    stored = made_up(spark, ROWS).drop("month").withColumn("category", F.nullif("category", F.lit("Other")))
    found = view(exports.export_filtered_csv(stored, target, **ALL))
    assert found == [(1, 1, " padded ", "Pets"), (1, 2, 'Tea, "green"', None), (1, 3, 'Tea, "green"', None), (1, 4, "Two\nlines", "Food"),
                     (2, 1, "Tea house", "Home, rent"), (2, 2, "Rent", "Home, rent")]
    assert view(exports.export_filtered_csv(stored, target, **{**ALL, "term": "tea", "high": 100, "column": "amount"})) == [(1, 1, 'Tea, "green"', None), (1, 2, 'Tea, "green"', None)]
    assert {r[0] for r in view(exports.latest_filtered_export(spark, target))} == {1}
    assert exports.export_filtered_csv(stored, target, **{**ALL, "term": "nothing like it"}).count() == 0
    assert exports.latest_filtered_export(spark, target).count() == 0


def test_order_holds_over_many_files(spark, sf0001, tmp_path):
    txn = spark.read.parquet(os.path.join(sf0001, "ledger_txn.parquet"))
    busy = txn.withColumn("ledger_id", txn.ledger_id * 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exports.export_filtered_csv(busy, str(tmp_path / "view"), **{**ALL, "start": "2000-01-01", "end": "2100-01-01"}, column="amount", ascending=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    amounts = [float(r["amount"]) for r in found.orderBy("position").collect()]
    assert amounts == sorted(amounts) and len(amounts) == txn.count() and len(glob.glob(str(tmp_path / "view/run=*/ledger_id=0/*.csv"))) > 1
    assert [r["position"] for r in found.orderBy("position").collect()] == list(range(1, len(amounts) + 1))


def test_report_cells_equal_the_reports(spark, tmp_path):
    txn, expected = prepare_ledger(made_up(spark, ROWS)), {}
    for name, (report, key) in exports.REPORTS.items():
        for row in report(txn).collect():
            line = {k: v for k, v in row.asDict().items() if k not in ("ledger_id", key)}
            for field, v in line.items():
                number = isinstance(v, (int, float))
                expected[name, row["ledger_id"], str(row[key]) if key else "", field] = (None if number else v, float(v) if number else None)
    for _ in range(2):
        found = exports.export_report_csv(txn, str(tmp_path)).collect()
        assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)
    cells = [cell for path in glob.glob(str(tmp_path / "monthly_summary_report/run=*/*.csv")) for row in csv.reader(open(path)) for cell in row]
    assert "22222222.11" in cells and "ledger_id" in cells


def test_exports_of_both_kinds_keep_their_columns(spark, tmp_path):
    stored = made_up(spark, ROWS).drop("month").withColumn("category", F.nullif("category", F.lit("Other")))
    for _ in range(2):
        assert ledger_tables.export_ledger_csv(stored, str(tmp_path / "all")).count() == len(ROWS)
        assert exports.export_filtered_csv(stored, str(tmp_path / "view"), **ALL).columns == ["ledger_id", "position", *ledger_tables.EXPORT_SCHEMA.names]
    assert ledger_tables.EXPORT_SCHEMA.names == ["date", "amount", "description", "category", "account", "type"]
