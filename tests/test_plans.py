"""Writing jobs: reruns and restarts add nothing, round trips are exact, streams resume."""

import os

from pyspark.sql import functions as F

from spendlens.operators import classifier
from spendlens.operators.findings import SECTIONS, all_findings
from spendlens.plans import ledger_tables, statements, storage
from spendlens.sources.tables import ledger, read_table
from spendlens.streaming import ingest
from tests.helpers import LEDGER_SCHEMA, ledger_rows


def test_ledger_merge_reruns_unchanged(spark, sf001, tmp_path):
    txn = read_table(spark, sf001, "ledger_txn")
    target = str(tmp_path / "merge")
    a = ledger_tables.ledger_merge(txn, target, "2025-07-01").count()
    b = ledger_tables.ledger_merge(txn, target, "2025-07-01").count()
    assert a == b == txn.select("txn_id").distinct().count()


def test_export_round_trip_keeps_text_exact(spark, tmp_path):
    # Made-up descriptions with commas, quotes, line breaks and padding.
    rows = ledger_rows([(1, "2024-01-01 10:00:00", "1234.50", ' Cafe, "Blue"\nNorth ', None),
                        (2, "2024-01-02 00:00:00", "0.00", "Tea", "Food")], ledger_id=5)
    df = spark.createDataFrame(rows, LEDGER_SCHEMA)
    out = ledger_tables.export_ledger_csv(df, str(tmp_path / "csv"))
    got = sorted((r["ledger_id"], r["date"], r["amount"], r["description"], r["category"]) for r in out.collect())
    assert got == [(5, "2024-01-01 10:00:00", "1234.50", ' Cafe, "Blue"\nNorth ', None),
                   (5, "2024-01-02 00:00:00", "0.00", "Tea", "Food")]
    runs = [d for d in os.listdir(str(tmp_path / "csv")) if d.startswith("run=")]
    assert len(runs) == 1 and os.path.isdir(str(tmp_path / "csv" / runs[0] / "ledger_id=5"))
    again = ledger_tables.export_ledger_csv(df, str(tmp_path / "csv"))
    assert again.count() == 2 and len(os.listdir(str(tmp_path / "csv"))) >= 2
    assert ledger_tables.latest_export(spark, str(tmp_path / "csv")).count() == 2


def test_snapshot_upsert_is_stable(spark, sf001, tmp_path):
    pages_df = read_table(spark, sf001, "stored_pages")
    current = ledger_tables.latest_pages(pages_df)
    path = str(tmp_path / "pages")
    a = storage.upsert_latest(current, path, ["url"], ["fetched_at", "page_id"])
    b = storage.upsert_latest(current, path, ["url"], ["fetched_at", "page_id"])
    assert a.count() == b.count() == pages_df.select("url").distinct().count()
    assert a.exceptAll(b).count() == 0


def test_findings_cover_every_ledger(spark, sf001):
    led = ledger(spark, sf001)
    f = all_findings(led)
    ledgers = led.select("ledger_id").distinct().count()
    for rule in ("total", "typical_amount", "top_category", "weekday_extremes"):
        assert f.where(F.col("rule") == rule).select("ledger_id").distinct().count() == ledgers
    assert [r[0] for r in f.select("section", "section_order").distinct().orderBy("section_order").collect()] == list(SECTIONS)


def test_statements_written_by_month(spark, sf001, tmp_path):
    led = ledger(spark, sf001)
    out = statements.write_statements(statements.monthly_statement(led), str(tmp_path / "st"))
    assert out.count() == led.select("ledger_id", "month").distinct().count()
    runs = [d for d in os.listdir(str(tmp_path / "st")) if d.startswith("run=")]
    assert any(name.startswith("month=") for name in os.listdir(str(tmp_path / "st" / runs[0])))
    assert statements.latest_statements(spark, str(tmp_path / "st")).count() == out.count()


def test_classifier_holdout_accuracy(spark, sf001):
    preds, _ = classifier.classify(read_table(spark, sf001, "ledger_txn"))
    acc = classifier.holdout_accuracy(preds).first()
    assert acc["holdout_rows"] > 0 and acc["accuracy"] >= 0.85
    assert preds.where(~F.col("predicted").isin(*classifier.LABELS)).count() == 0


def test_streams_resume_without_loss_or_doubles(spark, tmp_path):
    # Made-up rows arriving in three files; txn 2 is re-imported in a later file.
    landing = tmp_path / "landing"
    batches = [[(1, "2024-01-01 10:00:00", "5.00", "Tea", "Food"), (2, "2024-01-01 11:00:00", "7.00", "Cab", None)],
               [(3, "2024-01-02 09:00:00", "1.00", "Gum", "Food"), (2, "2024-01-01 11:00:00", "7.00", "Cab", None)],
               [(4, "2024-01-01 12:00:00", "3.00", "Late", "Food")]]
    target = str(tmp_path / "ledger")
    daily = str(tmp_path / "daily")
    for i, rows in enumerate(batches):
        spark.createDataFrame(ledger_rows(rows), LEDGER_SCHEMA).coalesce(1).write.parquet(str(landing / f"f{i}"))
        ingest.start_ledger_ingest(spark, str(landing / "*"), target, files_per_batch=1)
        ingest.start_daily_totals(spark, str(landing / "*"), daily, files_per_batch=1)
    got = sorted(r["txn_id"] for r in ingest.ingested_ledger(spark, target).collect())
    assert got == [1, 2, 3, 4]
    totals = {str(r["day"]): (r["total_amount"], r["txn_count"]) for r in ingest.daily_totals_table(spark, daily).collect()}
    assert totals == {"2024-01-01": (15.0, 3), "2024-01-02": (1.0, 1)}
