"""Files that a stream refuses, and ledgers flagged for repeated rows. All contents are made up."""

import os

from pyspark.sql import functions as F

from spendlens.operators.summaries import run_data_quality_report
from spendlens.plans.storage import latest_run, read_batches, source_table_path
from spendlens.sources.tables import read_table
from spendlens.streaming import ingest

FILES = [(1, "csv", "Amount,Description\r\n5,Tea\r\nx,Cab\r\n"), (2, "csv", ""), (3, "json", "{broken"), (4, "pdf", "%PDF"),
         (5, "csv", "Value,Payee\r\n1,x\r\n"), (6, "json", '[{"Amount": 2.5, "Payee": "Tea"}]')]


def test_the_upload_stream_records_every_rejected_file(spark, sf0001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    rules = read_table(spark, sf0001, "category_rules")
    for part in (FILES[:3], FILES[3:]):
        rows = spark.createDataFrame([(i, 1, f"f{i}", kind, text) for i, kind, text in part], "file_id long, ledger_id long, file_name string, file_format string, content string")
        rows.withColumn("uploaded_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(os.path.join(landing, f"from={part[0][0]}"))
        ingest.start_upload_ingest(spark, os.path.join(landing, "*"), root, rules)
    assert {(r["file_id"], r["row_no"], str(r["amount"])) for r in ingest.ingested_uploads(spark, root).collect()} == {(1, 0, "5.00"), (6, 0, "2.50")}
    rejected = {r["file_id"]: r["reason"] for r in read_batches(spark, os.path.join(root, "rejected")).collect()}
    assert rejected == {2: "no readable header", 3: "no readable header", 4: "unknown format", 5: "no amount column"}
    assert [r["file_id"] for r in read_batches(spark, os.path.join(root, "quarantine")).collect()] == [1]


def test_ledgers_with_repeated_rows_are_flagged(spark, sf0001):
    report = {r["ledger_id"]: r["duplicate_rows"] for r in run_data_quality_report(spark, sf0001).collect()}
    flagged = spark.read.parquet(latest_run(spark, source_table_path(spark, sf0001, "duplicate-ledgers"))).collect()
    assert {tuple(r) for r in flagged} == {(k, n) for k, n in report.items() if n} and len(flagged) > 0
