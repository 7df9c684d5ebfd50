"""Files, pages and lines that are cut short, repeat names or use unusual white space.

All file contents, pages and lines here are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from spendlens.functions.parsing import parse_date
from spendlens.operators.rule_audit import category_rule_audit
from spendlens.plans import ledger_tables
from spendlens.sources.tables import read_table


def test_bad_files_end_in_quarantine_or_rejected(spark, sf0001, tmp_path):
    files = [(1, "csv", "Amount,Description,Description\r\nx\r\n5,Tea,Mint\r\n6\r\n"), (2, "csv", ""), (3, "json", "{broken"),
             (4, "pdf", "%PDF"), (5, "csv", "Value,Payee\r\n1,x\r\n")]
    uploads = spark.createDataFrame([(i, 1, f"f{i}", kind, text) for i, kind, text in files],
                                    "file_id long, ledger_id long, file_name string, file_format string, content string").withColumn(
        "uploaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    loaded = ledger_tables.ingest_uploads(uploads, read_table(spark, sf0001, "category_rules"), str(tmp_path))
    assert [(r["file_id"], r["row_no"]) for r in loaded.collect()] == [(1, 1)]
    dropped = {r["row_no"]: r for r in spark.read.parquet(os.path.join(tmp_path, "quarantine")).collect()}
    assert {n: r["reason"] for n, r in dropped.items()} == {0: "bad amount", 2: "bad description"}
    assert [tuple(c) for c in dropped[2]["cells"]] == [("Amount", "6"), ("Description", None), ("Description", None)]
    rejected = {r["file_id"]: r["reason"] for r in spark.read.parquet(os.path.join(tmp_path, "rejected")).collect()}
    assert rejected == {2: "no readable header", 3: "no readable header", 4: "unknown format", 5: "no amount column"}


def test_second_sixty_is_no_time(spark):
    times = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",)], "t string")
    assert [r[0] is None for r in times.select(parse_date(F.col("t"))).collect()] == [True, False]


def test_rule_audit_counts(spark):
    rules = spark.createDataFrame([(1, "Food", "tea|cafe"), (2, "Shop", "tea shop"), (3, "Pets", "dog")], "priority int, category string, pattern string")
    rows = [(1, " TEA shop", "Food"), (1, " TEA shop", "Food"), (2, "tea", "Shop"), (3, "cafe", None), (4, "rent", "Home"), (5, "loan", "Bank"), (6, "tea", "Bank")]
    found = {r["priority"]: tuple(r)[1:] for r in category_rule_audit(spark.createDataFrame(rows, "txn_id long, description string, category string"), rules).collect()}
    assert found == {1: ("Food", 4, 4, 0, 3, 1, "Bank"), 2: ("Shop", 1, 0, 1, 0, 0, None), 3: ("Pets", 0, 0, 0, 0, 0, None), None: ("Other", 2, 2, 0, 2, 0, "Bank")}
