"""Files in one folder per ledger, written by the tasks themselves."""

import glob

from spendlens.plans import csv_folders, ledger_tables
from tests.helpers import LEDGER_SCHEMA, ledger_rows

# Made-up purchases, one with text that needs quoting and one of no ledger.
ROWS = (ledger_rows([(1, "2024-01-05 09:00:00", "1.50", 'Tea, "green"\r\nTwo', None), (2, "2024-01-06 09:00:00", "2.00", "", "Food")], ledger_id=3)
        + ledger_rows([(3, "2024-01-05 09:00:00", "8.00", " Bus ", "Travel")], ledger_id=None))


def test_files_equal_those_of_sparks_writer(spark, tmp_path):
    columns = ["date", "description", "category"]
    rows = spark.createDataFrame(ROWS, LEDGER_SCHEMA).selectExpr("ledger_id", "string(date) AS date", "description", "category").coalesce(1).sortWithinPartitions("ledger_id", "date")
    csv_folders.write_ledger_folders(rows, str(tmp_path / "ours"))
    rows.write.partitionBy("ledger_id").options(**csv_folders.CSV).csv(str(tmp_path / "spark"))
    files = [{f.split("/")[-2]: open(f, "rb").read() for f in glob.glob(str(tmp_path / kind / "*" / "*.csv"))} for kind in ("ours", "spark")]
    assert files[0] == files[1] and len(files[0]) == 2 and (tmp_path / "ours" / "_SUCCESS").exists()
    assert files[0]["ledger_id=3"].startswith((",".join(columns) + "\n").encode())


def test_ledger_is_no_partition_column_when_read(spark, tmp_path):
    out = ledger_tables.export_ledger_csv(spark.createDataFrame(ROWS, LEDGER_SCHEMA), str(tmp_path))
    plan = out._jdf.queryExecution().analyzed().toString()
    relation = next(line for line in plan.splitlines() if "Relation" in line)
    assert "ledger_id" not in relation and sorted(str(r["ledger_id"]) for r in out.collect()) == ["3", "3", "None"]
