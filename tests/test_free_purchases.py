"""Findings of ledgers in which a category, or everything, cost nothing."""

from spendlens.operators import findings
from spendlens.sources.tables import prepare_ledger
from tests.helpers import LEDGER_SCHEMA, ledger_rows

# Made-up purchases: one ledger with a free category beside a paid one, one where all months are free.
PAID = ledger_rows([(1, "2024-01-05 09:00:00", "0.00", "Voucher", "Food"), (2, "2024-02-05 09:00:00", "0.00", "Voucher", "Food"),
                    (3, "2024-01-06 09:00:00", "8.00", "Bus", "Travel"), (4, "2024-02-06 09:00:00", "8.00", "Bus", "Travel")], ledger_id=1)
FREE = ledger_rows([(5, "2024-01-05 09:00:00", "0.00", "Voucher", "Food"), (6, "2024-02-05 09:00:00", "0.00", "Voucher", "Food")], ledger_id=2)


def found(df):
    return {(r["ledger_id"], r["rule"], r["subject"]): r["value"] for r in df.collect()}


def test_free_category_has_no_variation(spark):
    rows = found(findings.category_findings(prepare_ledger(spark.createDataFrame(PAID, LEDGER_SCHEMA))))
    assert rows == {(1, "top_category", "Travel"): 100.0, (1, "category_steady", "Travel"): 0.0}


def test_free_ledger_has_its_findings(spark):
    rows = found(findings.all_findings(prepare_ledger(spark.createDataFrame(PAID + FREE, LEDGER_SCHEMA))))
    assert rows[2, "total", None] == 0.0 and rows[2, "top_category", "Food"] is None
    assert {"typical_amount", "weekday_extremes"} <= {rule for ledger, rule, _ in rows if ledger == 2}
    assert not {"months_steady", "months_erratic", "category_steady", "category_erratic"} & {rule for ledger, rule, _ in rows if ledger == 2}
