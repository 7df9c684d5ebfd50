"""Small ledgers built by the tests themselves."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("ledger_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("description", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
])

# A made-up ledger with a missing month, a tie, single-row groups, a recurring charge and an outlier.
GOLDEN = [
    (1, "2024-01-05 09:00:00", "10.00", "Corner Cafe", "Food"),
    (2, "2024-01-20 19:30:00", "30.00", "Gym Monthly", "Entertainment"),
    (3, "2024-01-31 18:00:00", "60.00", "Hill Supermarket", "Grocery"),
    (4, "2024-02-05 09:00:00", "20.00", "Corner Cafe", "Food"),
    (5, "2024-02-20 19:30:00", "30.00", "Gym Monthly", "Entertainment"),
    (6, "2024-04-05 09:00:00", "60.00", "Corner Cafe", "Food"),
    (7, "2024-04-20 19:30:00", "30.00", "Gym Monthly", "Entertainment"),
    (8, "2024-04-28 08:00:00", "760.00", "City Electric", "Utilities"),
]


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def ledger_rows(rows, ledger_id=1):
    out = []
    for txn_id, when, amount, desc, cat in rows:
        out.append((txn_id, ledger_id, ts(when), Decimal(amount), desc, cat, "Main Account", "Expense", "csv", ts(when)))
    return out


def golden_ledger(spark, ledger_id=1):
    from spendlens.sources.tables import prepare_ledger
    return prepare_ledger(spark.createDataFrame(ledger_rows(GOLDEN, ledger_id), LEDGER_SCHEMA))
