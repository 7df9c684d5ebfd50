"""Audit of imports: statements overlap, so the same transaction arrives again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


def dedup_report(arrivals: DataFrame) -> DataFrame:
    """Per ledger: arrivals, transactions, how many were imported again, and how far apart (seconds).

    ``arrivals`` has one row (txn_id, ledger_id, loaded_at) for each time an import brought a
    transaction.  Rows are first counted per transaction, so a large ledger is spread over many tasks.
    """
    spread = F.timestamp_diff("MICROSECOND", F.min("loaded_at"), F.max("loaded_at"))
    once = arrivals.groupBy("ledger_id", "txn_id").agg(F.count(F.lit(1)).alias("n"), spread.alias("_spread"))
    again = F.when(F.col("n") > 1, F.col("_spread"))
    seconds = lambda micros: micros.cast("double") / 1_000_000
    total = F.sum(again.cast("decimal(20,0)"))  # exact in any order
    return once.groupBy("ledger_id").agg(
        F.sum("n").alias("arrivals"), F.count(F.lit(1)).alias("transactions"), F.count(again).alias("reimported"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats"), seconds(F.min(again)).alias("min_spread"),
        seconds(total / F.nullif(F.count(again), F.lit(0))).alias("mean_spread"), seconds(F.max(again)).alias("max_spread"))


LEDGER_DEDUP_REPORT_SQL = """
WITH t AS (SELECT ledger_id, txn_id, count(*) AS n, epoch_us(max(loaded_at)) - epoch_us(min(loaded_at)) AS s
           FROM txn_arrivals GROUP BY 1, 2)
SELECT ledger_id, sum(n)::BIGINT AS arrivals, count(*) AS transactions, count(*) FILTER (n > 1) AS reimported,
       (sum(n) - count(*))::BIGINT AS repeats, min(s) FILTER (n > 1) / 1e6 AS min_spread,
       avg(s) FILTER (n > 1) / 1e6 AS mean_spread, max(s) FILTER (n > 1) / 1e6 AS max_spread
FROM t GROUP BY 1
"""


def run_ledger_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_report(read_table(spark, data_dir, "txn_arrivals"))
