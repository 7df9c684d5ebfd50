"""Unusual transactions: z-score and interquartile-fence outliers per ledger.

Per-ledger statistics are one row per ledger and are joined back to the rows; adaptive execution
broadcasts that side when its measured size is small and otherwise splits skewed ledgers.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import ledger
from .grouping import attach
from .stats import exact_quantiles

BY = ("ledger_id",)


def zscore_anomalies(txn: DataFrame, threshold: float = 2.0, by: Sequence[str] = BY) -> DataFrame:
    """Rows more than ``threshold`` sample standard deviations from their ledger's mean."""
    stats = txn.groupBy(*by).agg((F.sum("amount").cast("double") / F.count(F.lit(1))).alias("_mean"),
                                 F.stddev_samp("amount").alias("_std")).where(F.col("_std") > 0)
    z = (F.col("amount").cast("double") - F.col("_mean")) / F.col("_std")
    return (attach(txn, stats, by).withColumn("amount_zscore", z).where(F.abs("amount_zscore") > threshold)
            .select(*by, "txn_id", "date", "description", F.col("amount").cast("double").alias("amount"), "category",
                    "amount_zscore"))


def run_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscore_anomalies(ledger(spark, data_dir))


ZSCORE_ANOMALIES_SQL = """
WITH s AS (SELECT ledger_id, avg(amount::DOUBLE) AS m, stddev_samp(amount::DOUBLE) AS sd FROM ledger_txn GROUP BY 1)
SELECT ledger_id, txn_id, date, description, amount::DOUBLE AS amount, coalesce(category, 'Other') AS category,
       (amount::DOUBLE - m) / sd AS amount_zscore
FROM ledger_txn JOIN s USING (ledger_id) WHERE sd > 0 AND abs((amount::DOUBLE - m) / sd) > 2
"""


def iqr_thresholds(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Upper fence q3 + 1.5 (q3 - q1) per ledger, from exact interpolated quartiles."""
    q = exact_quantiles(txn, by, "amount", {"q1": 0.25, "q3": 0.75})
    return q.select(*by, (F.col("q3") + (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5"))).alias("_fence"))


def iqr_outliers(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows above their ledger's upper interquartile fence, with that threshold."""
    return (attach(txn, iqr_thresholds(txn, by), by).where(F.col("amount") > F.col("_fence"))
            .select(*by, "txn_id", "date", "description", F.col("amount").cast("double").alias("amount"), "category",
                    F.col("_fence").cast("double").alias("threshold")))


def run_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return iqr_outliers(ledger(spark, data_dir))


IQR_OUTLIERS_SQL = """
WITH q AS (SELECT ledger_id, quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.75) AS q3 FROM ledger_txn GROUP BY 1)
SELECT ledger_id, txn_id, date, description, amount::DOUBLE AS amount, coalesce(category, 'Other') AS category,
       q3 + 1.5 * (q3 - q1) AS threshold
FROM ledger_txn JOIN q USING (ledger_id) WHERE amount::DOUBLE > q3 + 1.5 * (q3 - q1)
"""
