"""Monthly statements: one line per ledger and month, written partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import pct_change
from ..sources.tables import ledger
from .storage import latest_run, new_run_folder, source_table_path


STATEMENT_SCHEMA = T.StructType([
    T.StructField("ledger_id", T.LongType()), T.StructField("month", T.StringType()), T.StructField("total", T.DoubleType()),
    T.StructField("transactions", T.LongType()), T.StructField("largest_amount", T.DoubleType()),
    T.StructField("top_category", T.StringType()), T.StructField("top_merchant", T.StringType()),
    T.StructField("mom_change", T.DoubleType()),
])


def _top(txn: DataFrame, key: str, alias: str) -> DataFrame:
    s = txn.groupBy("ledger_id", "month", key).agg(F.sum("amount").alias("_s"))
    return s.groupBy("ledger_id", "month").agg(
        F.min_by(key, F.struct((-F.col("_s")).alias("a"), F.col(key).alias("b"))).alias(alias))


def monthly_statement(txn: DataFrame) -> DataFrame:
    """Total, transactions, largest purchase, top category and merchant, and change from the
    previous observed month, per ledger and month.  Unrounded doubles."""
    g = txn.groupBy("ledger_id", "month").agg(F.sum("amount").alias("_t"), F.count(F.lit(1)).alias("transactions"),
                                              F.max("amount").alias("_max"))
    prev = F.lag("_t").over(Window.partitionBy("ledger_id").orderBy("month"))
    out = g.join(_top(txn, "category", "top_category"), ["ledger_id", "month"]).join(
        _top(txn, "description", "top_merchant"), ["ledger_id", "month"])
    return out.select("ledger_id", "month", F.col("_t").cast("double").alias("total"), "transactions",
                      F.col("_max").cast("double").alias("largest_amount"), "top_category", "top_merchant",
                      pct_change(F.col("_t"), prev).alias("mom_change"))


def write_statements(statements: DataFrame, target: str) -> DataFrame:
    """Write statements partitioned by month into a new run folder under ``target`` and return
    them; the latest complete run is the current set of statements (:func:`latest_statements`)."""
    run = new_run_folder(target)
    statements.write.mode("errorifexists").partitionBy("month").parquet(run)
    return read_statements(statements.sparkSession, run, statements)


def read_statements(spark: SparkSession, run: str, like: DataFrame | None = None) -> DataFrame:
    df = spark.read.schema(STATEMENT_SCHEMA).parquet(run)
    return df.select(*(like.columns if like is not None else STATEMENT_SCHEMA.names))


def latest_statements(spark: SparkSession, target: str) -> DataFrame | None:
    run = latest_run(spark, target)
    return None if run is None else read_statements(spark, run)


def run_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_statements(monthly_statement(ledger(spark, data_dir)), source_table_path(spark, data_dir, "statements"))


MONTHLY_STATEMENT_SQL = """
WITH t AS (SELECT ledger_id, strftime(date, '%Y-%m') AS month, coalesce(category, 'Other') AS category, description, amount FROM ledger_txn),
g AS (SELECT ledger_id, month, sum(amount) AS tot, count(*) AS transactions, max(amount) AS mx FROM t GROUP BY 1, 2),
c AS (SELECT ledger_id, month, arg_min(category, (-s, category)) AS top_category FROM
      (SELECT ledger_id, month, category, sum(amount) AS s FROM t GROUP BY 1, 2, 3) GROUP BY 1, 2),
m AS (SELECT ledger_id, month, arg_min(description, (-s, description)) AS top_merchant FROM
      (SELECT ledger_id, month, description, sum(amount) AS s FROM t GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT ledger_id, month, tot::DOUBLE AS total, transactions, mx::DOUBLE AS largest_amount, top_category, top_merchant,
       CASE WHEN lag(tot) OVER (PARTITION BY ledger_id ORDER BY month) <> 0 THEN
         (tot::DOUBLE - lag(tot) OVER (PARTITION BY ledger_id ORDER BY month)::DOUBLE) / lag(tot) OVER (PARTITION BY ledger_id ORDER BY month)::DOUBLE * 100 END AS mom_change
FROM g JOIN c USING (ledger_id, month) JOIN m USING (ledger_id, month)
"""
