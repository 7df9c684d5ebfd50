"""Comparison of ledgers with others of their segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import ledger, read_table
from .ordered import number_within_groups


def peer_comparison(txn: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Each ledger's average month per category beside those of all ledgers in its segment.

    The average is over the calendar months in which the ledger has any rows.  There are only a few
    segments, so a group may hold most ledgers; ranks and medians come from a numbering that spreads
    each group over many tasks.
    """
    months = txn.groupBy("ledger_id").agg(F.count_distinct("month").alias("_months"))
    segments = ledgers.groupBy("ledger_id").agg(F.min("segment").alias("segment"))
    # One division of whole cents, so that equal averages are equal as doubles.
    average = (F.col("_sum") * 100).cast("double") / (F.col("_months") * 100)
    each = (txn.groupBy("ledger_id", "category").agg(F.sum("amount").alias("_sum")).join(months, "ledger_id")
            .join(segments, "ledger_id", "left")
            .select("ledger_id", "category", F.coalesce("segment", F.lit("unknown")).alias("segment"), average.alias("monthly_avg")))
    group = ["segment", "category"]
    placed = number_within_groups(each, group, [F.col("monthly_avg"), F.col("ledger_id")], "_place")
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("peers"))
    middle = F.col("_place").between(F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1)
    medians = placed.join(sizes, group).where(middle).groupBy(*group, "peers").agg(
        ((F.min("monthly_avg") + F.max("monthly_avg")) / 2).alias("peer_median"))
    lower = placed.groupBy(*group, "monthly_avg").agg((F.min("_place") - 1).alias("_lower"))
    return placed.join(lower, [*group, "monthly_avg"]).join(medians, group).select(
        "ledger_id", "category", "segment", "monthly_avg", "peers", "peer_median", (F.col("_lower") / F.col("peers")).alias("share_below"))


PEER_COMPARISON_SQL = """
WITH t AS (SELECT ledger_id, coalesce(category, 'Other') AS category, amount, date_trunc('month', date) AS month FROM ledger_txn),
m AS (SELECT ledger_id, count(DISTINCT month) AS months FROM t GROUP BY 1),
a AS (SELECT t.ledger_id, t.category, coalesce(any_value(l.segment), 'unknown') AS segment,
             (sum(t.amount) * 100)::DOUBLE / (any_value(m.months) * 100) AS monthly_avg
      FROM t JOIN m USING (ledger_id) LEFT JOIN (SELECT DISTINCT ledger_id, segment FROM ledgers) l USING (ledger_id) GROUP BY 1, 2)
SELECT ledger_id, category, segment, monthly_avg, count(*) OVER g AS peers, median(monthly_avg) OVER g AS peer_median,
       (rank() OVER (PARTITION BY segment, category ORDER BY monthly_avg) - 1) / count(*) OVER g AS share_below
FROM a WINDOW g AS (PARTITION BY segment, category)
"""


def run_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return peer_comparison(ledger(spark, data_dir), read_table(spark, data_dir, "ledgers"))
