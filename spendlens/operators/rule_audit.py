"""Audit of the category rules against the categories that transactions carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_CATEGORY, normalized_text
from ..sources.tables import read_table


def category_rule_audit(txn: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: transactions it matches, those left to it by earlier rules, and how they are labelled.

    A last row with a null priority stands for the transactions that no rule matches.  Copies of a
    transaction count once.  Transactions are counted per set of matching rules and stored category before
    anything else, which leaves a small table whatever the size of the ledger.
    """
    listed = rules.select("priority", "category", "pattern").orderBy("priority").collect()
    text = normalized_text(F.col("description"))
    hits = F.array_compact(F.array(*[F.when(text.rlike("(?U)" + r["pattern"]), F.lit(r["priority"])) for r in listed], F.lit(None).cast("int")))
    once = txn.select("txn_id", "description", "category").distinct()
    counted = once.groupBy(hits.alias("hits"), F.col("category").alias("stored")).agg(F.count(F.lit(1)).alias("n"))
    every = txn.sparkSession.createDataFrame([(r["priority"], r["category"]) for r in listed] + [(None, DEFAULT_CATEGORY)], "priority int, category string")

    winner = F.get("hits", F.lit(0))
    matched = counted.select(F.explode_outer("hits").alias("_p"), "n").groupBy("_p").agg(F.sum("n").alias("matched"))
    won = counted.withColumn("_q", winner).join(every, F.col("_q").eqNullSafe(F.col("priority"))).groupBy("_q", "category", "stored").agg(F.sum("n").alias("n"))
    agrees = F.col("stored") == F.col("category")
    assigned = won.groupBy("_q").agg(
        F.sum("n").alias("assigned"), F.sum(F.when(F.col("stored").isNotNull(), F.col("n"))).alias("labelled"), F.sum(F.when(agrees, F.col("n"))).alias("agreeing"),
        F.min_by(F.when(~agrees, F.col("stored")), F.when(~agrees, F.struct(-F.col("n"), "stored"))).alias("main_conflict"))
    joined = every.join(matched, F.col("priority").eqNullSafe(F.col("_p")), "left").join(assigned, F.col("priority").eqNullSafe(F.col("_q")), "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return joined.select("priority", "category", count("matched").alias("matched"), count("assigned").alias("assigned"),
                         (count("matched") - count("assigned")).alias("shadowed"), count("labelled").alias("labelled"),
                         count("agreeing").alias("agreeing"), "main_conflict")


def run_category_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rule_audit(read_table(spark, data_dir, "ledger_txn"), read_table(spark, data_dir, "category_rules"))
