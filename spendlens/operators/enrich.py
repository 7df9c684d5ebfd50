"""Per-transaction projections: rule categories, calendar fields and export formatting.

These are narrow (no shuffle) except for keeping one row per ``txn_id``.  Rows that share a
txn_id are identical copies, so that is a ``distinct`` over the few output columns: a hash
aggregate on a well-spread key, with no sort and no row-wide buffers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_key, month_name, season, week_start, weekday_name
from ..functions.rules import categorize_expr, load_rules
from ..sources.tables import read_table


def categorize(txn: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule category of each distinct transaction; the stored category is ignored."""
    expr = categorize_expr(F.col("description"), load_rules(rules))
    return txn.select("txn_id", "description", expr.alias("rule_category")).distinct()


def run_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    return categorize(read_table(spark, data_dir, "ledger_txn"), read_table(spark, data_dir, "category_rules"))


def calendar_fields(txn: DataFrame) -> DataFrame:
    """Year, quarter, month, month name, weekday, Monday week start, hour and season."""
    d = F.col("date")
    return txn.select(
        "txn_id", F.year(d).alias("year"), F.quarter(d).alias("quarter"), month_key(d).alias("month"),
        month_name(d).alias("month_name"), weekday_name(d).alias("weekday"), week_start(d).alias("week_start"),
        F.hour(d).alias("hour"), season(d).alias("season")).distinct()


def run_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_fields(read_table(spark, data_dir, "ledger_txn"))


CALENDAR_FIELDS_SQL = """
SELECT DISTINCT ON (txn_id) txn_id, year(date)::INT AS year, quarter(date)::INT AS quarter, strftime(date, '%Y-%m') AS month,
       strftime(date, '%B') AS month_name, strftime(date, '%A') AS weekday, date_trunc('week', date)::DATE AS week_start,
       hour(date)::INT AS hour,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM ledger_txn
"""


def dollars(amount) -> F.Column:
    """``$`` and the amount with two decimals and thousands separators: 1234.5 gives $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_ledger(txn: DataFrame) -> DataFrame:
    """Export view: the date as yyyy-MM-dd and the amount in dollars; other columns unchanged."""
    return txn.select(
        "txn_id", "ledger_id", F.date_format("date", "yyyy-MM-dd").alias("date_text"),
        dollars(F.col("amount")).alias("amount_text"), "description", "category").distinct()


def run_format_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_ledger(read_table(spark, data_dir, "ledger_txn"))


FORMAT_LEDGER_SQL = """
SELECT DISTINCT ON (txn_id) txn_id, ledger_id, strftime(date, '%Y-%m-%d') AS date_text,
       '$' || format('{:,.2f}', amount::DOUBLE) AS amount_text, description, category
FROM ledger_txn
"""
