"""Row filters over the ledger: whole-day and exact-instant date ranges, categories, amounts and
a case-insensitive description search.  They are plain predicates, so Catalyst pushes the date
and amount bounds into the Parquet scan."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import day_start, next_day_start
from ..sources.tables import ledger

ROW_COLUMNS = ("ledger_id", "txn_id", "date", "amount", "description", "category")


def as_rows(txn: DataFrame, *extra: str) -> DataFrame:
    """The standard transaction row projection with the amount as a double."""
    return txn.select("ledger_id", "txn_id", "date", F.col("amount").cast("double").alias("amount"),
                      "description", "category", *extra)


def in_days(start: str, end: str) -> Column:
    """Whole days: ``start`` 00:00 <= date < ``end`` + 1 day."""
    return (F.col("date") >= day_start(start)) & (F.col("date") < next_day_start(end))


def in_instants(start: str, end: str) -> Column:
    """Exact instants: ``start`` 00:00 <= date <= ``end`` 00:00."""
    return F.col("date").between(day_start(start), day_start(end))


def category_predicate(categories: Sequence[str] | None) -> Column:
    """Exact, case-sensitive membership; ``None`` or a list holding ``All`` keeps everything."""
    if categories is None or "All" in categories:
        return F.lit(True)
    return F.col("category").isin(list(categories)) if categories else F.lit(False)


def search_predicate(term: str | None) -> Column:
    """Case-insensitive (Unicode) regular-expression search anywhere in the description.

    An empty term keeps everything.  The expression is checked here so that an invalid one
    raises instead of silently matching nothing.
    """
    if not term:
        return F.lit(True)
    try:
        re.compile(term)
    except re.error as err:
        raise ValueError(f"invalid search expression {term!r}: {err}") from err
    return F.col("description").rlike("(?iu)" + term)


def filter_dates(txn: DataFrame, start: str, end: str) -> DataFrame:
    return as_rows(txn.where(in_days(start, end)).withColumn("in_instant_range", in_instants(start, end)),
                   "in_instant_range")


def filter_categories(txn: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    return as_rows(txn.where(category_predicate(categories)))


def filter_amounts(txn: DataFrame, low: float, high: float) -> DataFrame:
    return as_rows(txn.where(F.col("amount").between(low, high)))


def search_descriptions(txn: DataFrame, term: str | None) -> DataFrame:
    return as_rows(txn.where(search_predicate(term)))


def run_filter_dates(spark: SparkSession, data_dir: str, start: str = "2024-03-01", end: str = "2024-03-31") -> DataFrame:
    return filter_dates(ledger(spark, data_dir), start, end)


def run_filter_categories(spark: SparkSession, data_dir: str, categories=("Food", "Grocery")) -> DataFrame:
    return filter_categories(ledger(spark, data_dir), None if categories is None else list(categories))


def run_filter_amounts(spark: SparkSession, data_dir: str, low: float = 10, high: float = 50) -> DataFrame:
    return filter_amounts(ledger(spark, data_dir), low, high)


def run_search_descriptions(spark: SparkSession, data_dir: str, term: str = "cafe|超市") -> DataFrame:
    return search_descriptions(ledger(spark, data_dir), term)


_ROWS_SQL = "SELECT ledger_id, txn_id, date, amount::DOUBLE AS amount, description, coalesce(category, 'Other') AS category"

FILTER_DATES_SQL = _ROWS_SQL + """, date <= TIMESTAMP '2024-03-31' AS in_instant_range FROM ledger_txn
WHERE date >= TIMESTAMP '2024-03-01' AND date < TIMESTAMP '2024-04-01'"""

FILTER_CATEGORIES_SQL = _ROWS_SQL + " FROM ledger_txn WHERE coalesce(category, 'Other') IN ('Food', 'Grocery')"

FILTER_AMOUNTS_SQL = _ROWS_SQL + " FROM ledger_txn WHERE amount BETWEEN 10 AND 50"

SEARCH_DESCRIPTIONS_SQL = _ROWS_SQL + " FROM ledger_txn WHERE regexp_matches(description, '(?i)cafe|超市')"
