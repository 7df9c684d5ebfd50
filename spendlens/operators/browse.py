"""Sorting, ranking and paging of ledger rows.

Top-n and paging use ``row_number() <= n`` so Spark inserts a per-partition group limit before
the shuffle; a hot ledger then ships only n rows per map task.  Full numbering of every row
(:func:`sort_ledger`) uses :func:`spendlens.operators.ordered.number_within_groups`, which
spreads one large ledger over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import mean_money, money, sql_mean_money
from ..sources.tables import ledger
from .filters import as_rows, category_predicate, in_days, search_predicate
from .grouping import attach
from .ordered import number_within_groups

BY = ("ledger_id",)
SORT_COLUMNS = ("date", "amount", "category", "description")


def _order(column: str, ascending: bool) -> list[Column]:
    if column not in SORT_COLUMNS:
        raise ValueError(f"sort column must be one of {SORT_COLUMNS}, got {column!r}")
    key = F.col(column).asc() if ascending else F.col(column).desc()
    extra = [] if column == "date" else [F.col("date").asc()]
    return [key, *extra, F.col("txn_id").asc()]


# Largest n for which Spark applies its per-partition group limit before the shuffle
# (spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default).
GROUP_LIMIT_THRESHOLD = 1000


def top_rows(df: DataFrame, by: Sequence[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows per group in ``order``, numbered 1..n.

    Up to the group-limit threshold a ``row_number() <= n`` filter lets Spark keep only n rows
    per group in each map task before the shuffle.  Beyond it (deep pages) the rows are numbered
    with :func:`number_within_groups`, which spreads a large group over many tasks.
    """
    if n <= GROUP_LIMIT_THRESHOLD:
        rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn(name, rn).where(F.col(name) <= n)
    numbered = number_within_groups(df, by, order, name)
    return numbered.where(F.col(name) <= n).withColumn(name, F.col(name).cast("int"))


# ---------------------------------------------------------------- queries
def top_transactions(txn: DataFrame, n: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """The ``n`` largest amounts per ledger; ties to the earlier date, then the smaller txn_id."""
    top = top_rows(txn, by, _order("amount", False), n)
    return top.select(*by, "rank", "txn_id", "date", "description", F.col("amount").cast("double").alias("amount"), "category")


def run_top_transactions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return top_transactions(ledger(spark, data_dir), n)


def latest_transactions(txn: DataFrame, n: int = 20, by: Sequence[str] = BY) -> DataFrame:
    """The ``n`` latest transactions per ledger by date, newest first; ties to the smaller txn_id."""
    top = top_rows(txn, by, [F.col("date").desc(), F.col("txn_id").asc()], n)
    return top.select(*by, "rank", "txn_id", "date", "description", F.col("amount").cast("double").alias("amount"), "category")


LATEST_TRANSACTIONS_SQL = """
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY date DESC, txn_id) AS rank, txn_id, date, description,
       amount::DOUBLE AS amount, coalesce(category, 'Other') AS category
FROM ledger_txn QUALIFY rank <= 20
"""


def run_latest_transactions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return latest_transactions(ledger(spark, data_dir), n)


TOP_TRANSACTIONS_SQL = """
SELECT * FROM (SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, date, txn_id)::INT AS rank,
       txn_id, date, description, amount::DOUBLE AS amount, coalesce(category, 'Other') AS category FROM ledger_txn) WHERE rank <= 10
"""


def top_merchants(txn: DataFrame, n: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """Merchants (exact description) with the largest totals per ledger."""
    g = txn.groupBy(*by, "description").agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("transaction_count"))
    top = top_rows(g, by, [F.col("_s").desc(), F.col("description").asc()], n)
    return top.select(*by, "rank", "description", money("_s").alias("total_spent"), "transaction_count",
                      mean_money(F.col("_s"), F.col("transaction_count")).alias("avg_amount"))


def run_top_merchants(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return top_merchants(ledger(spark, data_dir), n)


TOP_MERCHANTS_SQL = f"""
WITH g AS (SELECT ledger_id, description, sum(amount) AS s, count(*) AS n FROM ledger_txn GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY s DESC, description)::INT AS rank FROM g)
SELECT ledger_id, rank, description, s::DOUBLE AS total_spent, n AS transaction_count,
       {sql_mean_money('s', 'n')} AS avg_amount FROM r WHERE rank <= 10
"""


def sort_ledger(txn: DataFrame, column: str = "amount", ascending: bool = False, by: Sequence[str] = BY) -> DataFrame:
    """Every row numbered within its ledger by ``column`` (ties: earlier date, smaller txn_id)."""
    numbered = number_within_groups(txn, by, _order(column, ascending))
    return numbered.select(*by, "position", "txn_id", "date", F.col("amount").cast("double").alias("amount"),
                           "description", "category")


def run_sort_ledger(spark: SparkSession, data_dir: str, column: str = "amount", ascending: bool = False) -> DataFrame:
    return sort_ledger(ledger(spark, data_dir), column, ascending)


SORT_LEDGER_SQL = """
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, date, txn_id) AS position, txn_id, date,
       amount::DOUBLE AS amount, description, coalesce(category, 'Other') AS category FROM ledger_txn
"""

PAGE_SIZE = 20


def paginate(txn: DataFrame, page: int = 1, page_size: int = PAGE_SIZE, by: Sequence[str] = BY) -> DataFrame:
    """One page of rows per ledger in ledger order (date, then txn_id), with page figures."""
    if page < 1:
        raise ValueError("page counts from 1")
    lo, hi = (page - 1) * page_size + 1, page * page_size
    counts = txn.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    rows = top_rows(txn, by, [F.col("date").asc(), F.col("txn_id").asc()], hi, "position").where(F.col("position") >= lo)
    w = Window.partitionBy(*by)
    page_count = F.greatest(F.ceil(F.col("_rows") / page_size), F.lit(1)).cast("long")
    return attach(rows, counts, by).select(
        *by, "txn_id", "date", F.col("amount").cast("double").alias("amount"), "description", "category",
        F.col("position").cast("long").alias("position"), page_count.alias("page_count"),
        money(F.sum("amount").over(w)).alias("page_total"),
        mean_money(F.sum("amount").over(w), F.count(F.lit(1)).over(w)).alias("page_mean"),
        F.count(F.lit(1)).over(w).alias("page_rows"))


def run_paginate(spark: SparkSession, data_dir: str, page: int = 2) -> DataFrame:
    return paginate(ledger(spark, data_dir), page)


PAGINATE_SQL = f"""
WITH r AS (SELECT ledger_id, txn_id, date, amount, description, coalesce(category, 'Other') AS category,
                  row_number() OVER (PARTITION BY ledger_id ORDER BY date, txn_id) AS position,
                  count(*) OVER (PARTITION BY ledger_id) AS n FROM ledger_txn),
p AS (SELECT * FROM r WHERE position BETWEEN 21 AND 40)
SELECT ledger_id, txn_id, date, amount::DOUBLE AS amount, description, category, position,
       greatest(ceil(n / 20), 1)::BIGINT AS page_count,
       (sum(amount) OVER (PARTITION BY ledger_id))::DOUBLE AS page_total,
       {sql_mean_money('sum(amount) OVER (PARTITION BY ledger_id)', 'count(*) OVER (PARTITION BY ledger_id)')} AS page_mean,
       count(*) OVER (PARTITION BY ledger_id) AS page_rows
FROM p
"""


def transaction_timeline(txn: DataFrame, category: str | None = "Food", top_n: int = 50, by: Sequence[str] = BY) -> DataFrame:
    """All rows of a category, or each ledger's ``top_n`` largest rows when no category is given."""
    if category is not None:
        rows = txn.where(F.col("category") == category)
    else:
        rows = top_rows(txn, by, _order("amount", False), top_n)
    return rows.select(*by, "txn_id", "date", F.col("amount").cast("double").alias("amount"), "description")


def run_transaction_timeline(spark: SparkSession, data_dir: str, category: str | None = "Food", top_n: int = 50) -> DataFrame:
    return transaction_timeline(ledger(spark, data_dir), category, top_n)


TRANSACTION_TIMELINE_SQL = """
SELECT ledger_id, txn_id, date, amount::DOUBLE AS amount, description FROM ledger_txn WHERE coalesce(category, 'Other') = 'Food'
"""


def browse_ledger(txn: DataFrame, start: str, end: str, categories: Sequence[str] | None, low: float, high: float,
                  term: str | None, column: str = "amount", ascending: bool = False, page: int = 1,
                  page_size: int = PAGE_SIZE, by: Sequence[str] = BY) -> DataFrame:
    """All four filters together, sorted, and one page, with the size of the whole filtered view."""
    v = txn.where(in_days(start, end) & category_predicate(categories) & F.col("amount").between(low, high)
                  & search_predicate(term))
    lo, hi = (page - 1) * page_size + 1, page * page_size
    stats = v.groupBy(*by).agg(F.count(F.lit(1)).alias("filtered_rows"), F.sum("amount").alias("_t"))
    rows = top_rows(v, by, _order(column, ascending), hi, "position").where(F.col("position") >= lo)
    return attach(rows, stats, by).select(
        *by, "txn_id", "date", F.col("amount").cast("double").alias("amount"), "description", "category",
        F.col("position").cast("long").alias("position"), "filtered_rows", money("_t").alias("filtered_total"))


BROWSE_LEDGER_SQL = """
WITH v AS (SELECT ledger_id, txn_id, date, amount, description, coalesce(category, 'Other') AS category FROM ledger_txn
           WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2026-01-01' AND amount BETWEEN 0 AND 100
             AND regexp_matches(description, '(?i)market')),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, date, txn_id) AS position,
             count(*) OVER (PARTITION BY ledger_id) AS filtered_rows,
             (sum(amount) OVER (PARTITION BY ledger_id))::DOUBLE AS filtered_total FROM v)
SELECT ledger_id, txn_id, date, amount::DOUBLE AS amount, description, category, position, filtered_rows, filtered_total
FROM r WHERE position <= 20
"""


def run_browse_ledger(spark: SparkSession, data_dir: str, start="2024-01-01", end="2025-12-31", categories=None,
                      low=0, high=100, term="market", column="amount", ascending=False, page=1) -> DataFrame:
    return browse_ledger(ledger(spark, data_dir), start, end, categories, low, high, term, column, ascending, page)
