"""Per-ledger spending summaries: monthly, yearly, seasonal, weekday, category and shape reports.

Every function takes a prepared ledger (see :func:`spendlens.sources.tables.prepare_ledger`) and
groups by ``by`` (default ``ledger_id``).  Rows are aggregated with a map-side partial aggregate
before any shuffle; windows only ever run over the small aggregated series (months, days,
categories), never over raw rows.  Each ``run_*`` function reads the tables of a data folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import (
    sql_whole_days,
    day_of, month_abbrev, month_name, next_day_start, day_start, season, season_order,
    weekday_index, weekday_name, whole_days,
)
from ..functions.money import div_round, mean_money, money, pct_change, round1, round2, round_measured, sql_mean_money, sql_round
from ..sources.tables import ledger, read_table
from .grouping import attach
from .stats import exact_quantiles, quantiles_from_counts, value_counts

BY = ("ledger_id",)
# English weekday names, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _basic_aggs():
    return [F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n")]


# ---------------------------------------------------------------- monthly summary
def monthly_summary(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Total, mean, count, distinct categories and growth from the previous observed month."""
    m = txn.groupBy(*by, "month").agg(*_basic_aggs(), F.count_distinct("category").alias("category_count"))
    prev = F.lag("_sum").over(Window.partitionBy(*by).orderBy("month"))
    return m.select(
        *by, "month",
        money("_sum").alias("total_amount"),
        mean_money(F.col("_sum"), F.col("_n")).alias("avg_amount"),
        F.col("_n").alias("transaction_count"),
        F.col("category_count"),
        pct_change(F.col("_sum"), prev).alias("growth_rate"),
    )


def run_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summary(ledger(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""
WITH m AS (
  SELECT ledger_id, strftime(date, '%Y-%m') AS month, sum(amount) AS s, count(*) AS n,
         count(DISTINCT coalesce(category, 'Other')) AS category_count
  FROM ledger_txn GROUP BY 1, 2)
SELECT ledger_id, month, s::DOUBLE AS total_amount, {sql_mean_money('s', 'n')} AS avg_amount,
       n AS transaction_count, category_count,
       CASE WHEN lag(s) OVER (PARTITION BY ledger_id ORDER BY month) <> 0
            THEN (s::DOUBLE - lag(s) OVER (PARTITION BY ledger_id ORDER BY month)::DOUBLE)
                 / lag(s) OVER (PARTITION BY ledger_id ORDER BY month)::DOUBLE * 100 END AS growth_rate
FROM m
"""


# ---------------------------------------------------------------- category summary
def category_summary(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sum, mean, count, std, extremes, exact median, share and coefficient of variation."""
    keys = [*by, "category"]
    agg = txn.groupBy(*keys).agg(
        *_basic_aggs(), F.stddev_samp("amount").alias("_std"),
        F.min("amount").alias("_min"), F.max("amount").alias("_max"),
    )
    med = exact_quantiles(txn, keys, "amount", {"median": 0.5}).drop("_n")
    ledger_sum = F.sum("_sum").over(Window.partitionBy(*by))
    avg_r = mean_money(F.col("_sum"), F.col("_n"))
    std_r = round_measured(F.col("_std"))
    return (
        agg.join(med, keys, "left")
        .select(
            *keys,
            money("_sum").alias("amount"),
            avg_r.alias("avg_amount"),
            F.col("_n").alias("count"),
            std_r.alias("std_amount"),
            money("_min").alias("min_amount"),
            money("_max").alias("max_amount"),
            money("median").alias("median_amount"),
            F.when(ledger_sum != 0, div_round(F.col("_sum") * 100, ledger_sum, 1)).alias("percentage"),
            F.when(std_r.isNotNull() & (avg_r != 0), div_round(std_r.cast("decimal(18,2)"), avg_r)).alias("coefficient_of_variation"),
        )
    )


def run_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_summary(ledger(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"""
WITH t AS (SELECT ledger_id, coalesce(category, 'Other') AS category, amount FROM ledger_txn),
g AS (
  SELECT ledger_id, category, sum(amount) AS s, count(*) AS n, stddev_samp(amount::DOUBLE) AS sd,
         min(amount) AS mn, max(amount) AS mx, quantile_cont(amount::DOUBLE, 0.5) AS med
  FROM t GROUP BY 1, 2),
r AS (SELECT *, {sql_mean_money('s', 'n')} AS avg_r, {sql_round('sd')} AS sd_r,
             sum(s) OVER (PARTITION BY ledger_id) AS ls FROM g)
SELECT ledger_id, category, s::DOUBLE AS amount, avg_r AS avg_amount, n AS count, sd_r AS std_amount,
       mn::DOUBLE AS min_amount, mx::DOUBLE AS max_amount, round_even(med::DECIMAL(18,3), 2)::DOUBLE AS median_amount,
       CASE WHEN ls <> 0 THEN {sql_round('s::DOUBLE * 100 / ls::DOUBLE', 1)} END AS percentage,
       CASE WHEN sd_r IS NOT NULL AND avg_r <> 0 THEN {sql_round('sd_r / avg_r')} END AS coefficient_of_variation
FROM r
"""


# ---------------------------------------------------------------- weekday / season / year
def weekday_pattern(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean, total and count per English weekday; ``day_index`` 0 is Monday."""
    g = txn.groupBy(*by, weekday_name("date").alias("day_of_week"),
                    weekday_index("date").alias("day_index")).agg(*_basic_aggs())
    return g.select(*by, "day_of_week", F.col("day_index").cast("int").alias("day_index"),
                    mean_money(F.col("_sum"), F.col("_n")).alias("avg_amount"),
                    money("_sum").alias("total_amount"), F.col("_n").alias("transaction_count"))


def weekday_profile(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """All seven weekdays per ledger, Monday first, with the unrounded mean amount (null for a
    weekday without spending): the radar-chart form of :func:`weekday_pattern`."""
    means = txn.groupBy(*by, weekday_index("date").alias("day_index")).agg(
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_amount"))
    days = F.array(*[F.struct(F.lit(i).alias("day_index"), F.lit(n).alias("day_of_week")) for i, n in enumerate(WEEKDAYS)])
    grid = txn.select(*by).distinct().select(*by, F.explode(days).alias("_d")).select(*by, "_d.day_index", "_d.day_of_week")
    return grid.join(means, [*by, "day_index"], "left").select(*by, "day_of_week", F.col("day_index").cast("int"), "avg_amount")


def run_weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_pattern(ledger(spark, data_dir))


WEEKDAY_PATTERN_SQL = f"""
SELECT ledger_id, strftime(date, '%A') AS day_of_week, (isodow(date) - 1)::INT AS day_index,
       {sql_mean_money('sum(amount)', 'count(*)')} AS avg_amount, sum(amount)::DOUBLE AS total_amount,
       count(*) AS transaction_count
FROM ledger_txn GROUP BY 1, 2, 3
"""


def seasonal_summary(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean, total and count per season, years pooled, with a Spring-first order."""
    g = txn.groupBy(*by, season("date").alias("season")).agg(*_basic_aggs())
    return g.select(*by, "season", season_order(F.col("season")).alias("season_order"),
                    mean_money(F.col("_sum"), F.col("_n")).alias("avg_amount"),
                    money("_sum").alias("total_amount"), F.col("_n").alias("transaction_count"))


def run_seasonal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_summary(ledger(spark, data_dir))


SEASONAL_SUMMARY_SQL = f"""
WITH t AS (SELECT ledger_id, amount,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season FROM ledger_txn)
SELECT ledger_id, season,
       CASE season WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 ELSE 4 END AS season_order,
       {sql_mean_money('sum(amount)', 'count(*)')} AS avg_amount, sum(amount)::DOUBLE AS total_amount,
       count(*) AS transaction_count
FROM t GROUP BY 1, 2
"""


def yearly_summary(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Total, mean, count and distinct categories per calendar year."""
    g = txn.groupBy(*by, F.year("date").alias("year")).agg(
        *_basic_aggs(), F.count_distinct("category").alias("category_count"))
    return g.select(*by, "year", money("_sum").alias("total_amount"),
                    mean_money(F.col("_sum"), F.col("_n")).alias("avg_amount"),
                    F.col("_n").alias("transaction_count"), "category_count")


def run_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_summary(ledger(spark, data_dir))


YEARLY_SUMMARY_SQL = f"""
SELECT ledger_id, year(date)::INT AS year, sum(amount)::DOUBLE AS total_amount,
       {sql_mean_money('sum(amount)', 'count(*)')} AS avg_amount, count(*) AS transaction_count,
       count(DISTINCT coalesce(category, 'Other')) AS category_count
FROM ledger_txn GROUP BY 1, 2
"""


def year_month_totals(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sums per year and month name, for ledgers whose rows span two or more calendar years."""
    g = txn.groupBy(*by, F.year("date").alias("year"), F.month("date").alias("month_no"),
                    month_abbrev("date").alias("month_name")).agg(F.sum("amount").alias("_sum"))
    w = Window.partitionBy(*by)
    return (g.withColumn("_multi", F.min("year").over(w) < F.max("year").over(w)).where("_multi")
            .select(*by, "year", "month_name", "month_no", money("_sum").alias("amount")))


def run_year_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_month_totals(ledger(spark, data_dir))


YEAR_MONTH_TOTALS_SQL = """
WITH g AS (SELECT ledger_id, year(date)::INT AS year, strftime(date, '%b') AS month_name,
                  month(date)::INT AS month_no, sum(amount) AS s
           FROM ledger_txn GROUP BY 1, 2, 3, 4)
SELECT ledger_id, year, month_name, month_no, s::DOUBLE AS amount FROM g
WHERE ledger_id IN (SELECT ledger_id FROM ledger_txn GROUP BY 1 HAVING count(DISTINCT year(date)) >= 2)
"""


# ---------------------------------------------------------------- days and categories
def daily_totals(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sum and count per calendar day with rows."""
    return (txn.groupBy(*by, day_of("date").alias("day")).agg(*_basic_aggs())
            .select(*by, "day", money("_sum").alias("total_amount"), F.col("_n").alias("transaction_count")))


def run_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(ledger(spark, data_dir))


DAILY_TOTALS_SQL = """
SELECT ledger_id, CAST(date AS DATE) AS day, sum(amount)::DOUBLE AS total_amount, count(*) AS transaction_count
FROM ledger_txn GROUP BY 1, 2
"""


def category_month_totals(txn: DataFrame, categories: Sequence[str] | None = None,
                          by: Sequence[str] = BY) -> DataFrame:
    """Sum per (month, category); ``categories`` limits the output (null and blank entries ignored)."""
    if categories is not None:
        chosen = [c for c in categories if c is not None and c.strip() != ""]
        txn = txn.where(F.col("category").isin(chosen))
    return (txn.groupBy(*by, "month", "category").agg(F.sum("amount").alias("_sum"))
            .select(*by, "month", "category", money("_sum").alias("total_amount")))


def run_category_month_totals(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    return category_month_totals(ledger(spark, data_dir), categories)


CATEGORY_MONTH_TOTALS_SQL = """
SELECT ledger_id, strftime(date, '%Y-%m') AS month, coalesce(category, 'Other') AS category,
       sum(amount)::DOUBLE AS total_amount
FROM ledger_txn GROUP BY 1, 2, 3
"""


def category_weekday_means(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Unrounded mean amount per (category, weekday)."""
    return (txn.groupBy(*by, "category", weekday_name("date").alias("weekday")).agg(*_basic_aggs())
            .select(*by, "category", "weekday",
                    (F.col("_sum").cast("double") / F.col("_n")).alias("mean_amount")))


def run_category_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_weekday_means(ledger(spark, data_dir))


CATEGORY_WEEKDAY_MEANS_SQL = """
SELECT ledger_id, coalesce(category, 'Other') AS category, strftime(date, '%A') AS weekday,
       sum(amount)::DOUBLE / count(*) AS mean_amount
FROM ledger_txn GROUP BY 1, 2, 3
"""


def month_category_pivot(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Month by category matrix in long form: every (observed month, ledger category) cell, 0 if empty.

    The cell grid joins the ledger's distinct months to its distinct categories, both small
    aggregates, so the grid never touches raw rows.
    """
    cells = txn.groupBy(*by, "month", "category").agg(F.sum("amount").alias("_sum"))
    months = cells.select(*by, "month").distinct()
    cats = cells.select(*by, "category").distinct()
    if by:
        grid = months.join(cats, list(by))
    else:
        grid = months.withColumn("category", F.explode(cats.agg(F.collect_list("category")).scalar()))
    return (grid.join(cells, [*by, "month", "category"], "left")
            .select(*by, "month", "category", F.coalesce(money("_sum"), F.lit(0.0)).alias("amount")))


def run_month_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_category_pivot(ledger(spark, data_dir))


MONTH_CATEGORY_PIVOT_SQL = """
WITH t AS (SELECT ledger_id, strftime(date, '%Y-%m') AS month, coalesce(category, 'Other') AS category, amount FROM ledger_txn),
c AS (SELECT ledger_id, month, category, sum(amount) AS s FROM t GROUP BY 1, 2, 3),
g AS (SELECT m.ledger_id, m.month, k.category FROM (SELECT DISTINCT ledger_id, month FROM t) m
      JOIN (SELECT DISTINCT ledger_id, category FROM t) k ON m.ledger_id = k.ledger_id)
SELECT g.ledger_id, g.month, g.category, coalesce(c.s::DOUBLE, 0.0) AS amount
FROM g LEFT JOIN c USING (ledger_id, month, category)
"""


def spending_hierarchy(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Category nodes (parent '') and category-month leaves, from one shared aggregate."""
    leaves = txn.groupBy(*by, "category", "month").agg(F.sum("amount").alias("_sum"))
    parents = leaves.groupBy(*by, "category").agg(F.sum("_sum").alias("_sum"))
    top = parents.select(*by, F.col("category").alias("id"), F.col("category").alias("label"),
                         F.lit("").alias("parent"), money("_sum").alias("value"))
    low = leaves.select(*by, F.concat_ws("-", "category", "month").alias("id"), F.col("month").alias("label"),
                        F.col("category").alias("parent"), money("_sum").alias("value"))
    return top.unionByName(low)


def run_spending_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending_hierarchy(ledger(spark, data_dir))


SPENDING_HIERARCHY_SQL = """
WITH t AS (SELECT ledger_id, strftime(date, '%Y-%m') AS month, coalesce(category, 'Other') AS category, amount FROM ledger_txn)
SELECT ledger_id, category AS id, category AS label, '' AS parent, sum(amount)::DOUBLE AS value FROM t GROUP BY 1, 2
UNION ALL
SELECT ledger_id, category || '-' || month AS id, month AS label, category AS parent, sum(amount)::DOUBLE AS value
FROM t GROUP BY ledger_id, category, month
"""


# ---------------------------------------------------------------- distributions
def amount_histogram(txn: DataFrame, bins: int = 50, by: Sequence[str] = BY) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each ledger's smallest and largest amount.

    Rows are first counted per distinct amount, so the join with the per-ledger bounds works on
    distinct amounts rather than raw rows.
    """
    counts = value_counts(txn, by, "amount")
    bounds = counts.groupBy(*by).agg(F.min("amount").alias("_lo"), F.max("amount").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("amount") - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    binned = (attach(counts, bounds, by).withColumn("bin", b)
              .groupBy(*by, "bin", "_lo", "_hi").agg(F.sum("_count").alias("count")))
    lo_d, width_d = F.col("_lo").cast("double"), (F.col("_hi").cast("double") - F.col("_lo").cast("double")) / bins
    lower = lo_d + (F.col("bin") - 1) * width_d
    return binned.select(*by, "bin", lower.alias("lower"), (lower + width_d).alias("upper"), "count")


def run_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_histogram(ledger(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = """
WITH b AS (SELECT ledger_id, min(amount)::DOUBLE AS lo, max(amount)::DOUBLE AS hi FROM ledger_txn GROUP BY 1),
t AS (SELECT l.ledger_id, b.lo, b.hi, (b.hi - b.lo) / 50 AS w,
             CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((l.amount::DOUBLE - b.lo) / ((b.hi - b.lo) / 50)) + 1, 50) END::INT AS bin
      FROM ledger_txn l JOIN b USING (ledger_id))
SELECT ledger_id, bin, lo + (bin - 1) * w AS lower, lo + (bin - 1) * w + w AS upper, count(*) AS count
FROM t GROUP BY ledger_id, bin, lo, w
"""


def category_box_stats(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per category, from distinct-amount counts."""
    keys = [*by, "category"]
    counts = value_counts(txn, keys, "amount")
    q = quantiles_from_counts(counts, keys, "amount", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("_n")
    iqr = F.col("q3") - F.col("q1")
    reach = iqr * F.lit(Decimal("1.5"))
    a = F.col("amount")
    # Compared as decimals, so that an amount on a fence is no outlier.
    j = counts.join(q, keys).withColumns({"_above": a >= F.col("q1") - reach, "_below": a <= F.col("q3") + reach})
    j = j.withColumns({c: F.col(c).cast("double") for c in ("q1", "median", "q3", "amount")})
    return j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("_above"), a)).alias("lower_whisker"),
        F.max(F.when(F.col("_below"), a)).alias("upper_whisker"),
        F.sum(F.when(~(F.col("_above") & F.col("_below")), F.col("_count")).otherwise(0)).alias("outlier_count"),
    ).select(*keys, "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
             "lower_whisker", "upper_whisker", F.col("outlier_count").cast("long"))


def run_category_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_box_stats(ledger(spark, data_dir))


CATEGORY_BOX_STATS_SQL = """
WITH t AS (SELECT ledger_id, coalesce(category, 'Other') AS category, amount::DOUBLE AS amount FROM ledger_txn),
q AS (SELECT ledger_id, category, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3 FROM t GROUP BY 1, 2)
SELECT ledger_id, category, q1, median, q3, q3 - q1 AS iqr,
       min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM t JOIN q USING (ledger_id, category) GROUP BY ledger_id, category, q1, median, q3
"""


def approx_category_quantiles(txn: DataFrame, accuracy: int = 10000, by: Sequence[str] = BY) -> DataFrame:
    """Approximate quartiles and 90th percentile per category with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size sketch per group (relative rank error 1/accuracy),
    so a category of any size fits in one task's memory; ``n`` is exact.
    """
    keys = [*by, "category"]
    pa = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return (txn.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pa.alias("_q"))
            .select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q1", "median", "q3", "p90"])]))


def run_approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_category_quantiles(ledger(spark, data_dir))


def approx_merchant_counts(txn: DataFrame, rsd: float = 0.013, by: Sequence[str] = BY) -> DataFrame:
    """HyperLogLog++ estimates of distinct merchants (exact text) and active days; exact row count."""
    return txn.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("description", rsd).alias("merchants"),
        F.approx_count_distinct(day_of("date"), rsd).alias("active_days"),
    )


def run_approx_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_merchant_counts(ledger(spark, data_dir))


# ---------------------------------------------------------------- recurring and small purchases
def recurring_charges(txn: DataFrame, min_count: int = 3, by: Sequence[str] = BY) -> DataFrame:
    """Exact (description, amount) pairs seen at least ``min_count`` times."""
    return (txn.groupBy(*by, "description", "amount")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            .where(F.col("occurrences") >= min_count))


def run_recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurring_charges(ledger(spark, data_dir))


RECURRING_CHARGES_SQL = """
SELECT ledger_id, description, amount, count(*) AS occurrences, min(date) AS first_date, max(date) AS last_date
FROM ledger_txn GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""


def ledger_months(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct observed months per ledger, as ``months``."""
    return txn.groupBy(*by).agg(F.count_distinct("month").alias("months"))


def small_purchases(txn: DataFrame, limit: float = 20, min_count: int = 10, min_total: float = 200,
                    by: Sequence[str] = BY) -> DataFrame:
    """Categories whose purchases under ``limit`` are frequent and add up; cost per observed month."""
    months = ledger_months(txn, by)
    small = (txn.where(F.col("amount") < limit).groupBy(*by, "category")
             .agg(F.count(F.lit(1)).alias("small_count"), F.sum("amount").alias("_sum"))
             .where((F.col("small_count") >= min_count) & (F.col("_sum") > min_total)))
    return attach(small, months, by).select(
        *by, "category", "small_count", money("_sum").alias("small_total"),
        div_round(F.col("_sum"), F.col("months")).alias("monthly_cost"))


def run_small_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_purchases(ledger(spark, data_dir))


SMALL_PURCHASES_SQL = f"""
WITH m AS (SELECT ledger_id, count(DISTINCT strftime(date, '%Y-%m')) AS months FROM ledger_txn GROUP BY 1),
s AS (SELECT ledger_id, coalesce(category, 'Other') AS category, count(*) AS small_count, sum(amount) AS s
      FROM ledger_txn WHERE amount < 20 GROUP BY 1, 2 HAVING count(*) >= 10 AND sum(amount) > 200)
SELECT ledger_id, category, small_count, s::DOUBLE AS small_total, {sql_round('s::DOUBLE / months')} AS monthly_cost
FROM s JOIN m USING (ledger_id)
"""


def dormant_days(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Calendar days in the ledger's range, days with rows, days without and their share."""
    g = txn.groupBy(*by).agg(F.min("date").alias("_first"), F.max("date").alias("_last"),
                             F.count_distinct(day_of("date")).alias("active_days"))
    cal = (F.datediff(F.to_date("_last"), F.to_date("_first")) + 1).cast("long")
    dormant = F.greatest(cal - F.col("active_days"), F.lit(0)).cast("long")
    return g.select(*by, cal.alias("calendar_days"), "active_days", dormant.alias("dormant_days"),
                    (dormant / cal).alias("dormant_share"))


def run_dormant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return dormant_days(ledger(spark, data_dir))


DORMANT_DAYS_SQL = """
WITH g AS (SELECT ledger_id, (max(date)::DATE - min(date)::DATE + 1)::BIGINT AS calendar_days,
                  count(DISTINCT date::DATE) AS active_days FROM ledger_txn GROUP BY 1)
SELECT ledger_id, calendar_days, active_days, greatest(calendar_days - active_days, 0) AS dormant_days,
       greatest(calendar_days - active_days, 0)::DOUBLE / calendar_days AS dormant_share FROM g
"""


# ---------------------------------------------------------------- reports
def _top_by_sum(txn: DataFrame, by: Sequence[str], key: str, alias: str) -> DataFrame:
    """The ``key`` value with the largest sum per group; ties go to the smallest text."""
    s = txn.groupBy(*by, key).agg(F.sum("amount").alias("_s"))
    return s.groupBy(*by).agg(F.min_by(key, F.struct((-F.col("_s")).alias("a"), F.col(key).alias("b"))).alias(alias))


def report(txn: DataFrame, report_type: str = "Custom Analysis", by: Sequence[str] = BY) -> DataFrame:
    """A named report: Monthly, Category or Yearly Report, or the one-line Custom Analysis."""
    reports = {"Monthly Report": monthly_summary, "Category Report": category_summary,
               "Yearly Report": yearly_summary, "Custom Analysis": ledger_report}
    if report_type not in reports:
        raise ValueError(f"report_type must be one of {sorted(reports)}, got {report_type!r}")
    return reports[report_type](txn, by=by)


def ledger_report(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One line per ledger: total, mean, rows, period and top category and merchant by spending."""
    g = txn.groupBy(*by).agg(*_basic_aggs(), F.min("date").alias("_f"), F.max("date").alias("_l"))
    top_c = _top_by_sum(txn, by, "category", "top_category")
    top_m = _top_by_sum(txn, by, "description", "top_merchant")
    period = F.concat(F.date_format("_f", "yyyy-MM-dd"), F.lit(" to "), F.date_format("_l", "yyyy-MM-dd"))
    return (attach(attach(g, top_c, by), top_m, by)
            .select(*by, money("_sum").alias("total"), mean_money(F.col("_sum"), F.col("_n")).alias("mean"),
                    F.col("_n").alias("rows"), period.alias("period"), "top_category", "top_merchant"))


def run_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_report(ledger(spark, data_dir))


LEDGER_REPORT_SQL = f"""
WITH t AS (SELECT ledger_id, coalesce(category, 'Other') AS category, description, amount, date FROM ledger_txn),
c AS (SELECT ledger_id, category, sum(amount) s FROM t GROUP BY 1, 2),
m AS (SELECT ledger_id, description, sum(amount) s FROM t GROUP BY 1, 2),
tc AS (SELECT ledger_id, arg_min(category, (-s, category)) AS top_category FROM c GROUP BY 1),
tm AS (SELECT ledger_id, arg_min(description, (-s, description)) AS top_merchant FROM m GROUP BY 1)
SELECT ledger_id, sum(amount)::DOUBLE AS total, {sql_mean_money('sum(amount)', 'count(*)')} AS mean,
       count(*) AS rows, strftime(min(date), '%Y-%m-%d') || ' to ' || strftime(max(date), '%Y-%m-%d') AS period,
       any_value(top_category) AS top_category, any_value(top_merchant) AS top_merchant
FROM t JOIN tc USING (ledger_id) JOIN tm USING (ledger_id) GROUP BY ledger_id
"""


def overview_kpis(txn: DataFrame, start: str, end: str, by: Sequence[str] = BY) -> DataFrame:
    """Headline figures for whole days ``start``..``end`` and their difference from the whole ledger.

    One conditional aggregation pass over the ledger computes both the range and the whole.
    """
    inr = (F.col("date") >= day_start(start)) & (F.col("date") < next_day_start(end))
    g = txn.groupBy(*by).agg(
        F.sum(F.when(inr, F.col("amount"))).alias("_rs"), F.count_if(inr).alias("rows"),
        F.count_distinct(F.when(inr, F.col("category"))).alias("categories"),
        F.min(F.when(inr, F.col("date"))).alias("_f"), F.max(F.when(inr, F.col("date"))).alias("_l"),
        F.sum("amount").alias("_all"), F.count(F.lit(1)).alias("_n"),
    )
    rs = F.coalesce(F.col("_rs"), F.lit(0).cast("decimal(28,2)"))
    days = (whole_days(F.col("_f"), F.col("_l")) + 1).cast("long")
    return g.select(
        *by, money(rs).alias("total"), mean_money(rs, F.col("rows")).alias("mean"), "rows", "categories",
        days.alias("days"), div_round(rs, days).alias("daily_average"),
        money(rs - F.col("_all")).alias("total_diff"), (F.col("rows") - F.col("_n")).alias("rows_diff"))


def run_overview_kpis(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-06-30") -> DataFrame:
    return overview_kpis(ledger(spark, data_dir), start, end)


OVERVIEW_KPIS_SQL = f"""
WITH t AS (SELECT *, date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2025-07-01' AS inr FROM ledger_txn),
g AS (SELECT ledger_id, coalesce(sum(amount) FILTER (WHERE inr), 0) AS rs, count(*) FILTER (WHERE inr) AS rows,
             count(DISTINCT coalesce(category, 'Other')) FILTER (WHERE inr) AS categories,
             min(date) FILTER (WHERE inr) AS f, max(date) FILTER (WHERE inr) AS l, sum(amount) AS a, count(*) AS n
      FROM t GROUP BY 1)
SELECT ledger_id, rs::DOUBLE AS total, {sql_mean_money('rs', 'rows')} AS mean, rows, categories,
       {sql_whole_days('f', 'l')} + 1 AS days,
       {sql_round("rs::DOUBLE / ((date_diff('second', f, l) // 86400) + 1)")} AS daily_average,
       (rs - a)::DOUBLE AS total_diff, rows - n AS rows_diff
FROM g
"""


def filter_domains(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sorted distinct categories and the date and amount bounds that a ledger's filters offer."""
    per_cat = txn.groupBy(*by, "category").agg(
        F.min("date").alias("_f"), F.max("date").alias("_l"), F.min("amount").alias("_mn"), F.max("amount").alias("_mx"))
    return per_cat.groupBy(*by).agg(
        F.array_sort(F.collect_list("category")).alias("categories"),
        F.min("_f").alias("first_date"), F.max("_l").alias("last_date"),
        F.min("_mn").cast("double").alias("min_amount"), F.max("_mx").cast("double").alias("max_amount"))


def run_filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_domains(ledger(spark, data_dir))


FILTER_DOMAINS_SQL = """
SELECT ledger_id, list(DISTINCT coalesce(category, 'Other') ORDER BY coalesce(category, 'Other')) AS categories,
       min(date) AS first_date, max(date) AS last_date, min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount
FROM ledger_txn GROUP BY 1
"""


def data_quality_report(txn_raw: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows, nulls, duplicate rows, date span, amount statistics and commonest categories.

    Reads the raw ledger (a null category stays null).  Duplicates are rows minus distinct rows
    over all columns, counted with one aggregate on the full row.
    """
    cols = txn_raw.columns
    base = txn_raw.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(F.col("account").isNull()).alias("null_account"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("amount").alias("_mn"), F.max("amount").alias("_mx"), F.sum("amount").alias("_sum"),
        F.count_if(F.col("amount") < 0).alias("negative_count"),
        F.count_distinct("category").alias("distinct_categories"))
    distinct_rows = txn_raw.groupBy(*cols).agg(F.lit(1).alias("_one")).groupBy(*by).agg(F.count(F.lit(1)).alias("_distinct"))
    med = exact_quantiles(txn_raw, by, "amount", {"median": 0.5}).drop("_n")
    cat_counts = txn_raw.where(F.col("category").isNotNull()).groupBy(*by, "category").agg(F.count(F.lit(1)).alias("_c"))
    top = cat_counts.groupBy(*by).agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("_c")).alias("k"), F.col("category").alias("category")))), 1, 5)
        .alias("_top"))
    out = (attach(attach(attach(base, distinct_rows, by), med, by, "left"), top, by, "left"))
    return out.select(
        *by, "rows", "null_category", "null_account", (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        "first_date", "last_date", whole_days(F.col("first_date"), F.col("last_date")).cast("long").alias("span_days"),
        money("_mn").alias("min_amount"), money("_mx").alias("max_amount"),
        mean_money(F.col("_sum"), F.col("rows")).alias("mean_amount"), F.col("median").cast("double").alias("median_amount"),
        "negative_count", "distinct_categories",
        F.coalesce(F.transform("_top", lambda s: s["category"]), F.array().cast("array<string>")).alias("top_categories"))


def ledgers_with_duplicates(report: DataFrame) -> DataFrame:
    """The ledgers of a data quality report that hold repeated rows."""
    return report.where(F.col("duplicate_rows") > 0)


def run_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as a new run, and beside it the ledgers flagged for repeated rows; return the report."""
    from ..plans.storage import new_run_folder, source_table_path
    target = new_run_folder(source_table_path(spark, data_dir, "quality-report"))
    data_quality_report(read_table(spark, data_dir, "ledger_txn")).write.mode("errorifexists").parquet(target)
    report = spark.read.parquet(target)
    flagged = ledgers_with_duplicates(report).select("ledger_id", "duplicate_rows")
    flagged.write.mode("errorifexists").parquet(new_run_folder(source_table_path(spark, data_dir, "duplicate-ledgers")))
    return report


DATA_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT ledger_id, count(*) AS dn FROM (SELECT DISTINCT * FROM ledger_txn) GROUP BY 1),
c AS (SELECT ledger_id, category, count(*) AS cn FROM ledger_txn WHERE category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT ledger_id, category, row_number() OVER (PARTITION BY ledger_id ORDER BY cn DESC, category) AS rk FROM c),
tc AS (SELECT ledger_id, list(category ORDER BY rk) AS top_categories FROM r WHERE rk <= 5 GROUP BY 1)
SELECT l.ledger_id, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS null_category,
       count(*) FILTER (WHERE account IS NULL) AS null_account, count(*) - any_value(dn) AS duplicate_rows,
       min(date) AS first_date, max(date) AS last_date, {sql_whole_days('min(date)', 'max(date)')} AS span_days,
       min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount,
       {sql_mean_money('sum(amount)', 'count(*)')} AS mean_amount, quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
       count(*) FILTER (WHERE amount < 0) AS negative_count, count(DISTINCT category) AS distinct_categories,
       coalesce(any_value(top_categories), []) AS top_categories
FROM ledger_txn l JOIN d USING (ledger_id) LEFT JOIN tc USING (ledger_id) GROUP BY l.ledger_id
"""


# ---------------------------------------------------------------- filtered metrics
def _in_days(start: str, end: str) -> F.Column:
    return (F.col("date") >= day_start(start)) & (F.col("date") < next_day_start(end))


def _choose(txn: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    if categories is None or "All" in categories:
        return txn
    return txn.where(F.col("category").isin(list(categories)))


def category_metrics(txn: DataFrame, start: str, end: str, categories: Sequence[str] | None = None,
                     by: Sequence[str] = BY) -> DataFrame:
    """Per-category metrics within whole days ``start``..``end`` and chosen categories, plus a view summary."""
    keys = [*by, "category"]
    v = _choose(txn.where(_in_days(start, end)), categories)
    g = v.groupBy(*keys).agg(*_basic_aggs(), F.stddev_samp("amount").alias("_std"),
                             F.min("amount").alias("_mn"), F.max("amount").alias("_mx"),
                             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    w = Window.partitionBy(*by)
    vt, vr = F.sum("_sum").over(w), F.sum("_n").over(w)
    avg_r, std_r = mean_money(F.col("_sum"), F.col("_n")), round_measured(F.col("_std"))
    return g.select(
        *keys, money("_sum").alias("total"), avg_r.alias("avg"), F.col("_n").alias("count"), std_r.alias("std"),
        money("_mn").alias("min"), money("_mx").alias("max"), "first_date", "last_date",
        F.when(vt != 0, div_round(F.col("_sum") * 100, vt, 1)).alias("percentage"),
        div_round(F.col("_n") * 100, vr, 1).alias("frequency"),
        F.when(std_r.isNotNull() & (avg_r != 0), div_round(std_r.cast("decimal(18,2)"), avg_r)).alias("consistency"),
        money(vt).alias("view_total"), vr.cast("long").alias("view_rows"), F.count(F.lit(1)).over(w).alias("view_categories"),
        whole_days(F.min("first_date").over(w), F.max("last_date").over(w)).cast("long").alias("span_days"))


def run_category_metrics(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-12-31",
                         categories=None) -> DataFrame:
    return category_metrics(ledger(spark, data_dir), start, end, categories)


CATEGORY_METRICS_SQL = f"""
WITH v AS (SELECT ledger_id, coalesce(category, 'Other') AS category, amount, date FROM ledger_txn
           WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2025-01-01'),
g AS (SELECT ledger_id, category, sum(amount) AS s, count(*) AS n, stddev_samp(amount::DOUBLE) AS sd,
             min(amount) AS mn, max(amount) AS mx, min(date) AS first_date, max(date) AS last_date FROM v GROUP BY 1, 2),
r AS (SELECT *, {sql_mean_money('s', 'n')} AS avg_r, {sql_round('sd')} AS sd_r,
             sum(s) OVER (PARTITION BY ledger_id) AS vt, sum(n) OVER (PARTITION BY ledger_id) AS vr,
             count(*) OVER (PARTITION BY ledger_id) AS vc,
             min(first_date) OVER (PARTITION BY ledger_id) AS vf, max(last_date) OVER (PARTITION BY ledger_id) AS vl FROM g)
SELECT ledger_id, category, s::DOUBLE AS total, avg_r AS avg, n AS count, sd_r AS std, mn::DOUBLE AS min, mx::DOUBLE AS max,
       first_date, last_date, CASE WHEN vt <> 0 THEN {sql_round('s::DOUBLE * 100 / vt::DOUBLE', 1)} END AS percentage,
       {sql_round('n * 100.0 / vr', 1)} AS frequency,
       CASE WHEN sd_r IS NOT NULL AND avg_r <> 0 THEN {sql_round('sd_r / avg_r')} END AS consistency,
       vt::DOUBLE AS view_total, vr::BIGINT AS view_rows, vc AS view_categories, {sql_whole_days('vf', 'vl')} AS span_days
FROM r
"""

MEASURES = ("sum", "mean", "count", "median", "std")


def category_calculator(txn: DataFrame, start: str, end: str, low: float, high: float,
                        categories: Sequence[str] | None = None, measure: str = "median",
                        by: Sequence[str] = BY) -> DataFrame:
    """One chosen measure per category of the filtered rows, with a footer over the categories."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")
    keys = [*by, "category"]
    v = _choose(txn.where(_in_days(start, end) & F.col("amount").between(low, high)), categories)
    g = v.groupBy(*keys).agg(*_basic_aggs(), F.stddev_samp("amount").alias("_std"),
                             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    if measure == "median":
        g = g.join(exact_quantiles(v, keys, "amount", {"_med": 0.5}).drop("_n"), keys)
        value = F.bround(F.col("_med"), 2)
    elif measure == "sum":
        value = F.col("_sum")
    elif measure == "mean":
        value = mean_money(F.col("_sum"), F.col("_n"))
    elif measure == "count":
        value = F.col("_n")
    else:
        value = round_measured(F.col("_std"))
    # Rounded values are decimals so that the footer sums them exactly.
    value = value.cast("decimal(28,2)")
    w = Window.partitionBy(*by)
    rng = (F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1).cast("int")
    return (g.withColumn("value", value)
            .select(*keys, F.col("value").cast("double").alias("value"), F.col("_n").alias("row_count"),
                    "first_date", "last_date", money(F.sum("value").over(w)).alias("footer_sum"),
                    div_round(F.sum("value").over(w), F.count(F.lit(1)).over(w)).alias("footer_mean"),
                    F.sum("_n").over(w).cast("long").alias("total_rows"), rng.alias("range_days")))


def run_category_calculator(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-06-30",
                            low: float = 5, high: float = 500, categories=None, measure: str = "median") -> DataFrame:
    return category_calculator(ledger(spark, data_dir), start, end, low, high, categories, measure)


CATEGORY_CALCULATOR_SQL = """
WITH v AS (SELECT ledger_id, coalesce(category, 'Other') AS category, amount, date FROM ledger_txn
           WHERE date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2025-07-01' AND amount BETWEEN 5 AND 500),
g AS (SELECT ledger_id, category, round_even(quantile_cont(amount::DOUBLE, 0.5)::DECIMAL(18,3), 2) AS value, count(*) AS row_count,
             min(date) AS first_date, max(date) AS last_date FROM v GROUP BY 1, 2)
SELECT ledger_id, category, value::DOUBLE AS value, row_count, first_date, last_date,
       (sum(value) OVER (PARTITION BY ledger_id))::DOUBLE AS footer_sum,
       round_even((sum(value) OVER (PARTITION BY ledger_id)::DOUBLE / count(*) OVER (PARTITION BY ledger_id))::DECIMAL(38,9), 2)::DOUBLE AS footer_mean,
       sum(row_count) OVER (PARTITION BY ledger_id)::BIGINT AS total_rows, 181 AS range_days
FROM g
"""


def compare_periods(txn: DataFrame, p1: tuple[str, str], p2: tuple[str, str], by: Sequence[str] = BY) -> DataFrame:
    """Totals, counts and means of two whole-day periods per category, in one conditional pass."""
    in1, in2 = _in_days(*p1), _in_days(*p2)
    g = txn.groupBy(*by, "category").agg(
        F.sum(F.when(in1, F.col("amount"))).alias("_t1"), F.count_if(in1).alias("count_1"),
        F.sum(F.when(in2, F.col("amount"))).alias("_t2"), F.count_if(in2).alias("count_2"))
    zero = F.lit(0).cast("decimal(28,2)")
    t1, t2 = F.coalesce(F.col("_t1"), zero), F.coalesce(F.col("_t2"), zero)
    d1 = F.datediff(F.lit(p1[1]).cast("date"), F.lit(p1[0]).cast("date")).cast("int")
    d2 = F.datediff(F.lit(p2[1]).cast("date"), F.lit(p2[0]).cast("date")).cast("int")
    return g.select(
        *by, "category", money(t1).alias("total_1"), "count_1",
        F.coalesce(mean_money(t1, F.col("count_1")), F.lit(0.0)).alias("mean_1"), d1.alias("days_1"),
        money(t2).alias("total_2"), "count_2", F.coalesce(mean_money(t2, F.col("count_2")), F.lit(0.0)).alias("mean_2"),
        d2.alias("days_2"),
        div_round((t2 - t1) * 100, F.greatest(t1, F.lit(0.01).cast("decimal(28,2)")), 1).alias("total_change_pct"),
        div_round((F.col("count_2") - F.col("count_1")) * 100, F.greatest(F.col("count_1"), F.lit(1)), 1)
        .alias("count_change_pct"))


def run_compare_periods(spark: SparkSession, data_dir: str, p1=("2024-01-01", "2024-06-30"),
                        p2=("2025-01-01", "2025-06-30")) -> DataFrame:
    return compare_periods(ledger(spark, data_dir), p1, p2)


COMPARE_PERIODS_SQL = f"""
WITH t AS (SELECT ledger_id, coalesce(category, 'Other') AS category, amount,
                  date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2024-07-01' AS in1,
                  date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2025-07-01' AS in2 FROM ledger_txn),
g AS (SELECT ledger_id, category, coalesce(sum(amount) FILTER (WHERE in1), 0) AS t1, count(*) FILTER (WHERE in1) AS count_1,
             coalesce(sum(amount) FILTER (WHERE in2), 0) AS t2, count(*) FILTER (WHERE in2) AS count_2 FROM t GROUP BY 1, 2)
SELECT ledger_id, category, t1::DOUBLE AS total_1, count_1, coalesce({sql_mean_money('t1', 'count_1')}, 0.0) AS mean_1, 181 AS days_1,
       t2::DOUBLE AS total_2, count_2, coalesce({sql_mean_money('t2', 'count_2')}, 0.0) AS mean_2, 180 AS days_2,
       {sql_round('(t2::DOUBLE - t1::DOUBLE) / greatest(t1::DOUBLE, 0.01) * 100', 1)} AS total_change_pct,
       {sql_round('(count_2 - count_1) / greatest(count_1, 1)::DOUBLE * 100', 1)} AS count_change_pct
FROM g
"""


def segment_monthly_summary(txn: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Monthly totals per account-holder segment.

    Rows are aggregated to (ledger, month) before the join with ``ledgers``, so the join sees one
    row per ledger and month instead of every transaction.
    """
    per = txn.groupBy("ledger_id", "month").agg(*_basic_aggs())
    seg = ledgers.select("ledger_id", "segment")
    j = per.join(seg, "ledger_id", "left").withColumn("segment", F.coalesce("segment", F.lit("unknown")))
    g = j.groupBy("segment", "month").agg(F.sum("_sum").alias("_s"), F.sum("_n").alias("transactions"),
                                          F.count(F.lit(1)).alias("active_ledgers"))
    return g.select("segment", "month", money("_s").alias("total"), F.col("transactions").cast("long"),
                    "active_ledgers", div_round(F.col("_s"), F.col("active_ledgers")).alias("avg_per_ledger"))


def run_segment_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_monthly_summary(ledger(spark, data_dir), read_table(spark, data_dir, "ledgers"))


SEGMENT_MONTHLY_SUMMARY_SQL = f"""
SELECT coalesce(l.segment, 'unknown') AS segment, strftime(t.date, '%Y-%m') AS month, sum(t.amount)::DOUBLE AS total,
       count(*) AS transactions, count(DISTINCT t.ledger_id) AS active_ledgers,
       {sql_round('sum(t.amount)::DOUBLE / count(DISTINCT t.ledger_id)')} AS avg_per_ledger
FROM ledger_txn t LEFT JOIN ledgers l USING (ledger_id) GROUP BY 1, 2
"""
