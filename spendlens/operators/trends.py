"""Trends over each ledger's series of observed days and months.

Series are aggregated first (one row per ledger and day or month), so every window here runs over
at most a few thousand rows per ledger however many transactions it holds.  Empty periods are
skipped, not zero: lags, moving windows and slopes count observed periods only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_of, month_name_of_number
from ..functions.money import money, pct_change
from ..sources.tables import ledger

BY = ("ledger_id",)


def monthly_series(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Unrounded decimal totals per observed month: by..., month, total."""
    return txn.groupBy(*by, "month").agg(F.sum("amount").alias("total"))


def daily_series(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return txn.groupBy(*by, day_of("date").alias("day")).agg(F.sum("amount").alias("daily"))


def growth_rates(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Month-over-month and 12-observed-months-back growth, for months with a previous month."""
    m = monthly_series(txn, by)
    w = Window.partitionBy(*by).orderBy("month")
    return (m.withColumns({"_p1": F.lag("total", 1).over(w), "_p12": F.lag("total", 12).over(w),
                           "_has_prev": F.row_number().over(w) > 1})
            .where("_has_prev")
            .select(*by, "month", money("total").alias("total_amount"),
                    pct_change(F.col("total"), F.col("_p1")).alias("mom_growth"),
                    pct_change(F.col("total"), F.col("_p12")).alias("yoy_growth")))


def run_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_rates(ledger(spark, data_dir))


GROWTH_RATES_SQL = """
WITH m AS (SELECT ledger_id, strftime(date, '%Y-%m') AS month, sum(amount)::DOUBLE AS total FROM ledger_txn GROUP BY 1, 2),
l AS (SELECT *, lag(total, 1) OVER w AS p1, lag(total, 12) OVER w AS p12, row_number() OVER w AS rn FROM m
      WINDOW w AS (PARTITION BY ledger_id ORDER BY month))
SELECT ledger_id, month, total AS total_amount, CASE WHEN p1 <> 0 THEN (total - p1) / p1 * 100 END AS mom_growth,
       CASE WHEN p12 <> 0 THEN (total - p12) / p12 * 100 END AS yoy_growth FROM l WHERE rn > 1
"""


def _centred_mean(value: str, w, before: int, after: int):
    frame = w.rowsBetween(-before, after)
    return F.when(F.count(value).over(frame) == before + after + 1, F.avg(F.col(value).cast("double")).over(frame))


def moving_averages(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Centred 3-, 7- and 30-row means of daily totals; null unless the whole window exists."""
    d = daily_series(txn, by)
    w = Window.partitionBy(*by).orderBy("day")
    return d.select(*by, "day", F.col("daily").cast("double").alias("daily_amount"),
                    _centred_mean("daily", w, 1, 1).alias("ma_3"), _centred_mean("daily", w, 3, 3).alias("ma_7"),
                    _centred_mean("daily", w, 15, 14).alias("ma_30"))


def run_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_averages(ledger(spark, data_dir))


MOVING_AVERAGES_SQL = """
WITH d AS (SELECT ledger_id, date::DATE AS day, sum(amount)::DOUBLE AS v FROM ledger_txn GROUP BY 1, 2)
SELECT ledger_id, day, v AS daily_amount,
  CASE WHEN count(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) = 3
       THEN avg(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) END AS ma_3,
  CASE WHEN count(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) = 7
       THEN avg(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS ma_7,
  CASE WHEN count(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING) = 30
       THEN avg(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING) END AS ma_30
FROM d
"""


def cumulative_spend(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Daily totals and the running total on or before each day."""
    d = daily_series(txn, by)
    w = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return d.select(*by, "day", money("daily").alias("daily_amount"), money(F.sum("daily").over(w)).alias("cumulative_amount"))


def run_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_spend(ledger(spark, data_dir))


CUMULATIVE_SPEND_SQL = """
WITH d AS (SELECT ledger_id, date::DATE AS day, sum(amount) AS v FROM ledger_txn GROUP BY 1, 2)
SELECT ledger_id, day, v::DOUBLE AS daily_amount,
       (sum(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS cumulative_amount
FROM d
"""


def spending_spikes(txn: DataFrame, factor: float = 2.0, by: Sequence[str] = BY) -> DataFrame:
    """Days above ``factor`` times the mean of that day and the 6 previous observed days."""
    return spikes_from_daily(daily_series(txn, by), factor, by)


def spikes_from_daily(d: DataFrame, factor: float = 2.0, by: Sequence[str] = BY) -> DataFrame:
    """:func:`spending_spikes` over a daily series (by..., day, daily)."""
    w = Window.partitionBy(*by).orderBy("day")
    frame = w.rowsBetween(-6, 0)
    t = d.withColumns({
        "_days": F.count(F.lit(1)).over(Window.partitionBy(*by)),
        "trailing_mean": F.when(F.count("daily").over(frame) == 7, F.avg(F.col("daily").cast("double")).over(frame)),
    })
    return (t.where((F.col("_days") > 7) & (F.col("daily").cast("double") > factor * F.col("trailing_mean")))
            .select(*by, "day", F.col("daily").cast("double").alias("daily_amount"), "trailing_mean"))


def run_spending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending_spikes(ledger(spark, data_dir))


SPENDING_SPIKES_SQL = """
WITH d AS (SELECT ledger_id, date::DATE AS day, sum(amount)::DOUBLE AS v FROM ledger_txn GROUP BY 1, 2),
t AS (SELECT *, count(*) OVER (PARTITION BY ledger_id) AS n,
        CASE WHEN count(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
             THEN avg(v) OVER (PARTITION BY ledger_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS tm FROM d)
SELECT ledger_id, day, v AS daily_amount, tm AS trailing_mean FROM t WHERE n > 7 AND v > 2 * tm
"""


def category_forecast(txn: DataFrame, steps: int = 3, by: Sequence[str] = BY) -> DataFrame:
    """Next ``steps`` months per category from the mean and trend of its last three observed months.

    Decimal arithmetic keeps the mean, trend and predictions exact until the final rounding.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    keys = [*by, "category"]
    m = txn.groupBy(*keys, "month").agg(F.sum("amount").alias("total"))
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("month").desc()))
    last3 = m.withColumn("_rn", rn).where(F.col("_rn") <= 3)
    g = last3.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_k"), F.max("month").alias("_last"),
        F.sum(F.when(F.col("_rn") == 3, F.col("total"))).alias("_m1"),
        F.sum(F.when(F.col("_rn") == 1, F.col("total"))).alias("_m3"),
        F.sum("total").alias("_s3")).where(F.col("_k") == 3)
    avg = F.col("_s3") / 3
    trend = (F.col("_m3") - F.col("_m1")) / 2
    step = F.col("step")
    predicted = F.greatest(avg + trend * step, F.lit(0))
    month = F.date_format(F.add_months(F.to_date(F.concat(F.col("_last"), F.lit("-01"))), step), "yyyy-MM")
    return (g.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
            .select(*keys, step.cast("int").alias("step"), month.alias("month"), money(predicted).alias("predicted"),
                    money(avg).alias("historical_avg"), money(trend).alias("trend")))


def run_category_forecast(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    return category_forecast(ledger(spark, data_dir), steps)


CATEGORY_FORECAST_SQL = """
WITH m AS (SELECT ledger_id, coalesce(category, 'Other') AS category, strftime(date, '%Y-%m') AS month, sum(amount) AS total
           FROM ledger_txn GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id, category ORDER BY month DESC) AS rn FROM m),
g AS (SELECT ledger_id, category, max(month) AS last_month, sum(total) FILTER (WHERE rn = 3) AS m1,
             sum(total) FILTER (WHERE rn = 1) AS m3, sum(total) AS s3, count(*) AS k FROM r WHERE rn <= 3 GROUP BY 1, 2)
SELECT ledger_id, category, step::INT AS step,
       strftime(CAST(last_month || '-01' AS DATE) + to_months(step::INT), '%Y-%m') AS month,
       round_even(greatest(s3::DOUBLE / 3 + (m3 - m1)::DOUBLE / 2 * step, 0)::DECIMAL(38,9), 2)::DOUBLE AS predicted,
       round_even((s3::DOUBLE / 3)::DECIMAL(38,9), 2)::DOUBLE AS historical_avg,
       round_even(((m3 - m1)::DOUBLE / 2)::DECIMAL(38,9), 2)::DOUBLE AS trend
FROM g, range(1, 4) AS t(step) WHERE k = 3
"""


def top_categories(txn: DataFrame, n: int = 3, by: Sequence[str] = BY) -> DataFrame:
    """The ``n`` categories with the largest sum per ledger (ties to the smaller name), ranked."""
    s = txn.groupBy(*by, "category").agg(F.sum("amount").alias("_sum"))
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_sum").desc(), F.col("category").asc()))
    return s.withColumn("rank", rn).where(F.col("rank") <= n)


def category_trend_slopes(txn: DataFrame, n: int = 3, by: Sequence[str] = BY) -> DataFrame:
    """Least-squares slope of monthly totals against position for each of the top ``n`` categories."""
    keys = [*by, "category"]
    cm = txn.groupBy(*keys, "month").agg(F.sum("amount").alias("total"))
    return slopes_from_category_months(cm, n, by)


def slopes_from_category_months(cm: DataFrame, n: int = 3, by: Sequence[str] = BY) -> DataFrame:
    """:func:`category_trend_slopes` over (by..., category, month, total) totals."""
    keys = [*by, "category"]
    sums = cm.groupBy(*keys).agg(F.sum("total").alias("_sum"))
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("_sum").desc(), F.col("category").asc()))
    top = sums.withColumn("rank", rn).where(F.col("rank") <= n).select(*keys, "rank")
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("month")) - 1
    g = (cm.join(top, keys).withColumn("_x", pos.cast("double"))
         .groupBy(*keys, "rank").agg(F.count(F.lit(1)).alias("months"),
                                     F.regr_slope(F.col("total").cast("double"), F.col("_x")).alias("slope"))
         .where(F.col("months") >= 2))
    return g.select(*keys, F.col("rank").cast("int").alias("rank"), "months", "slope")


def run_category_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_trend_slopes(ledger(spark, data_dir))


CATEGORY_TREND_SLOPES_SQL = """
WITH t AS (SELECT ledger_id, coalesce(category, 'Other') AS category, strftime(date, '%Y-%m') AS month, amount FROM ledger_txn),
c AS (SELECT ledger_id, category, row_number() OVER (PARTITION BY ledger_id ORDER BY sum(amount) DESC, category) AS rank
      FROM t GROUP BY 1, 2),
m AS (SELECT ledger_id, category, month, sum(amount)::DOUBLE AS total FROM t GROUP BY 1, 2, 3),
p AS (SELECT *, (row_number() OVER (PARTITION BY ledger_id, category ORDER BY month) - 1)::DOUBLE AS x FROM m)
SELECT ledger_id, category, rank::INT AS rank, count(*) AS months, regr_slope(total, x) AS slope
FROM p JOIN c USING (ledger_id, category) WHERE rank <= 3 GROUP BY ledger_id, category, rank HAVING count(*) >= 2
"""


def monthly_trend_shape(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """up (never falls), down (never rises), volatile (variance above (0.3 mean)^2) or null."""
    return shape_from_monthly(monthly_series(txn, by), by)


def shape_from_monthly(m: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """:func:`monthly_trend_shape` over a monthly series (by..., month, total)."""
    prev = F.lag("total").over(Window.partitionBy(*by).orderBy("month"))
    t = m.withColumns({"_prev": prev, "_v": F.col("total").cast("double")})
    g = t.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"), F.avg("_v").alias("mean_total"), F.var_samp("_v").alias("var_total"),
        F.coalesce(F.bool_and(F.when(F.col("_prev").isNotNull(), F.col("total") >= F.col("_prev"))), F.lit(True)).alias("_up"),
        F.coalesce(F.bool_and(F.when(F.col("_prev").isNotNull(), F.col("total") <= F.col("_prev"))), F.lit(True)).alias("_down"),
    ).where(F.col("months") >= 2)
    shape = (F.when(F.col("_up"), "up").when(F.col("_down"), "down")
             .when(F.col("var_total") > (0.3 * F.col("mean_total")) ** 2, "volatile"))
    return g.select(*by, "months", "mean_total", "var_total", shape.alias("shape"))


def run_monthly_trend_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend_shape(ledger(spark, data_dir))


MONTHLY_TREND_SHAPE_SQL = """
WITH m AS (SELECT ledger_id, strftime(date, '%Y-%m') AS month, sum(amount) AS total FROM ledger_txn GROUP BY 1, 2),
l AS (SELECT *, lag(total) OVER (PARTITION BY ledger_id ORDER BY month) AS prev FROM m),
g AS (SELECT ledger_id, count(*) AS months, avg(total::DOUBLE) AS mean_total, var_samp(total::DOUBLE) AS var_total,
             coalesce(bool_and(total >= prev) FILTER (WHERE prev IS NOT NULL), true) AS up,
             coalesce(bool_and(total <= prev) FILTER (WHERE prev IS NOT NULL), true) AS down FROM l GROUP BY 1)
SELECT ledger_id, months, mean_total, var_total,
       CASE WHEN up THEN 'up' WHEN down THEN 'down' WHEN var_total > (0.3 * mean_total) ^ 2 THEN 'volatile' END AS shape
FROM g WHERE months >= 2
"""


def spending_momentum(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean of the last three observed monthly totals minus the mean of the first three."""
    return momentum_from_monthly(monthly_series(txn, by), by)


def momentum_from_monthly(m: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """:func:`spending_momentum` over a monthly series (by..., month, total)."""
    asc = F.row_number().over(Window.partitionBy(*by).orderBy("month"))
    desc = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("month").desc()))
    t = m.withColumns({"_a": asc, "_d": desc, "_v": F.col("total").cast("double")})
    g = t.groupBy(*by).agg(F.count(F.lit(1)).alias("months"),
                           F.avg(F.when(F.col("_d") <= 3, F.col("_v"))).alias("recent_avg"),
                           F.avg(F.when(F.col("_a") <= 3, F.col("_v"))).alias("early_avg"),
                           F.avg("_v").alias("monthly_mean")).where(F.col("months") >= 3)
    return g.select(*by, "months", "recent_avg", "early_avg", (F.col("recent_avg") - F.col("early_avg")).alias("momentum"),
                    "monthly_mean")


def run_spending_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending_momentum(ledger(spark, data_dir))


SPENDING_MOMENTUM_SQL = """
WITH m AS (SELECT ledger_id, strftime(date, '%Y-%m') AS month, sum(amount)::DOUBLE AS v FROM ledger_txn GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY month) AS a,
             row_number() OVER (PARTITION BY ledger_id ORDER BY month DESC) AS d FROM m)
SELECT ledger_id, count(*) AS months, avg(v) FILTER (WHERE d <= 3) AS recent_avg, avg(v) FILTER (WHERE a <= 3) AS early_avg,
       avg(v) FILTER (WHERE d <= 3) - avg(v) FILTER (WHERE a <= 3) AS momentum, avg(v) AS monthly_mean
FROM r GROUP BY 1 HAVING count(*) >= 3
"""


def peak_months(txn: DataFrame, factor: float = 1.3, min_months: int = 6, by: Sequence[str] = BY) -> DataFrame:
    """Months of the year (years pooled) whose sum exceeds ``factor`` times the mean of those sums."""
    return peaks_from_monthly(monthly_series(txn, by), factor, min_months, by)


def peaks_from_monthly(per: DataFrame, factor: float = 1.3, min_months: int = 6, by: Sequence[str] = BY) -> DataFrame:
    """:func:`peak_months` over a monthly series (by..., month, total)."""
    w = Window.partitionBy(*by)
    pooled = (per.withColumns({"_months": F.count(F.lit(1)).over(w), "month_no": F.substring("month", 6, 2).cast("int")})
              .where(F.col("_months") >= min_months)
              .groupBy(*by, "month_no").agg(F.sum("total").alias("_t")))
    t = pooled.withColumn("mean_total", F.avg(F.col("_t").cast("double")).over(w))
    return (t.where(F.col("_t").cast("double") > factor * F.col("mean_total"))
            .select(*by, F.col("month_no").cast("int").alias("month_no"), month_name_of_number(F.col("month_no")).alias("month_name"),
                    F.col("_t").cast("double").alias("total"), "mean_total"))


def run_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_months(ledger(spark, data_dir))


PEAK_MONTHS_SQL = """
WITH m AS (SELECT ledger_id, strftime(date, '%Y-%m') AS ym, month(date) AS month_no, sum(amount) AS s FROM ledger_txn GROUP BY 1, 2, 3),
e AS (SELECT ledger_id FROM m GROUP BY 1 HAVING count(*) >= 6),
p AS (SELECT ledger_id, month_no, sum(s)::DOUBLE AS total FROM m WHERE ledger_id IN (SELECT ledger_id FROM e) GROUP BY 1, 2),
q AS (SELECT *, avg(total) OVER (PARTITION BY ledger_id) AS mean_total FROM p)
SELECT ledger_id, month_no::INT AS month_no, strftime(make_date(2000, month_no, 1), '%B') AS month_name, total, mean_total
FROM q WHERE total > 1.3 * mean_total
"""
