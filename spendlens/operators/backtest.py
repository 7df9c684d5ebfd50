"""How well the category forecast would have done in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import sql_round
from ..sources.tables import ledger

KEYS = ["ledger_id", "category"]


def forecast_backtest(txn: DataFrame, steps: int = 3) -> DataFrame:
    """Errors of the category forecast, made anew from every past month, beside those of repeating that month.

    A forecast can be made from any observed month with two earlier ones: the mean of the three plus
    their trend times the step, at least 0, as in ``category_forecast``.  It counts where the category has
    rows in the calendar month it is for.  Everything works on monthly totals, so a window holds one
    category's months, however many transactions there are.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    months = txn.groupBy(*KEYS, "month").agg(F.sum("amount").alias("total"))
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    by_month = Window.partitionBy(*KEYS).orderBy("_no")
    series = months.withColumn("_no", number).withColumns({"_m1": F.lag("total", 2).over(by_month), "_m2": F.lag("total", 1).over(by_month)})
    # A month's forecasts come from at most the ``steps`` months before it, so those are looked up behind each month.
    for k in range(1, steps + 1):
        origin = F.struct("_no", "total", "_m1", "_m2")
        series = series.withColumn(f"_o{k}", F.lag(origin, k).over(by_month))
    o = F.col("_o")
    step = F.col("_no") - o["_no"]
    tried = series.select(*KEYS, "_no", F.col("total").alias("_actual"), F.explode(F.array(*[f"_o{k}" for k in range(1, steps + 1)])).alias("_o")).where(
        o["_m1"].isNotNull() & (step <= steps))
    predicted = F.greatest((o["_m1"] + o["_m2"] + o["total"]) / 3 + (o["total"] - o["_m1"]) / 2 * step, F.lit(0))
    mean = lambda c: F.bround(F.sum(c) / F.count(F.lit(1)), 4).cast("double")
    return tried.groupBy(*KEYS, step.alias("step")).agg(
        F.count(F.lit(1)).alias("forecasts"), mean(F.col("_actual")).alias("mean_actual"),
        mean(F.abs(predicted - F.col("_actual"))).alias("mean_abs_error"),
        mean(F.abs(o["total"] - F.col("_actual"))).alias("naive_abs_error"))


def run_forecast_backtest(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    return forecast_backtest(ledger(spark, data_dir), steps)


FORECAST_BACKTEST_SQL = f"""
WITH m AS (SELECT ledger_id, coalesce(category, 'Other') AS category, date_trunc('month', date) AS month, sum(amount)::DOUBLE AS total
           FROM ledger_txn GROUP BY 1, 2, 3),
o AS (SELECT *, lag(total, 2) OVER w AS m1, lag(total, 1) OVER w AS m2 FROM m WINDOW w AS (PARTITION BY ledger_id, category ORDER BY month)),
f AS (SELECT ledger_id, category, month + to_months(step::INT) AS month, step, total AS naive,
             greatest(0, (m1 + m2 + total) / 3 + (total - m1) / 2 * step) AS predicted
      FROM o, range(1, 4) AS s(step) WHERE m1 IS NOT NULL)
SELECT ledger_id, category, step::INT AS step, count(*) AS forecasts, {sql_round('avg(total)', 4)} AS mean_actual,
       {sql_round('avg(abs(predicted - total))', 4)} AS mean_abs_error, {sql_round('avg(abs(naive - total))', 4)} AS naive_abs_error
FROM f JOIN m USING (ledger_id, category, month) GROUP BY 1, 2, 3
"""
