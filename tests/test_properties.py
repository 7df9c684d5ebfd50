"""Properties: order helpers equal their brute-force window forms, results do not depend on
partitioning, and a ledger's result is the same whether run alone or with every ledger."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.operators import summaries, trends
from spendlens.operators.ordered import carry_forward, number_within_groups
from spendlens.sources.tables import ledger
from tests.helpers import LEDGER_SCHEMA


def skewed_rows(n=3000, seed=7):
    """Made-up rows where ledger 1 holds about a third of everything, with repeated rows."""
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        lid = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
        when = base + timedelta(minutes=rnd.randint(0, 60 * 24 * 400))
        amt = Decimal(rnd.randint(0, 50000)) / 100
        row = (i, lid, when, amt, rnd.choice(["Cafe", "cafe ", "Market", "Taxi", "老街火锅"]),
               rnd.choice(["Food", None, "Other", "Grocery"]), "A", "Expense", "csv", when)
        rows.append(row)
        if rnd.random() < 0.02:
            rows.append(row)
    return rows


def test_number_within_groups_matches_window(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.createDataFrame(skewed_rows(), LEDGER_SCHEMA)
        order = [F.col("amount").desc(), F.col("date").asc(), F.col("txn_id").asc()]
        got = number_within_groups(df, ["ledger_id"], order).select("ledger_id", "position", "amount", "date", "txn_id")
        want = df.withColumn("position", F.row_number().over(Window.partitionBy("ledger_id").orderBy(*order)).cast("long")) \
            .select("ledger_id", "position", "amount", "date", "txn_id")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_carry_forward_matches_window(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        rnd = random.Random(3)
        rows = [(1 if rnd.random() < 0.5 else rnd.randint(2, 9), i, rnd.choice([None, None, None, i])) for i in range(2000)]
        df = spark.createDataFrame(rows, "g long, s long, v long")
        got = carry_forward(df, ["g"], ["s"], "v", "c").select("g", "s", "c")
        w = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
        want = df.withColumn("c", F.last("v", ignorenulls=True).over(w)).select("g", "s", "c")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_results_do_not_depend_on_partitioning(spark, sf001):
    led = ledger(spark, sf001)
    for fn in (summaries.monthly_summary, summaries.category_summary, trends.moving_averages, summaries.category_box_stats):
        a = fn(led)
        b = fn(led.repartition(17, "txn_id"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_ledger_alone_equals_all_ledgers(spark, sf001):
    led = ledger(spark, sf001)
    one = led.select("ledger_id").where(F.col("ledger_id").isNotNull()).first()[0]
    for fn in (summaries.monthly_summary, summaries.category_summary, trends.growth_rates):
        alone = fn(led.where(F.col("ledger_id") == one))
        together = fn(led).where(F.col("ledger_id") == one)
        assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_single_ledger_mode_without_keys(spark, sf001):
    from spendlens.operators import anomalies, browse, budgets
    led = ledger(spark, sf001)
    one = led.select("ledger_id").first()[0]
    alone_rows = led.where(F.col("ledger_id") == one)
    for fn in (summaries.monthly_summary, summaries.amount_histogram, summaries.ledger_report, summaries.month_category_pivot,
               anomalies.zscore_anomalies, anomalies.iqr_outliers, browse.paginate, budgets.budget_suggestions,
               trends.category_forecast):
        alone = fn(alone_rows, by=())
        together = fn(led).where(F.col("ledger_id") == one).drop("ledger_id").select(*alone.columns)
        assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0, fn.__name__


def test_totals_agree_across_grains(spark, sf001):
    led = ledger(spark, sf001)
    monthly = summaries.monthly_summary(led).groupBy("ledger_id").agg(F.sum("total_amount").alias("m"))
    daily = summaries.daily_totals(led).groupBy("ledger_id").agg(F.sum("total_amount").alias("d"))
    cats = summaries.category_summary(led).groupBy("ledger_id").agg(F.sum("amount").alias("c"))
    pivot = summaries.month_category_pivot(led).groupBy("ledger_id").agg(F.sum("amount").alias("p"))
    j = monthly.join(daily, "ledger_id").join(cats, "ledger_id").join(pivot, "ledger_id")
    bad = j.where((F.abs(F.col("m") - F.col("d")) > 0.005) | (F.abs(F.col("m") - F.col("c")) > 0.005)
                  | (F.abs(F.col("m") - F.col("p")) > 0.005))
    assert bad.count() == 0


def test_approximate_counts_within_bounds(spark, sf001):
    led = ledger(spark, sf001)
    approx = summaries.approx_merchant_counts(led)
    exact = led.groupBy("ledger_id").agg(F.count_distinct("description").alias("em"),
                                         F.count_distinct(F.to_date("date")).alias("ed"))
    j = approx.join(exact, "ledger_id")
    for a, e in (("merchants", "em"), ("active_days", "ed")):
        off = j.where(F.abs(F.col(a) - F.col(e)) > F.greatest(F.col(e) * 0.05, F.when(F.col(e) < 40, 2).otherwise(0)))
        assert off.count() == 0


def test_approximate_quantiles_within_rank_error(spark, sf001):
    led = ledger(spark, sf001)
    q = summaries.approx_category_quantiles(led)
    ranked = led.withColumn("_r", F.row_number().over(Window.partitionBy("ledger_id", "category").orderBy("amount")))
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p90", 0.9)):
        j = ranked.join(q.select("ledger_id", "category", "n", name), ["ledger_id", "category"])
        target = F.ceil(F.lit(p) * F.col("n"))
        tol = F.greatest(F.lit(1), F.col("n") * 0.01)
        ok = j.where((F.col("amount").cast("double") == F.col(name)) & (F.abs(F.col("_r") - target) <= tol))
        assert ok.select("ledger_id", "category").distinct().count() == q.count()
