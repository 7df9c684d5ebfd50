"""Exact half-to-even rounding of money results, on values built here."""

from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.functions.money import div_round, mean_money, money, pct_change, round_measured


def test_mean_money_rounds_ties_to_even(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("0.15"), 2), (Decimal("100.00"), 3), (Decimal("0.00"), 0), (Decimal("7.25"), 2)]
    df = spark.createDataFrame(rows, "total decimal(18,2), n long")
    got = [r[0] for r in df.select(mean_money(F.col("total"), F.col("n"))).collect()]
    assert got == [0.02, 0.08, 33.33, None, 3.62]


def test_decimal_division_and_measured_rounding(spark):
    df = spark.createDataFrame([(Decimal("569.70"), 36, 15.245000000000001, 28.08, 41.6)],
                               "s decimal(18,2), m long, sd double, a double, b double")
    r = df.select(div_round(F.col("s"), F.col("m")).alias("monthly"), round_measured(F.col("sd")).alias("sd"),
                  div_round(F.col("a").cast("decimal(18,2)"), F.col("b")).alias("cv"),
                  money(F.col("s")).alias("total"), pct_change(F.lit(5), F.lit(0)).alias("none")).first()
    assert (r["monthly"], r["sd"], r["cv"], r["total"], r["none"]) == (15.82, 15.24, 0.68, 569.7, None)
