"""Budgets and savings: the budget in force, budget against actual, suggestions and targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_start, month_key
from ..functions.money import div_round, money, sql_round
from ..sources.tables import ledger, read_table
from .grouping import attach
from .summaries import ledger_months

BY = ("ledger_id",)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest row per key by set_at, ties to the larger budget_id (one aggregate, no window)."""
    pick = F.max_by(F.struct("budget", "set_at", "budget_id"), F.struct("set_at", "budget_id"))
    return rows.groupBy(*keys).agg(pick.alias("_b")).select(*keys, "_b.budget", "_b.set_at", "_b.budget_id")


def resolve_budgets(budgets: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Budget in force per (ledger, category): the ledger's own latest, else the latest default.

    Defaults (null ledger_id) reduce to one row per category and are given to every ledger; own rows
    then replace them per (ledger, category).
    """
    own = _latest(budgets.where(F.col("ledger_id").isNotNull()), ["ledger_id", "category"]).withColumn(
        "is_default", F.lit(False))
    defaults = _latest(budgets.where(F.col("ledger_id").isNull()), ["category"])
    # Every ledger has every default, so this product is the result itself and not an intermediate.
    spread = ledgers.select("ledger_id").crossJoin(defaults).withColumn("is_default", F.lit(True))
    both = own.unionByName(spread)
    pick = F.min_by(F.struct("budget", "set_at", "budget_id", "is_default"), F.col("is_default"))
    return both.groupBy("ledger_id", "category").agg(pick.alias("_b")).select(
        "ledger_id", "category", "_b.budget", "_b.set_at", "_b.budget_id", "_b.is_default")


def budget_current(budgets: DataFrame, ledgers: DataFrame) -> DataFrame:
    return resolve_budgets(budgets, ledgers)


def run_budget_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_current(read_table(spark, data_dir, "budgets"), read_table(spark, data_dir, "ledgers"))


BUDGET_CURRENT_SQL = """
WITH own AS (SELECT ledger_id, category, arg_max(budget, (set_at, budget_id)) AS budget, max((set_at, budget_id)) AS k
             FROM budgets WHERE ledger_id IS NOT NULL GROUP BY 1, 2),
def AS (SELECT category, arg_max(budget, (set_at, budget_id)) AS budget, max((set_at, budget_id)) AS k
        FROM budgets WHERE ledger_id IS NULL GROUP BY 1)
SELECT ledger_id, category, budget, k[1] AS set_at, k[2] AS budget_id, false AS is_default FROM own
UNION ALL
SELECT l.ledger_id, d.category, d.budget, d.k[1], d.k[2], true FROM ledgers l CROSS JOIN def d
WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.ledger_id = l.ledger_id AND o.category = d.category)
"""


def budget_vs_actual(txn: DataFrame, budgets: DataFrame, month: str) -> DataFrame:
    """Spending per category in ``month`` (yyyy-MM) against the budget in force at its end.

    Budgets set before the next month's first day count.  Own rows win over defaults per
    category; only categories with spending in the month give rows.
    """
    start = F.to_date(F.lit(month + "-01"))
    nxt = F.add_months(start, 1).cast("timestamp_ntz")
    actual = (txn.where((F.col("date") >= start.cast("timestamp_ntz")) & (F.col("date") < nxt))
              .groupBy("ledger_id", "category").agg(F.sum("amount").alias("_actual")))
    in_force = budgets.where(F.col("set_at") < nxt)
    own = _latest(in_force.where(F.col("ledger_id").isNotNull()), ["ledger_id", "category"]).select(
        "ledger_id", "category", F.col("budget").alias("_own"))
    dflt = _latest(in_force.where(F.col("ledger_id").isNull()), ["category"]).select("category", F.col("budget").alias("_dflt"))
    j = actual.join(own, ["ledger_id", "category"], "left").join(dflt, ["category"], "left")
    budget = F.coalesce("_own", "_dflt", F.lit(0).cast("decimal(18,2)"))
    variance = F.col("_actual") - budget
    return j.select("ledger_id", "category", money("_actual").alias("actual"), money(budget).alias("budget"),
                    money(variance).alias("variance"),
                    F.when(budget > 0, variance.cast("double") / budget.cast("double") * 100).otherwise(0.0).alias("variance_pct"))


def budget_periods(budgets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The months for which each budget is in force: those of ledgers' own budgets and those of the defaults.

    A budget counts from the month it is set in until the month in which its ledger and category get
    another one: budget, from_month, to_month (exclusive), with the keys before them.
    """
    dated = budgets.withColumn("from_month", month_key("set_at"))

    def periods(rows: DataFrame, keys: list[str]) -> DataFrame:
        later = F.lead("from_month").over(Window.partitionBy(*keys).orderBy("from_month"))
        return _latest(rows, [*keys, "from_month"]).withColumn("to_month", F.coalesce(later, F.lit("9999-99"))).select(
            *keys, "budget", "from_month", "to_month")

    return (periods(dated.where(F.col("ledger_id").isNotNull()), ["ledger_id", "category"]),
            periods(dated.where(F.col("ledger_id").isNull()), ["category"]))


def run_budget_vs_actual(spark: SparkSession, data_dir: str, month: str = "2025-06") -> DataFrame:
    return budget_vs_actual(ledger(spark, data_dir), read_table(spark, data_dir, "budgets"), month)


BUDGET_VS_ACTUAL_SQL = """
WITH a AS (SELECT ledger_id, coalesce(category, 'Other') AS category, sum(amount) AS actual FROM ledger_txn
           WHERE date >= TIMESTAMP '2025-06-01' AND date < TIMESTAMP '2025-07-01' GROUP BY 1, 2),
b AS (SELECT * FROM budgets WHERE set_at < TIMESTAMP '2025-07-01'),
own AS (SELECT ledger_id, category, arg_max(budget, (set_at, budget_id)) AS budget FROM b WHERE ledger_id IS NOT NULL GROUP BY 1, 2),
def AS (SELECT category, arg_max(budget, (set_at, budget_id)) AS budget FROM b WHERE ledger_id IS NULL GROUP BY 1),
j AS (SELECT a.ledger_id, a.category, a.actual, coalesce(own.budget, def.budget, 0) AS budget FROM a
      LEFT JOIN own ON own.ledger_id = a.ledger_id AND own.category = a.category LEFT JOIN def ON def.category = a.category)
SELECT ledger_id, category, actual::DOUBLE AS actual, budget::DOUBLE AS budget, (actual - budget)::DOUBLE AS variance,
       CASE WHEN budget > 0 THEN (actual - budget)::DOUBLE / budget::DOUBLE * 100 ELSE 0.0 END AS variance_pct FROM j
"""


def budget_suggestions(txn: DataFrame, uplift: float = 1.1, by: Sequence[str] = BY) -> DataFrame:
    """Average monthly spending per category over observed months, plus ten percent."""
    s = txn.groupBy(*by, "category").agg(F.sum("amount").alias("_s"))
    return attach(s, ledger_months(txn, by), by).select(
        *by, "category", div_round(F.col("_s") * F.lit(uplift).cast("decimal(10,4)"), F.col("months")).alias("suggested_budget"))


def run_budget_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_suggestions(ledger(spark, data_dir))


BUDGET_SUGGESTIONS_SQL = f"""
WITH m AS (SELECT ledger_id, count(DISTINCT strftime(date, '%Y-%m')) AS months FROM ledger_txn GROUP BY 1),
s AS (SELECT ledger_id, coalesce(category, 'Other') AS category, sum(amount) AS s FROM ledger_txn GROUP BY 1, 2)
SELECT ledger_id, category, {sql_round('s::DOUBLE * 1.1 / months')} AS suggested_budget FROM s JOIN m USING (ledger_id)
"""


def savings_targets(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Monthly average, a three-month emergency fund and a ten percent saving spread over 12 months."""
    g = txn.groupBy(*by).agg(F.sum("amount").alias("_s"), F.count_distinct("month").alias("_m"))
    return g.select(*by, div_round(F.col("_s"), F.col("_m")).alias("monthly_average"),
                    div_round(F.col("_s") * 3, F.col("_m")).alias("emergency_fund"),
                    div_round(F.col("_s") * F.lit(0.1).cast("decimal(3,2)"), F.lit(12)).alias("monthly_saving"))


def run_savings_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings_targets(ledger(spark, data_dir))


SAVINGS_TARGETS_SQL = f"""
WITH g AS (SELECT ledger_id, sum(amount)::DOUBLE AS s, count(DISTINCT strftime(date, '%Y-%m')) AS m FROM ledger_txn GROUP BY 1)
SELECT ledger_id, {sql_round('s / m')} AS monthly_average, {sql_round('3 * s / m')} AS emergency_fund,
       {sql_round('s * 0.1 / 12')} AS monthly_saving FROM g
"""

# Savings rates by category: 15% for discretionary spending, 5% for everything else.
SAVINGS_RATES = {"Food": 0.15, "Entertainment": 0.15, "Shopping": 0.15}
DEFAULT_SAVINGS_RATE = 0.05


def savings_potential(txn: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Potential savings per category at fixed rates, plus a ``Total`` row of the unrounded potentials."""
    rate = F.lit(DEFAULT_SAVINGS_RATE).cast("decimal(4,2)")
    for cat, r in SAVINGS_RATES.items():
        rate = F.when(F.col("category") == cat, F.lit(r).cast("decimal(4,2)")).otherwise(rate)
    per = txn.groupBy(*by, "category").agg(F.sum("amount").alias("_s")).withColumn("_p", F.col("_s") * rate)
    total = per.groupBy(*by).agg(F.sum("_p").alias("_p")).withColumn("category", F.lit("Total"))
    return (per.select(*by, "category", money("_p").alias("potential"))
            .unionByName(total.select(*by, "category", money("_p").alias("potential"))))


def run_savings_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings_potential(ledger(spark, data_dir))


SAVINGS_POTENTIAL_SQL = """
WITH p AS (SELECT ledger_id, coalesce(category, 'Other') AS category,
                  sum(amount) * CASE WHEN coalesce(category, 'Other') IN ('Food', 'Entertainment', 'Shopping') THEN 0.15 ELSE 0.05 END AS p
           FROM ledger_txn GROUP BY 1, 2)
SELECT ledger_id, category, round_even(p, 2)::DOUBLE AS potential FROM p
UNION ALL SELECT ledger_id, 'Total', round_even(sum(p), 2)::DOUBLE FROM p GROUP BY 1
"""
