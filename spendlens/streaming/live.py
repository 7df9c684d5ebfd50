"""Findings and budget alerts that follow the ledger as transactions arrive.

Both keep their state by key in the stream's checkpoint.  Rows are added up before they reach that
state, so a busy ledger sends it sums, not transactions.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.calendar import month_key
from ..operators.budgets import budget_periods
from ..operators.findings import FINDING_COLUMNS, daily_findings
from ..plans.storage import read_batches, write_batch_once
from ..session import ship_package
from .ingest import LEDGER_SCHEMA, _run, read_landing, start_daily_totals, stream_checkpoint

UPDATE_SCHEMA = "ledger_id long, day date, total decimal(28,2), txn_count long, batch_id long"


# ---------------------------------------------------------------- findings
def _remember_days(key: tuple, updates: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All days of a ledger after ``updates``; of several totals of a day the one of the latest batch holds.

    The state is one row (day, cents, transactions, batch) for each day with transactions.
    """
    columns = ["day", "cents", "txn_count", "batch_id"]
    known = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else np.empty((0, 4), np.int64)
    rows = np.concatenate([known, *[u[columns].to_numpy(np.int64) for u in updates]])
    rows = rows[np.lexsort((rows[:, 3], rows[:, 0]))]
    rows = rows[np.append(rows[1:, 0] != rows[:-1, 0], True)]
    state.update((rows.tobytes(),))
    yield pd.DataFrame({"ledger_id": key[0], "day": rows[:, 0], "cents": rows[:, 1], "txn_count": rows[:, 2]})


def start_findings(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None) -> None:
    """Bring the findings under ``root`` up to date with the ledger rows in ``landing``.

    One stream keeps daily totals over distinct txn_ids.  A second one follows its updates, keeps the days of each
    ledger and works out anew all findings of the ledgers that changed (:func:`findings_table`).  A late row
    changes its day, and with it the findings that depend on it.  Stopping either stream at any point
    loses nothing: both resume from their checkpoints, and an update read twice changes nothing.
    """
    ship_package(spark)
    daily, target = os.path.join(root, "daily"), os.path.join(root, "findings")
    start_daily_totals(spark, landing, daily, files_per_batch)
    updates = spark.readStream.schema(UPDATE_SCHEMA).option("basePath", daily).parquet(os.path.join(daily, "batch_id=*", "attempt=*"))
    cents = updates.select("ledger_id", F.unix_date("day").alias("day"), (F.col("total") * 100).cast("long").alias("cents"), "txn_count", "batch_id")
    days = cents.groupBy("ledger_id").applyInPandasWithState(
        _remember_days, "ledger_id long, day long, cents long, txn_count long", "days binary", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = write_batch_once(batch, os.path.join(root, "ledger-days"), batch_id)
        changed = spark.read.parquet(folder).select(
            "ledger_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
            (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(28,2)").alias("total"), "txn_count")
        write_batch_once(daily_findings(changed), target, batch_id)

    _run(days.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", stream_checkpoint(spark, target)))


def findings_table(spark: SparkSession, root: str) -> DataFrame:
    """The findings that hold now: each ledger's rows of the last batch that touched it.

    Every ledger always has a ``total``, so what an earlier batch found and the last one did not is gone.
    """
    rows = read_batches(spark, os.path.join(root, "findings"))
    last = rows.groupBy("ledger_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["ledger_id", "batch_id"]).select(*FINDING_COLUMNS)


# ---------------------------------------------------------------- budget alerts
def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spending per ledger, category, month and instant of loading."""
    keys = ["ledger_id", "category", "month", "loaded_at"]
    for rows in batches:
        yield rows.groupby(keys, as_index=False, sort=False)["cents"].sum()


def _watch(key: tuple, sums: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All months of a ledger's categories with their sums; ``is_over`` marks those that changed and are over budget.

    For these the rows tell the budget, since when it is exceeded and whether that is news.  The others are returned
    as well because a Python process keeps the states of its ledgers in memory until enough rows have been returned:
    with alerts alone, ledgers that keep to their budgets would pile up there.

    The state holds, as JSON, the sum of each category's month and the instant at which it exceeded its budget.
    """
    known = {(c, m): [spent, crossed] for c, m, spent, crossed in json.loads(state.get[0])} if state.exists else {}
    columns, changed = ["loaded_at", "category", "month", "cents", "limit_cents"], {}
    for at, category, month, cents, limit in sorted(row for new in sums for row in zip(*(new[c].tolist() for c in columns))):
        month_sum = known.setdefault((category, month), [0, None])
        month_sum[0] += cents
        crosses = month_sum[1] is None and month_sum[0] > limit
        if crosses:
            month_sum[1] = at
        changed[category, month] = limit, crosses or (category, month) in changed and changed[category, month][1]
    state.update((json.dumps([[c, m, *v] for (c, m), v in known.items()]),))
    rows = [(key[0], c, m, *changed.get((c, m), (0, False)), crossed or 0, spent, crossed is not None and (c, m) in changed)
            for (c, m), (spent, crossed) in known.items()]
    names = ["ledger_id", "category", "month", "limit_cents", "is_new", "crossed", "spent_cents", "is_over"]
    yield pd.DataFrame(dict(zip(names, zip(*rows))))


def start_budget_alerts(spark: SparkSession, landing: str, root: str, budgets: DataFrame, files_per_batch: int | None = None) -> None:
    """Watch the ledger rows arriving in ``landing`` and alert once for each category's month over its budget.

    Files must arrive in the order of ``loaded_at``.  A month's budget is the ledger's own one in force at the
    end of the month, else the default; without either there is no alert.  Spending must exceed the budget, not
    just reach it.  Alerts are appended under ``root/alerts``; ``root/spending`` follows the sums of the months
    alerted (:func:`budget_alerts_table`).
    """
    ship_package(spark)
    rows = read_landing(spark, landing, LEDGER_SCHEMA, files_per_batch).dropDuplicates(["txn_id"]).select(
        "ledger_id", F.coalesce("category", F.lit("Other")).alias("category"), month_key("date").alias("month"),
        F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("loaded_at"), (F.col("amount") * 100).cast("long").alias("cents"))
    sums = rows.mapInPandas(_add_up, "ledger_id long, category string, month string, loaded_at long, cents long")
    own, default = budget_periods(budgets)
    s, o, d = sums.alias("s"), own.alias("o"), default.alias("d")
    limited = (s.join(o, (F.col("s.ledger_id") == F.col("o.ledger_id")) & (F.col("s.category") == F.col("o.category"))
                      & (F.col("s.month") >= F.col("o.from_month")) & (F.col("s.month") < F.col("o.to_month")), "left")
               .join(d, (F.col("s.category") == F.col("d.category"))
                     & (F.col("s.month") >= F.col("d.from_month")) & (F.col("s.month") < F.col("d.to_month")), "left")
               .select("s.*", (F.coalesce("o.budget", "d.budget") * 100).cast("long").alias("limit_cents")).where("limit_cents is not null"))
    watched = limited.groupBy("ledger_id").applyInPandasWithState(
        _watch, "ledger_id long, category string, month string, limit_cents long, is_new boolean, crossed long, spent_cents long, is_over boolean",
        "months string", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        money_of = lambda c: (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
        changed = spark.read.parquet(write_batch_once(batch.where("is_over").select(
            "ledger_id", "category", "month", money_of("limit_cents").alias("budget"),
            F.timestamp_micros("crossed").cast("timestamp_ntz").alias("crossed_at"), money_of("spent_cents").alias("spent"), "is_new",
        ), os.path.join(root, "spending"), batch_id))
        write_batch_once(changed.where("is_new").select("ledger_id", "category", "month", "budget", "crossed_at"), os.path.join(root, "alerts"), batch_id)

    _run(watched.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", stream_checkpoint(spark, os.path.join(root, "alerts"))))


def budget_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """Every alert with what the month has cost by now."""
    keys = ["ledger_id", "category", "month"]
    spent = read_batches(spark, os.path.join(root, "spending")).groupBy(*keys).agg(F.max_by("spent", "batch_id").alias("spent"))
    alerts = read_batches(spark, os.path.join(root, "alerts"))
    return alerts.join(spent, keys).select(*keys, F.col("budget").cast("double").alias("budget"), "crossed_at", F.col("spent").cast("double").alias("spent"))
