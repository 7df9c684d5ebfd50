"""Live findings and budget alerts equal the batch results, whatever the batches and restarts."""

import os
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from spendlens.operators.findings import all_findings
from spendlens.sources.tables import prepare_ledger
from spendlens.streaming import live
from tests.helpers import LEDGER_SCHEMA

DAILY_RULES = {"total", "trend_up", "trend_down", "volatile", "weekday_extremes", "weekend_heavy", "weekday_heavy", "month_extremes",
               "spike_days", "dormant", "seasonal_peaks", "months_steady", "months_erratic", "recent_increase", "recent_decrease"}


@pytest.fixture(scope="module")
def arrivals():
    """Made-up rows of three ledgers in the order they were loaded: late ones, repeats and shared instants."""
    rng = np.random.default_rng(11)
    start, rows = datetime(2024, 1, 1), []
    for i in range(240):
        ledger = int(rng.integers(1, 4))
        late = int(rng.integers(0, 120)) if i % 9 == 0 else 0
        amount = Decimal(int(rng.integers(0, 9000))) / 100
        when = start + timedelta(days=max(0, i - late), hours=int(rng.integers(0, 24)))
        loaded = start + timedelta(days=i // 3 * 3 + 1)
        rows.append((i, ledger, when, amount, "Shop", [None, "Food", "Pets"][i % 3], None, "Expense", "csv", loaded))
        if i % 7 == 0:
            rows.append(rows[i // 2])
    return rows


@pytest.mark.parametrize("cuts", [(240,), (30, 31, 200, 240)])
def test_live_findings_equal_batch_findings(spark, arrivals, tmp_path, cuts):
    landing, root, at = str(tmp_path / "landing"), str(tmp_path / "tables"), 0
    for n, cut in enumerate([*cuts, len(arrivals)]):
        spark.createDataFrame(arrivals[at:cut], LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={n}"))
        live.start_findings(spark, os.path.join(landing, "*"), root)
        at = cut
    once = prepare_ledger(spark.createDataFrame(list(dict.fromkeys(arrivals)), LEDGER_SCHEMA))
    expected = {tuple(r)[:4]: (r["value"], r["value2"]) for r in all_findings(once).collect() if r["rule"] in DAILY_RULES}
    found = {tuple(r)[:4]: (r["value"], r["value2"]) for r in live.findings_table(spark, root).collect()}
    assert found.keys() == expected.keys()
    assert all(f == pytest.approx(e) for f, e in ((found[k], expected[k]) for k in found))


def test_a_finding_that_no_longer_holds_is_withdrawn(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    row = lambda i, day, amount: (i, 1, datetime.fromisoformat(day), Decimal(amount), "x", None, None, "Expense", "csv", datetime(2024, 9, i))
    found = []
    for n, rows in enumerate([[row(1, "2024-01-05", "10.00"), row(2, "2024-02-05", "20.00")], [row(3, "2024-01-06", "15.00")]]):
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(os.path.join(landing, f"part={n}"))
        live.start_findings(spark, os.path.join(landing, "*"), root)
        found.append({r["rule"]: r["value"] for r in live.findings_table(spark, root).collect()})
    assert "trend_up" in found[0] and "trend_up" not in found[1] and "trend_down" in found[1]
    assert (found[0]["total"], found[1]["total"]) == (30.0, 45.0)


@pytest.mark.parametrize("cuts", [(240,), (30, 31, 200, 240)])
def test_each_budget_alert_once_at_the_right_instant(spark, arrivals, tmp_path, cuts):
    limits = [(1, None, "Food", "50.00", "2023-05-01"), (2, None, "Food", "90.00", "2024-03-31"), (3, 2, "Food", "0.00", "2024-02-10"),
              (4, 1, "Other", "70.00", "2023-01-01"), (5, 1, "Other", "60.00", "2023-01-01"), (6, None, "pets", "1.00", "2023-01-01")]
    budgets = spark.createDataFrame([(i, k, c, Decimal(b), datetime.fromisoformat(d)) for i, k, c, b, d in limits],
                                    "budget_id long, ledger_id long, category string, budget decimal(18,2), set_at timestamp_ntz")
    landing, root, at = str(tmp_path / "landing"), str(tmp_path / "tables"), 0
    for n, cut in enumerate([*cuts, len(arrivals)]):
        spark.createDataFrame(arrivals[at:cut], LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={n}"))
        live.start_budget_alerts(spark, os.path.join(landing, "*"), root, budgets)
        at = cut
    months, expected = defaultdict(list), {}
    for r in dict.fromkeys(arrivals):
        months[r[1], r[5] or "Other", r[2].strftime("%Y-%m")].append((r[9], r[3]))
    for (ledger, category, month), rows in months.items():
        set_by = [(k == ledger, d, i, Decimal(b)) for i, k, c, b, d in limits if c == category and k in (None, ledger) and d[:7] <= month]
        if set_by:
            budget, spent = max(set_by)[3], Decimal(0)
            for loaded, amount in sorted(rows):
                spent += amount
                if spent > budget:
                    expected.setdefault((ledger, category, month), loaded)
            if (ledger, category, month) in expected:
                expected[ledger, category, month] = (float(budget), expected[ledger, category, month], float(spent))
    found = live.budget_alerts_table(spark, root).collect()
    assert len(found) == len(expected) > 10 and {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_ledgers_within_budget_do_not_pile_up_in_memory():
    """States leave a Python process with the rows returned, so there must be as many rows as months in the state."""
    state = SimpleNamespace(exists=False)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    sums = lambda *rows: iter([pd.DataFrame(rows, columns=["category", "month", "loaded_at", "cents", "limit_cents"])])
    first = pd.concat(live._watch((1,), sums(("Food", "2024-01", 5, 700, 1000), ("Pets", "2024-01", 5, 300, 300)), state))
    assert len(first) == 2 and not first["is_over"].any()
    second = pd.concat(live._watch((1,), sums(("Food", "2024-01", 9, 301, 1000)), state))
    assert len(second) == 2 and second.loc[second["is_over"], ["category", "crossed", "spent_cents", "is_new"]].values.tolist() == [["Food", 9, 1001, True]]
    third = pd.concat(live._watch((1,), sums(("Pets", "2024-01", 12, 0, 300)), state))
    assert len(third) == 2 and not third["is_over"].any()
