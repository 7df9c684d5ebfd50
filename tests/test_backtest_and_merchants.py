"""Forecast errors against a plain loop over months, and spellings that name one merchant."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from spendlens.operators.backtest import forecast_backtest
from spendlens.operators.merchants import merchant_directory
from spendlens.sources.tables import prepare_ledger
from tests.helpers import LEDGER_SCHEMA


def made_up(spark, rows):
    """(txn_id, ledger_id, day, amount, description, category) as a ledger."""
    return prepare_ledger(spark.createDataFrame([
        (i, k, datetime.fromisoformat(day), Decimal(amount), text, category, None, "Expense", "csv", datetime(2025, 1, 1)) for i, k, day, amount, text, category in rows], LEDGER_SCHEMA))


def test_every_origin_counts(spark):
    rng, rows = np.random.default_rng(4), []
    months = [m for m in range(30) if m % 7 != 3]  # some calendar months have no rows
    for k, keep in ((1, months), (2, months[:4]), (3, [0, 1, 2, 9]), (4, months[:2])):
        rows += [(len(rows) + n, k, f"{2023 + m // 12}-{m % 12 + 1:02d}-10", f"{rng.integers(0, 30000) / 100:.2f}", "x", None) for m in keep for n in range(2)]
    ledger = made_up(spark, rows)
    totals = defaultdict(lambda: defaultdict(float))
    for _, k, day, amount, *_ in rows:
        totals[k][int(day[:4]) * 12 + int(day[5:7])] += float(amount)
    expected = defaultdict(list)
    for k, series in totals.items():
        order = sorted(series)
        for a, b, c in zip(order, order[1:], order[2:]):
            for step in (1, 2, 3):
                if c + step in series:
                    forecast = max(0, (series[a] + series[b] + series[c]) / 3 + (series[c] - series[a]) / 2 * step)
                    actual = series[c + step]
                    expected[k, "Other", step].append((actual, abs(forecast - actual), abs(series[c] - actual)))
    found = {(r["ledger_id"], r["category"], r["step"]): tuple(r)[3:] for r in forecast_backtest(ledger).collect()}
    assert found.keys() == expected.keys() and {k for k, *_ in found} == {1, 2}
    for key, values in expected.items():
        assert found[key] == pytest.approx((len(values), *np.mean(values, axis=0)), abs=1e-4)


def test_spellings_of_a_merchant(spark):
    texts = ["Corner Cafe #12", " corner  CAFE", "Corner Cafe #12", "Corner Café", "Corner Cafe #12 #7", "Cafe#9", "#5", "#5  #6", "Corner #3 Cafe", "corner cafe #x"]
    rows = [(i, i % 4, "2024-01-01", "1.50", text, ["Food", None][i % 2]) for i, text in enumerate(texts)]
    found = {r["merchant"]: tuple(r)[1:] for r in merchant_directory(made_up(spark, [*rows, rows[0], rows[3]])).collect()}
    assert found["corner cafe"] == ("Corner Cafe #12", 3, 4, 3, 6.0, "Food")
    assert set(found) == {"corner cafe", "corner café", "cafe#9", "#5", "#5 #6", "corner #3 cafe", "corner cafe #x"}
    assert found["corner café"] == ("Corner Café", 1, 1, 1, 1.5, "Other") and sum(v[2] for v in found.values()) == len(texts)
