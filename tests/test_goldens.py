"""Hand-worked results on a small made-up ledger."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import anomalies, browse, budgets, filters, summaries, trends
from tests.helpers import golden_ledger


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_summary(spark):
    out = rows(summaries.monthly_summary(golden_ledger(spark)), "month", "total_amount", "avg_amount", "growth_rate")
    assert out == [("2024-01", 100.0, 33.33, None), ("2024-02", 50.0, 25.0, -50.0), ("2024-04", 850.0, 283.33, 1600.0)]


def test_category_summary(spark):
    out = {r["category"]: r for r in summaries.category_summary(golden_ledger(spark)).collect()}
    assert [out[c]["percentage"] for c in ("Utilities", "Entertainment", "Food", "Grocery")] == [76.0, 9.0, 9.0, 6.0]
    assert out["Food"]["std_amount"] == 26.46 and out["Food"]["median_amount"] == 20.0
    assert out["Food"]["coefficient_of_variation"] == 0.88
    assert out["Utilities"]["std_amount"] is None and out["Utilities"]["coefficient_of_variation"] is None


def test_recurring_and_dormant(spark):
    led = golden_ledger(spark)
    rec = summaries.recurring_charges(led).collect()
    assert [(r["description"], float(r["amount"]), r["occurrences"]) for r in rec] == [("Gym Monthly", 30.0, 3)]
    d = summaries.dormant_days(led).first()
    assert (d["calendar_days"], d["active_days"], d["dormant_days"]) == (115, 8, 107)


def test_budget_suggestions_and_savings(spark):
    led = golden_ledger(spark)
    sug = dict(rows(budgets.budget_suggestions(led), "category", "suggested_budget"))
    assert sug == {"Utilities": 278.67, "Entertainment": 33.0, "Food": 33.0, "Grocery": 22.0}
    pot = dict(rows(budgets.savings_potential(led), "category", "potential"))
    assert pot == {"Utilities": 38.0, "Entertainment": 13.5, "Food": 13.5, "Grocery": 3.0, "Total": 68.0}


def test_filter_dates_day_and_instant(spark):
    out = filters.filter_dates(golden_ledger(spark), "2024-01-01", "2024-01-31").collect()
    assert len(out) == 3
    assert sum(r["in_instant_range"] for r in out) == 2


def test_zscore_and_iqr(spark):
    led = golden_ledger(spark)
    zscore = anomalies.zscore_anomalies(led).collect()
    assert [r["txn_id"] for r in zscore] == [8] and zscore[0]["amount_zscore"] == pytest.approx(2.469, abs=1e-3)
    iqr = anomalies.iqr_outliers(led).collect()
    assert [(r["txn_id"], r["threshold"]) for r in iqr] == [(8, 108.75)]


def test_forecast_and_slopes(spark):
    led = golden_ledger(spark)
    fc = rows(trends.category_forecast(led), "category", "step", "month", "predicted", "historical_avg", "trend")
    food = [r for r in fc if r[0] == "Food"]
    assert food == [("Food", 1, "2024-05", 55.0, 30.0, 25.0), ("Food", 2, "2024-06", 80.0, 30.0, 25.0),
                    ("Food", 3, "2024-07", 105.0, 30.0, 25.0)]
    assert {r[0] for r in fc} == {"Food", "Entertainment"}
    slopes = dict(rows(trends.category_trend_slopes(led), "category", "slope"))
    assert slopes["Food"] == pytest.approx(25.0) and slopes["Entertainment"] == pytest.approx(0.0)
    assert "Utilities" not in slopes


def test_budget_vs_actual(spark):
    led = golden_ledger(spark)
    b = spark.createDataFrame(
        [(1, 1, "Food", 100, "2023-01-01"), (2, 1, "Grocery", 0, "2023-01-01"), (3, 1, "Travel", 50, "2023-01-01")],
        "budget_id bigint, ledger_id bigint, category string, budget int, set_at string",
    ).selectExpr("budget_id", "ledger_id", "category", "cast(budget as decimal(18,2)) budget",
                 "cast(set_at as timestamp_ntz) set_at")
    out = {r["category"]: r for r in budgets.budget_vs_actual(led, b, "2024-01").collect()}
    assert (out["Food"]["variance"], out["Food"]["variance_pct"]) == (-90.0, -90.0)
    assert (out["Grocery"]["variance"], out["Grocery"]["variance_pct"]) == (60.0, 0.0)
    assert out["Entertainment"]["budget"] == 0.0 and "Travel" not in out


def test_paging_and_top(spark):
    led = golden_ledger(spark)
    page = browse.paginate(led, page=1, page_size=3).collect()
    assert [r["txn_id"] for r in sorted(page, key=lambda r: r["position"])] == [1, 2, 3]
    assert page[0]["page_count"] == 3 and page[0]["page_total"] == 100.0
    assert browse.paginate(led, page=4, page_size=3).count() == 0
    top = browse.top_transactions(led, 2).collect()
    assert sorted((r["rank"], r["txn_id"]) for r in top) == [(1, 8), (2, 3)]


def test_overview_and_shape(spark):
    led = golden_ledger(spark)
    k = summaries.overview_kpis(led, "2024-01-01", "2024-04-30").first()
    assert (k["total"], k["mean"], k["rows"], k["days"]) == (1000.0, 125.0, 8, 114)
    assert k["daily_average"] == 8.77
    shape = trends.monthly_trend_shape(led).first()
    assert shape["months"] == 3 and shape["shape"] == "volatile"


def test_weekday_profile_and_reports(spark):
    led = golden_ledger(spark)
    prof = {r["day_of_week"]: r["avg_amount"] for r in summaries.weekday_profile(led).collect()}
    assert list(prof) and len(prof) == 7 and prof["Sunday"] is not None
    assert sum(v is None for v in prof.values()) >= 1
    assert summaries.report(led, "Yearly Report").count() == 1
    with pytest.raises(ValueError):
        summaries.report(led, "Weekly Report")


def test_deep_pages_use_spread_numbering(spark, sf001):
    from spendlens.sources.tables import ledger
    led = ledger(spark, sf001)
    deep = browse.paginate(led, page=60, page_size=20)
    shallow = browse.paginate(led, page=2, page_size=20)
    assert deep.columns == shallow.columns
    big = led.groupBy("ledger_id").count().orderBy(F.desc("count")).first()
    expected = max(0, min(20, big["count"] - 59 * 20))
    assert deep.where(F.col("ledger_id") == big["ledger_id"]).count() == expected
