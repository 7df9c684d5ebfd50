"""Plan checks: no row-at-a-time Python anywhere, Python batches only where files or pages are
decoded, no window without a partition key, and scans that read only the needed columns."""

import pytest

from spendlens.operators import anomalies, browse, budgets, enrich, filters, findings, summaries, trends
from spendlens.plans import statements

ANALYTICS = [
    (summaries, n) for n in ("monthly_summary", "category_summary", "weekday_pattern", "daily_totals", "amount_histogram",
                             "category_box_stats", "ledger_report", "overview_kpis", "data_quality_report",
                             "category_metrics", "compare_periods", "segment_monthly_summary", "month_category_pivot")
] + [
    (filters, "filter_dates"), (browse, "top_transactions"), (browse, "sort_ledger"), (browse, "paginate"),
    (trends, "growth_rates"), (trends, "moving_averages"), (trends, "category_forecast"), (trends, "spending_spikes"),
    (anomalies, "zscore_anomalies"), (anomalies, "iqr_outliers"), (budgets, "budget_vs_actual"),
    (enrich, "categorize"), (findings, "pattern_findings"), (findings, "temporal_findings"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", ANALYTICS, ids=[n for _, n in ANALYTICS])
def test_analytics_stay_on_the_jvm(spark, sf0001, module, name):
    plan = plan_text(getattr(module, f"run_{name}")(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert ", [], [" not in line, line


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(summaries.run_monthly_summary(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "loaded_at" not in scan
    dated = plan_text(filters.run_filter_dates(spark, sf0001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in dated


def test_statements_plan_has_no_python(spark, sf0001):
    plan = plan_text(statements.monthly_statement(summaries.ledger(spark, sf0001)))
    assert "BatchEvalPython" not in plan and "MapInPandas" not in plan
