"""Every query with a SQL statement of what it returns is compared with DuckDB over sf0.01."""

import pytest

from spendlens.operators import anomalies, backtest, browse, budgets, enrich, filters, imports, merchants, peers, summaries, trends
from spendlens.plans import exports, ledger_tables, statements
from tests.oracle import compare, duck_rows

CASES = [
    (summaries, "monthly_summary"), (summaries, "category_summary"), (summaries, "weekday_pattern"),
    (summaries, "seasonal_summary"), (summaries, "yearly_summary"), (summaries, "year_month_totals"),
    (summaries, "daily_totals"), (summaries, "category_month_totals"), (summaries, "category_weekday_means"),
    (summaries, "month_category_pivot"), (summaries, "spending_hierarchy"), (summaries, "amount_histogram"),
    (summaries, "category_box_stats"), (summaries, "recurring_charges"), (summaries, "small_purchases"),
    (summaries, "dormant_days"), (summaries, "ledger_report"), (summaries, "overview_kpis"),
    (summaries, "data_quality_report"), (summaries, "category_metrics"), (summaries, "category_calculator"),
    (summaries, "compare_periods"), (summaries, "segment_monthly_summary"),
    (filters, "filter_dates"), (filters, "filter_categories"), (filters, "filter_amounts"),
    (browse, "top_transactions"), (browse, "sort_ledger"), (browse, "transaction_timeline"),
    (trends, "growth_rates"), (trends, "moving_averages"), (trends, "cumulative_spend"), (trends, "spending_spikes"),
    (trends, "category_trend_slopes"), (trends, "monthly_trend_shape"), (trends, "spending_momentum"),
    (trends, "peak_months"), (anomalies, "zscore_anomalies"), (anomalies, "iqr_outliers"),
    (budgets, "budget_current"), (budgets, "budget_vs_actual"), (budgets, "budget_suggestions"),
    (budgets, "savings_targets"), (budgets, "savings_potential"), (enrich, "calendar_fields"),
    (enrich, "format_ledger"), (statements, "monthly_statement"), (browse, "top_merchants"), (browse, "paginate"),
    (browse, "browse_ledger"), (filters, "search_descriptions"), (summaries, "filter_domains"),
    (trends, "category_forecast"), (ledger_tables, "ledger_merge"), (ledger_tables, "export_ledger_csv"),
    (ledger_tables, "latest_pages"), (browse, "latest_transactions"), (imports, "ledger_dedup_report"), (peers, "peer_comparison"),
    (merchants, "merchant_directory"), (backtest, "forecast_backtest"),
    (exports, "export_filtered_csv"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, sf001, module, name):
    df = getattr(module, f"run_{name}")(spark, sf001)
    problems = compare(df, duck_rows(sf001, getattr(module, f"{name.upper()}_SQL")))
    assert not problems, problems


@pytest.mark.parametrize("module,name", CASES[:12], ids=[n for _, n in CASES[:12]])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, module, name):
    df = getattr(module, f"run_{name}")(spark, odd_dir)
    assert not compare(df, duck_rows(odd_dir, getattr(module, f"{name.upper()}_SQL")))
