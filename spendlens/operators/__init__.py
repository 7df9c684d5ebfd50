"""Ledger analytics: summaries, filters, sorts, trends, anomalies, budgets and findings."""
