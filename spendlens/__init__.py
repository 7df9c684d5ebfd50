"""spendlens: spending analytics over transaction ledgers, written as lazy Spark DataFrame jobs.

Every analytic is a function of DataFrames that returns a DataFrame; nothing is collected to the
driver except fixed configuration such as the ordered category rules.  Results are computed per
``ledger_id`` (one account holder) so that one job answers for every ledger at once.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
