"""Attaching per-group results to rows or to other per-group results.

Analytics group by ``by`` (``("ledger_id",)`` for every ledger at once, ``()`` for one ledger on
its own).  With keys, per-group results are joined on them; adaptive execution broadcasts the
smaller side when its measured size allows and splits skewed groups otherwise.  Without keys a
per-group result is a single row, so its columns are attached as scalar subqueries instead of a
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """``left`` with the columns of the per-group result ``right`` (one row per group of ``by``)."""
    if by:
        return left.join(right, list(by), how)
    return left.withColumns({c: right.select(c).scalar() for c in right.columns})
