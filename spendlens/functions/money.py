"""Money arithmetic: amounts are decimal(18,2); outputs are doubles rounded half to even.

Sums of decimals are exact, so they do not depend on how the data is partitioned.  A rounded mean
is computed from integer cents so that the half-to-even decision is exact too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column | str) -> Column:
    """A decimal (or double) rounded half to even to 2 dp, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 2).cast("double")


def round2(c: Column) -> Column:
    """Round a double half to even to 2 dp."""
    return F.bround(c, 2)


def round_measured(c: Column, scale: int = 2) -> Column:
    """Round a computed double (a standard deviation, say) half to even after dropping binary
    noise below 1e-9, so a value that is mathematically a tie such as 15.245 rounds to even
    whichever way floating-point error nudged it."""
    return F.bround(c.cast("decimal(38,9)"), scale).cast("double")


def round1(c: Column) -> Column:
    return F.bround(c, 1)


def mean_money(total: Column, n: Column) -> Column:
    """``total / n`` rounded half to even to cents, exactly, for a decimal(*, 2) total.

    Works on integer cents: q = floor(c / n) and r = c mod n, then q + 1 when 2r > n or when
    2r = n and q is odd.  Null when n is 0.
    """
    cents = (total * 100).cast("long")
    n = n.cast("long")
    r = F.pmod(cents, n)
    q = ((cents - r) / n).cast("long")
    up = (2 * r > n) | ((2 * r == n) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(n > 0, ((q + F.when(up, 1).otherwise(0)) / 100.0).cast("double"))


def div_round(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half to even, in exact decimal arithmetic, as a double.

    ``num`` is a decimal money value; ``den`` a count or a decimal.  Null when ``den`` is 0 or
    null.  Decimal division keeps at least six fraction digits, so ties such as 569.70 / 36 =
    15.825 round to even instead of following the binary error of a double.
    """
    d = den.cast("decimal(28,2)")
    return F.when(d != 0, F.bround(num.cast("decimal(30,6)") / d, scale).cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """Unrounded percent change; null when the base is null or 0."""
    cur = current.cast("double")
    prev = previous.cast("double")
    return F.when(prev != 0, (cur - prev) / prev * 100.0)


def sql_round(expr: str, scale: int = 2) -> str:
    """SQL text rounding a double expression half to even after removing binary noise (for tests)."""
    return f"round_even(({expr})::DECIMAL(38,9), {scale})::DOUBLE"


def sql_mean_money(total_sql: str, n_sql: str) -> str:
    """The same exact half-to-even cents mean as :func:`mean_money`, as SQL text (for tests)."""
    c = f"CAST(({total_sql}) * 100 AS BIGINT)"
    n = f"({n_sql})"
    return (f"(CASE WHEN {n} > 0 THEN (({c}) // {n} + CASE WHEN 2 * (({c}) % {n}) > {n} "
            f"OR (2 * (({c}) % {n}) = {n} AND (({c}) // {n}) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 100 END)")
