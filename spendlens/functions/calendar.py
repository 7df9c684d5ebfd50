"""Calendar fields of zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(col_(c), "yyyy-MM")


def day_of(c: Column | str) -> Column:
    return F.to_date(col_(c))


def weekday_name(c: Column | str) -> Column:
    """English day name, Monday ... Sunday."""
    return F.date_format(col_(c), "EEEE")


def weekday_index(c: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return (F.dayofweek(col_(c)) + 5) % 7


def month_name(c: Column | str) -> Column:
    return F.date_format(col_(c), "MMMM")


def month_abbrev(c: Column | str) -> Column:
    return F.date_format(col_(c), "MMM")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the day."""
    return F.trunc(F.to_date(col_(c)), "week")


def season(c: Column | str) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    m = F.month(col_(c))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def season_order(season_col: Column) -> Column:
    """Spring 1, Summer 2, Fall 3, Winter 4."""
    return (
        F.when(season_col == "Spring", 1)
        .when(season_col == "Summer", 2)
        .when(season_col == "Fall", 3)
        .otherwise(4)
    )


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``."""
    return F.timestamp_diff("DAY", start, end)


def day_start(d) -> Column:
    """Midnight of a date given as text ``yyyy-MM-dd`` or a date, as timestamp_ntz."""
    return F.lit(str(d)).cast("date").cast("timestamp_ntz")


def next_day_start(d) -> Column:
    return F.date_add(F.lit(str(d)).cast("date"), 1).cast("timestamp_ntz")


MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def month_name_of_number(m: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(x) for x in MONTH_NAMES]), m)


def sql_whole_days(start_sql: str, end_sql: str) -> str:
    """Whole 24-hour periods between two timestamps, as SQL text (for tests)."""
    return f"(date_diff('second', {start_sql}, {end_sql}) // 86400)::BIGINT"
