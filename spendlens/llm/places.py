"""Where a pattern matches in a text, by built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = "array<struct<start: int, end: int, found: string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Spark copies a column's expression to wherever it is used, also into functions applied to each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(pieces: Column, start: Column) -> Column:
    """``pieces`` (gap, size, found) as places, when the text before them ends at ``start``."""
    def add(a: Column, p: Column) -> Column:
        at = a["at"] + p["gap"]
        one = F.struct(at.alias("start"), (at + p["size"]).alias("end"), p["found"].alias("found"))
        return F.struct((at + p["size"]).alias("at"), F.concat(a["out"], F.array(one)).cast(PLACES).alias("out"))

    return F.aggregate(pieces, F.struct(start.alias("at"), F.array().cast(PLACES).alias("out")), add, lambda a: a["out"])


def with_places(df: DataFrame, name: str, text: Column, pattern: Column, group: int = 0, chunk: int = 256) -> DataFrame:
    """``df`` with ``name``: array of (start, end, found), one for each match from left to right.

    Start and end count characters (code points) from 0, the end exclusive; ``found`` is the text of
    the pattern's ``group``.  What stands between the matches is split off by the same pattern, so
    the places follow from the lengths.  These are added up in chunks, since an array that grows by one element is
    copied each time.  A null text gives an empty array.
    """
    hits = F.coalesce(F.regexp_extract_all(text, pattern, F.lit(0)), F.array().cast("array<string>"))
    found = F.regexp_extract_all(text, pattern, F.lit(group)) if group else None

    def place(h: Column) -> Column:
        lengths = F.zip_with(h, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(h)),
                             lambda x, between: F.struct(F.length(between).alias("gap"), F.length(x).alias("size"), x.alias("found")))
        if found is not None:
            lengths = F.zip_with(lengths, found, lambda p, f: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), f.alias("found")))
        parts = let(lengths, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / chunk).cast("int")), lambda i: F.slice(p, i * chunk + 1, F.lit(chunk))))
        return let(parts, _joined)

    def _joined(parts: Column) -> Column:
        long = F.transform(parts, lambda c: F.aggregate(c, F.lit(0), lambda s, p: s + p["gap"] + p["size"]))
        starts = F.aggregate(long, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), _placed))

    return df.withColumn(name, let(hits, lambda h: F.when(F.size(h) > 0, place(h)).otherwise(F.array().cast(PLACES))))
