"""Parsing of text cells: dates, plain amounts, page-style money and null tokens.

All parsing is built from regular expressions and ``try_*`` functions, so a bad cell becomes
null instead of failing the job, and no time zone is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that read as missing, as the common CSV readers treat them.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Accepted date shapes: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy/MM/dd and MM/dd/yyyy, where months
# and days may have one digit.  The shapes cannot both fit one text, so they are alternatives of
# one anchored expression.
DATE_PATTERN = (r"^(?:(?<y1>\d{4})-(?<m1>\d{1,2})-(?<d1>\d{1,2})"
                r"|(?<y2>\d{4})-(?<m2>\d{1,2})-(?<d2>\d{1,2}) (?<hh>\d{2}):(?<mi>\d{2}):(?<ss>\d{2})"
                r"|(?<y3>\d{4})/(?<m3>\d{1,2})/(?<d3>\d{1,2})"
                r"|(?<m4>\d{1,2})/(?<d4>\d{1,2})/(?<y4>\d{4}))$")
SEP = "\u0001"

PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"


def utrim(c: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True when null or only Unicode white space."""
    return c.isNull() | ~c.rlike(r"(?U)\S")


def null_token(c: Column) -> Column:
    """The cell, or null when it is one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def regex_groups(text: Column, pattern: str, names: list[str]) -> Column:
    """Named groups of a whole-text match, in one regular-expression pass, as a map; null when
    the text does not match.  The text is rewritten to its groups joined by a control
    character, then split."""
    rewritten = F.regexp_replace(text, pattern, SEP + SEP.join("${" + n + "}" for n in names))
    parts = F.split(F.substring(rewritten, 2, 1 << 30), SEP, -1)
    return F.when(F.startswith(rewritten, F.lit(SEP)) & (F.size(parts) == len(names)),
                  F.map_from_arrays(F.array(*[F.lit(n) for n in names]), parts))


def parse_date(c: Column) -> Column:
    """Trimmed text to timestamp_ntz by the accepted shapes; impossible dates give null."""
    # Only one alternative matches, so concatenating a field's groups picks the matching one.
    fields = {
        "y": "${y1}${y2}${y3}${y4}", "m": "${m1}${m2}${m3}${m4}", "d": "${d1}${d2}${d3}${d4}",
        "H": "${hh}", "M": "${mi}", "S": "${ss}",
    }
    t = utrim(c)
    rewritten = F.regexp_replace(t, DATE_PATTERN, SEP + SEP.join(fields.values()))
    parts = F.split(F.substring(rewritten, 2, 1 << 30), SEP, -1)

    def num(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i + 1)).try_cast("int"), F.lit(0))

    ts = F.try_make_timestamp_ntz(num(0), num(1), num(2), num(3), num(4), num(5).cast("decimal(8,6)"))
    return F.when(F.startswith(rewritten, F.lit(SEP)) & (num(5) < 60), ts)


def parse_amount(c: Column) -> Column:
    """Plain signed decimal text to a non-negative decimal(18,2), rounded half to even; else null."""
    t = utrim(c)
    value = F.abs(t.try_cast("decimal(38,10)"))
    return F.when(t.rlike(PLAIN_NUMBER), F.bround(value, 2).try_cast("decimal(18,2)"))


def parse_money(c: Column) -> Column:
    """Like :func:`parse_amount` after removing ``$`` and ``,``; ``(x)`` reads as ``-x``."""
    t = utrim(F.translate(c, "$,", ""))
    t = F.when(t.rlike(r"^\(.*\)$"), F.concat(F.lit("-"), F.regexp_extract(t, r"^\((.*)\)$", 1))).otherwise(t)
    return parse_amount(t)
