"""Secrets in documents, including those that only show by standing next to their other parts.

Assignments to names like ``password``, cloud access keys and long hexadecimal runs are reported on
their own.  A credential often comes in parts: an identifier, a secret and the endpoint they open.
Each part alone is too weak to report (a bare token, a user name, an address), so weak parts are
joined by their distance in the text and reported only where complementary parts stand together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .places import with_places
from .storage import stored

# Reported alone: kind, pattern, the group whose length counts, and its least length.
STRONG = [
    ("assign", r"""(?:(?i)(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
]

# Reported only in company: kind and pattern.
WEAK = [
    ("identifier", r"(?i)\b(?:user(?:name)?|login|client_?id|account_?(?:id|name)|access_?key(?:_?id)?)\b[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,64}"),
    ("credential", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{20,}+={0,2}(?![A-Za-z0-9+/=_-])"),
    ("endpoint", r"(?i)\b(?:(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._:-]+|(?:host|endpoint|server)\x20*[:=]\x20*[A-Za-z0-9._-]+)"),
]

# The part each kind plays in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "credential": "secret", "endpoint": "endpoint"}
KINDS = [*(k for k, *_ in STRONG), *(k for k, _ in WEAK)]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_parts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``strong`` and ``weak``: the parts found in each text, as (kind, start, end)."""
    out, text = docs, F.coalesce(F.col("text"), F.lit(""))
    for kind, pattern, group, least in STRONG:
        out = with_places(out, f"_{kind}", text, F.lit(pattern), group)
        out = out.withColumn(f"_{kind}", _spans(kind, _at_least(F.col(f"_{kind}"), least)))
    for kind, pattern in WEAK:
        out = with_places(out, f"_{kind}", text, F.lit(pattern))
        out = out.withColumn(f"_{kind}", _spans(kind, F.col(f"_{kind}")))
    strong, weak = F.concat(*[f"_{k}" for k, *_ in STRONG]), F.concat(*[f"_{k}" for k, _ in WEAK])
    return out.withColumns({"strong": strong, "weak": weak}).drop(*[f"_{k}" for k in KINDS])


def _at_least(places: Column, length: int) -> Column:
    return F.filter(places, lambda p: F.length(p["found"]) >= length)


def _spans(kind: str, places: Column) -> Column:
    return F.transform(places, lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end"))).cast(SPANS)


def link_parts(found: DataFrame, scope: int = 200) -> DataFrame:
    """Weak parts with company: doc_id, kind, start, end.

    A weak secret needs an identifier within ``scope`` characters, a weak identifier needs a secret, and
    an endpoint needs both.  Parts meet in stretches of ``scope`` characters: a weak part stands in those
    of its first and last character, a partner in all that lie within its reach before its start and after
    its end.  Only the existence of a partner is asked for, so many parts in one place do not multiply.
    """
    part = found.select("doc_id", F.explode(F.concat("strong", "weak")).alias("p")).select("doc_id", "p.*").distinct()
    roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    part = stored(part.withColumn("role", roles[F.col("kind")]), "credential-parts")
    stretches = lambda *places: F.explode(F.array_distinct(F.array(*[F.floor(x / scope) for x in places])))

    def near(df: DataFrame, role: str) -> DataFrame:
        other = part.where(F.col("role") == role).select(
            F.col("doc_id").alias("_doc"), F.col("start").alias("_start"), F.col("end").alias("_end"),
            stretches(F.col("start") - scope - 1, F.col("start") - 1, F.col("end"), F.col("end") + scope).alias("_cell"))
        placed = df.withColumn("cell", stretches(F.col("start"), F.col("end") - 1))
        apart = F.greatest(F.col("_start") - F.col("end"), F.col("start") - F.col("_end"))
        overlap = (F.col("_start") < F.col("end")) & (F.col("start") < F.col("_end"))
        return placed.join(other, (F.col("doc_id") == F.col("_doc")) & (F.col("cell") == F.col("_cell")) & (apart <= scope) & ~overlap, "left_semi").drop("cell")

    weak = lambda kind: part.where(F.col("kind") == kind)
    linked = near(weak("credential"), "identifier").unionByName(near(weak("identifier"), "secret")).unionByName(
        near(near(weak("endpoint"), "identifier"), "secret"))
    span = ["doc_id", "kind", "start", "end"]
    linked = stored(linked.select(span).distinct(), "linked-parts")
    # A weak part that overlaps a strong one says nothing new; both meet in a stretch that they share.
    cells = F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor((F.col("end") - 1) / scope)))
    strong = part.where(F.col("kind").isin([k for k, *_ in STRONG])).select(
        F.col("doc_id").alias("_doc"), F.col("start").alias("_start"), F.col("end").alias("_end"), cells.alias("_cell"))
    overlap = (F.col("doc_id") == F.col("_doc")) & (F.col("cell") == F.col("_cell")) & (F.col("_start") < F.col("end")) & (F.col("start") < F.col("_end"))
    covered = linked.select(*span, cells.alias("cell")).join(strong, overlap, "left_semi").select(span).distinct()
    return linked.join(covered, span, "left_anti")


def _digest(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined by start, then kind in the order of :data:`KINDS`."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), order[s["kind"]].alias("b"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("t")))
    return F.concat_ws(",", F.transform(F.sort_array(keyed), lambda s: s["t"]))


def scan_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Per document: how many strong parts of each kind, their digest, and all spans reported.

    Places count characters from 0, the end exclusive.  Null and empty texts have none.  ``doc_id``
    identifies a document; repeated rows of one id each get the same weak parts.
    """
    found = stored(find_parts(docs.select("doc_id", "text")).select("doc_id", "strong", "weak"), "secret-parts")
    more = link_parts(found, scope).groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end")).cast(SPANS).alias("more"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.concat("strong", F.coalesce("more", F.array().cast(SPANS)))
    return found.join(more, "doc_id", "left").select(
        "doc_id", *[count(k) for k, *_ in STRONG], F.sha2(_digest(F.col("strong")), 256).alias("base_sha256"), _digest(spans).alias("spans"))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
