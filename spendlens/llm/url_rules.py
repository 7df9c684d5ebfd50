"""URL filtering by a hand-kept rule list, extended by association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens (parts of the host, words of the path, parameter names)
that go with a verdict.  Rules with enough support and confidence judge the URLs that the list
leaves open.  Each mined rule is filed under one of its tokens, so a URL meets only the rules that
it can fulfil.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The list: verdict and host/path; a host stands for its subdomains too.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of each url; empty without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)})


def site_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (verdict, rule), or null.  ``rules`` is a hand-kept list."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        host, slash, rest = rule.partition("/")
        here = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits.append(F.when(here & F.startswith("path", F.lit(slash + rest)), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def tokens() -> Column:
    """Distinct tokens of a URL: host parts, path words and parameter names, without numbers."""
    tagged = lambda tag, parts: F.transform(F.filter(parts, lambda p: (p != "") & ~p.rlike(r"^\d+$")), lambda p: F.concat(F.lit(tag), p))
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"\?([^#]*)", 1)
    return F.array_sort(F.array_distinct(F.concat(
        tagged("host:", F.split("host", r"\.")), tagged("path:", F.split(F.translate("path", UPPER, LOWER), r"[^a-z0-9\x80-\x{10FFFF}]+")),
        tagged("query:", F.transform(F.split(query, "&"), lambda p: F.regexp_extract(p, "^[^=]*", 0))))))


def mine(labelled: DataFrame, support: float = 0.01, confidence: float = 0.7) -> DataFrame:
    """Association rules from ``labelled`` (tokens, verdict): antecedent, verdict, confidence, support.

    A rule is dropped if a part of its tokens already gives the same verdict with at least the same
    confidence.  The number of rules depends on ``support``, not on the number of URLs.
    """
    schema = "antecedent array<string>, verdict string, confidence double, support double"
    items = F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict"))
    baskets = labelled.select(items.alias("items"))
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence, numPartitions=int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))).fit(baskets)
    of = F.get("consequent", F.lit(0))
    rules = model.associationRules.where(of.startswith("verdict:")).select("antecedent", F.substring_index(of, ":", -1).alias("verdict"), "confidence", "support")
    rules = stored(rules.where(~F.exists("antecedent", lambda t: t.startswith("verdict:"))), "url-rules")
    shorter = rules.select(F.col("antecedent").alias("_a"), F.col("verdict").alias("_v"), F.col("confidence").alias("_c"), F.explode("antecedent").alias("_t"))
    longer = rules.withColumn("_t", F.explode("antecedent"))
    needless = longer.join(shorter, "_t").where(
        (F.col("verdict") == F.col("_v")) & (F.size("_a") < F.size("antecedent")) & (F.size(F.array_except("_a", "antecedent")) == 0) & (F.col("_c") >= F.col("confidence")))
    return rules.join(needless.select("antecedent", "verdict").distinct(), ["antecedent", "verdict"], "left_anti").select("antecedent", "verdict", "confidence", "support")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, labelled: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    The list decides where a rule fits.  Elsewhere the mined rule with the highest confidence does
    (then the one with more tokens, then ``block``), or ``default`` if none is fulfilled.  ``labelled``
    has url and verdict; by default the URLs that the list judges serve as labelled ones, so mining
    carries the list's taste over to other hosts.  A null url has empty parts and gets ``default``.
    Columns of the names added are replaced.
    """
    listed = site_rule(SITE_RULES if rules is None else rules)
    parts = with_parts(pages).withColumn("_rule", listed).withColumn("_tokens", tokens())
    if labelled is None:
        labelled = parts.where("_rule is not null").select(F.col("_tokens").alias("tokens"), "_rule.verdict")
    else:
        labelled = with_parts(labelled).select(tokens().alias("tokens"), "verdict")
    mined = stored(mine(labelled), "mined-rules").withColumn("key", F.get("antecedent", F.lit(0)))
    # URLs that differ only in numbers share their tokens and are judged once.
    open_ = parts.where("_rule is null").select("_tokens").distinct()
    met = open_.withColumn("key", F.explode("_tokens")).join(mined, "key").where(F.size(F.array_except("antecedent", "_tokens")) == 0)
    best = stored(met.groupBy("_tokens").agg(F.max_by("verdict", F.struct("confidence", F.size("antecedent"), "verdict")).alias("_mined")), "judged-tokens")
    verdict = F.coalesce("_rule.verdict", "_mined", F.lit(default))
    return parts.join(best, "_tokens", "left").select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
