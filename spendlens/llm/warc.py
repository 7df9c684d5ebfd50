"""Web archive records, with not-modified revisits resolved to the response they stand for.

A crawler that asks again for a known page may be told that nothing changed.  The archive then holds
a ``revisit`` record with a few headers and no content.  Each revisit is joined to the latest
earlier full response of the same address; if the validators agree, it takes over the content and
the stored headers, updated by those that a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import carry_forward
from .storage import stored

# Headers that a not-modified answer does not change: they describe the stored content or the connection.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive", "proxy-authenticate",
                 "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def parse_records(raw: DataFrame) -> DataFrame:
    """Columns of archive records given as text in ``record``; other columns pass through.

    Adds record_id, record_type, url, fetched_at, status, headers (names lower-cased) and content.  What
    does not start like a record has nulls.  Of repeated headers the last counts.
    """
    # The archive's own headers, the stored answer's headers and its content stand between empty lines.
    parts = raw.withColumn("_parts", F.split("record", "\r\n\r\n", 3))
    part = lambda k: F.coalesce(F.get("_parts", F.lit(k)), F.lit(""))
    parts = parts.withColumns({
        "_top": F.when(part(0).rlike(r"^WARC/1\.[01]\r\n") & (F.size("_parts") > 1), part(0)).otherwise(""),
        "_http": F.when(part(1).startswith("HTTP/"), part(1)).otherwise("")})
    parsed = parts.withColumns({"_head": header_map(F.col("_top")), "headers": header_map(F.col("_http"))})
    named = lambda name: F.element_at("_head", name)
    return parsed.withColumns({
        "record_id": named("warc-record-id"), "record_type": named("warc-type"), "url": F.regexp_replace(named("warc-target-uri"), "^<|>$", ""),
        "fetched_at": F.try_to_timestamp(named("warc-date")), "status": F.regexp_extract("_http", r"^HTTP/[0-9.]+ ([0-9]{3})", 1).try_cast("int"),
        "content": F.when((F.col("_top") != "") & (F.col("_http") != ""), part(2)),
    }).drop("_parts", "_top", "_http", "_head")


def header_map(text: Column) -> Column:
    """Header lines as a map from lower-cased name to trimmed value; the last of a name counts."""
    lines = F.filter(F.split(text, "\r\n"), lambda line: line.rlike(r"^[^:\s]+:"))
    pairs = F.transform(lines, lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)).alias("k"), F.trim(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1)).alias("v")))
    last = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda q: q["k"] == p["k"]))
    return F.map_from_entries(last)


def canonical_url(url: Column) -> Column:
    """The address without scheme, leading ``www.``, default port, fragment and closing slash; host lower-cased."""
    bare = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    rest = F.regexp_extract(bare, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(?:80|443)$", ""), F.regexp_replace(rest, r"/$", ""))


def validators_agree(new: Column, old: Column) -> Column:
    """Whether a revisit's validators fit the stored ones: the entity tag decides, else the date.

    Weak and strong tags compare alike.  A validator that only one side has says nothing.
    """
    tag = lambda h: F.regexp_replace(F.element_at(h, "etag"), "^W/", "")
    date = lambda h: F.element_at(h, "last-modified")
    return F.coalesce(tag(new) == tag(old), date(new) == date(old), F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with what it stands for.

    Needs record_id, record_type, url, fetched_at, status, headers and content.  Returns one row per
    revisit: record_id, url, fetched_at, ``source_id`` (the response used), ``resolution`` and the merged
    headers and content.  ``resolution`` is ``resolved``, ``changed`` if the validators of the latest
    earlier response differ, or ``missing`` if there is none; the last two have no content.

    Only responses with status 200 count.  Records without an id, url or time are left out.  Of
    records of one address and time, responses come before revisits, then by id.  Repeated rows of one id
    count once.  The search carries
    ids only and spreads the records of a frequent address over many tasks; contents are joined last.
    """
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    slim = records.where("record_id is not null and url is not null and fetched_at is not null").where(full | (F.col("record_type") == "revisit")).select(
        canonical_url(F.col("url")).alias("address"), "fetched_at", F.when(full, 0).otherwise(1).alias("turn"), "record_id").distinct()
    seen = slim.withColumn("own", F.when(F.col("turn") == 0, F.col("record_id")))
    matched = carry_forward(seen, ["address"], ["fetched_at", "turn", "record_id"], "own", "source_id")
    matched = stored(matched.where("turn = 1").select("record_id", "source_id"), "revisit-sources")
    revisits = records.where("record_type = 'revisit'").select("record_id", "url", "fetched_at", F.col("headers").alias("_new")).dropDuplicates(["record_id"]).join(matched, "record_id")
    sources = records.where(full).select(F.col("record_id").alias("source_id"), F.col("headers").alias("_old"), F.col("content").alias("_content")).dropDuplicates(["source_id"])
    joined = revisits.join(sources, "source_id", "left")
    agree = validators_agree(F.col("_new"), F.col("_old"))
    resolution = F.when(F.col("source_id").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    update = F.map_filter("_new", lambda k, _: ~k.isin(FIXED_HEADERS))
    stays = F.map_filter("_old", lambda k, _: ~F.array_contains(F.map_keys(update), k))
    ok = F.col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        "record_id", "url", "fetched_at", "source_id", "resolution", F.when(ok, F.map_concat(stays, update)).alias("headers"), F.when(ok, F.col("_content")).alias("content"))
