"""Main text of web pages, found by their markup and by the template that the pages of a host share.

Every page is cut into blocks of text, each with its path of tags.  Regions named as navigation,
adverts, comments and the like are left out.  If a page marks its article, that is its main text.
Otherwise the host's template is deduced from its pages: tokens, which are paths and texts at paths, that occur
equally often on each page form an equivalence class.  A class that stands on many pages, always in the same
order and within one gap of the class that most pages have, is part of the template.  What fills the
slots between the template's tokens is the main text.

Tokens are compared by hashes that are combined in parts, so a host with a third of all pages is
handled by many machines.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .storage import stored

# Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "select", "button", "textarea", "title"}
# Elements around the main text.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Elements that do not interrupt a line of text; all others start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that an opening tag of the same group ends.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "tr": {"td", "th", "tr", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
# Regions that are not main text, by the first or last part of a whole class name, id or role.
ASIDE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
ADVERT = re.compile(r"ads?|advert\w*|promo\w*|sponsor\w*")
# Parts of class names that tell what a region has or lacks, not what it is: "no-sidebar", "comments-open".
STATES = {"has", "no", "with", "without", "hide", "show", "is", "open", "closed", "enabled", "disabled"}

BLOCKS = "array<struct<path: long, text: string, around: boolean, main: boolean, inside: boolean>>"


@lru_cache(maxsize=10_000)
def is_named(names: str, pattern: re.Pattern) -> bool:
    """Whether one of the space-separated ``names`` says that a region is of a kind."""
    for name in names.lower().split():
        parts = [x for x in re.split(r"[-_]+", name) if x]
        if parts and not STATES & {parts[0], parts[-1]} and any(pattern.fullmatch(x) for x in (parts[0], parts[-1])):
            return True
    return False


class _Open(NamedTuple):
    """An open element: where it stands and what its surroundings say about its text."""

    tag: str
    path: int  # hash of the elements down to this one
    around: bool  # within a region left out
    main: bool  # within a marked article
    inside: bool  # within a region that is left out and itself lies within the article
    silent: bool


class _Blocks(HTMLParser):
    """Collects blocks of text with the path of the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = [_Open("", 0, False, False, False, False)]
        self.blocks, self.held, self.place = [], [], self.open[0]

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            place = self.place
            self.blocks.append({"path": place.path, "text": text, "around": place.around, "main": place.main, "inside": place.inside})
        self.held = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.held.append(" ")
        if tag not in INLINE:
            self.flush()
            for end in range(len(self.open) - 1, 0, -1):
                if self.open[end].tag in ENDS.get(tag, ()):
                    del self.open[end:]
                elif self.open[end].tag not in INLINE:
                    break
        if tag in VOID:
            return
        names, last = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")), self.open[-1]
        if tag in INLINE:  # part of its block, but for an advert within the line
            self.open.append(last._replace(tag=tag, silent=last.silent or is_named(names, ADVERT)))
            return
        # The header of an article belongs to it; the header of a page does not.  The classes of the whole
        # page tell its layout.
        told = "" if tag in ("html", "body") else " ".join(n for n in names.split() if "header" not in n) if last.main else names
        aside = tag in AROUND or is_named(told, ASIDE) or tag == "header" and not last.main
        main = tag in ("article", "main") or "main" in names.split()
        first = main and not last.main
        # What surrounds a page's "main" element only arranges it.
        around = last.around and not (first and tag == "main") or aside and not first
        path = int.from_bytes(blake2b(f"{last.path}/{tag}.{names}".encode(errors="replace"), digest_size=8).digest(), "little", signed=True)
        self.open.append(_Open(tag, path, around, main or last.main, last.inside or aside and last.main, last.silent or tag in SILENT))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for end in range(len(self.open) - 1, 0, -1):
            if self.open[end].tag == tag:
                del self.open[end:]
                return
            if tag in INLINE and self.open[end].tag not in INLINE:
                return

    def handle_data(self, data):
        if not self.open[-1].silent:
            if not self.held:
                self.place = self.open[-1]
            self.held.append(data)


def page_blocks(html: str) -> list[dict]:
    """Blocks of a page in order; broken or cut markup gives what can be read."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.blocks
    # If articles in regions left out outweigh all other text, the name of the region around them misleads.
    size = lambda some: sum(len(b["text"]) for b in some)
    hidden = [b for b in blocks if b["main"] and b["around"] and not b["inside"]]
    if hidden and size(hidden) > size(b for b in blocks if not b["around"]):
        for b in hidden:
            b["around"] = False
    return blocks


def _blocks(pages: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.int64()), ("text", pa.string()), ("around", pa.bool_()), ("main", pa.bool_()), ("inside", pa.bool_())]))
    return pa.array([page_blocks(x.as_py()) if x.is_valid else [] for x in pages], kind)


def templates(cut: DataFrame, support: float = 0.5, least_pages: int = 5) -> DataFrame:
    """Template tokens per host: host, token.

    ``cut`` has host and the blocks of each page.  Tokens are the paths of blocks and their texts at these
    paths, outside of marked articles and of what is left out anyway.  Those with the same number of occurrences on every page
    form a class.  It is valid if it has two tokens or more, stands on at least ``support`` of the host's pages,
    and has the same order on each.  It belongs to the template if it also keeps within one gap of the host's
    most frequent valid class.  Pages with the same text count once, so that copies of an
    article do not make it a template.  Fewer than ``least_pages`` pages do not tell a template from chance.
    """
    texts = F.transform(F.filter("blocks", lambda b: ~b["around"]), lambda b: b["text"])
    free = F.filter("blocks", lambda b: ~b["around"] & ~b["main"])
    token = lambda value, i: F.struct(value.alias("token"), i.alias("at"))
    tokens = F.flatten(F.transform(free, lambda b, i: F.array(token(F.xxhash64(b["path"]), i), token(F.xxhash64(b["path"], b["text"]), i))))
    pages = cut.select("host", F.xxhash64(texts).alias("page"), tokens.alias("tokens"))
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of"))
    one = pages.groupBy("host", "page").agg(F.min("tokens").alias("tokens"))
    held = stored(one.select("host", "page", F.explode("tokens").alias("t")).groupBy("host", "page", "t.token").agg(
        F.count(F.lit(1)).alias("n"), F.min("t.at").alias("at")), "page-tokens")
    # Combining a hash of each page and count gives equal vectors equal values, in whatever order.
    vectors = held.groupBy("host", "token").agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count(F.lit(1)).alias("pages"))
    often = stored(vectors.where(F.col("pages") >= least_pages).join(sizes, "host").where(F.col("pages") >= support * F.col("of"))
                   .select("host", "token", "vector", "pages"), "frequent-tokens")
    found = held.join(often, ["host", "token"]).groupBy("host", "page", "vector", "pages").agg(
        F.sort_array(F.collect_list(F.struct("at", "token"))).alias("places"))
    order = F.xxhash64(F.transform("places", lambda p: p["token"]))
    found = stored(found.select("host", "page", "vector", "pages", order.alias("order"), F.transform("places", lambda p: p["at"]).alias("at")), "class-places")
    valid = found.groupBy("host", "vector", "pages").agg(F.min("order").alias("a"), F.max("order").alias("b"), F.min(F.size("at")).alias("size")).where("a = b and size > 1")
    root = valid.groupBy("host").agg(F.max_by("vector", F.struct("pages", "size", "vector")).alias("root"))
    own = root.select("host", F.col("root").alias("vector"))
    gaps = found.join(own, ["host", "vector"]).select("host", "page", F.col("at").alias("root_at"))
    before = lambda place: F.size(F.filter("root_at", lambda r: r < place))
    nested = (found.join(valid.select("host", "vector"), ["host", "vector"]).join(gaps, ["host", "page"], "left").groupBy("host", "vector")
              .agg(F.bool_and(F.col("root_at").isNull() | (before(F.get("at", F.lit(0))) == before(F.element_at("at", -1)))).alias("nested")))
    template = nested.where("nested").select("host", "vector").unionByName(own).distinct()
    return often.join(template, ["host", "vector"]).select("host", "token")


def extract_text(pages: DataFrame, support: float = 0.5) -> DataFrame:
    """``pages`` with ``text``: the main text, its blocks joined by an empty line.

    Needs url and html.  If a page marks its article, all blocks within it count and no others; else
    those in the slots of the host's template do.  Blocks of navigation, adverts, notices and comments never
    count.  Null or empty html gives an empty text.  Repeated rows are extracted alike.  Columns of the name ``text`` are replaced; all others
    pass through.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)
    kept = [c for c in pages.columns if c not in ("html", "text")]
    cut = pages.select(*[F.col(c) for c in kept], host.alias("_host"), F.arrow_udf(_blocks, BLOCKS)("html").alias("_blocks"))
    cut = stored(cut, "page-blocks")
    found = stored(templates(cut.select(F.col("_host").alias("host"), F.col("_blocks").alias("blocks")), support), "templates")
    # A host's template is a small part of one page; all of a host's tokens go to each of its pages.
    by_host = found.groupBy("host").agg(F.collect_set("token").alias("_template"))
    joined = cut.join(by_host, cut["_host"] == by_host["host"], "left").drop("host") if "host" not in kept else cut.join(
        by_host.withColumnRenamed("host", "_of"), F.col("_host") == F.col("_of"), "left").drop("_of")
    marked = F.exists("_blocks", lambda b: b["main"] & ~b["around"])
    none = F.array().cast("array<bigint>")
    own = joined.withColumn("_marked", marked).withColumn("_template", F.coalesce("_template", none))
    repeated = lambda b: F.array_contains("_template", F.xxhash64(b["path"], b["text"]))
    content = F.filter("_blocks", lambda b: ~b["around"] & (b["main"] | ~F.col("_marked") & ~repeated(b)))
    return own.select(*kept, F.concat_ws("\n\n", F.transform(content, lambda b: b["text"])).alias("text"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
