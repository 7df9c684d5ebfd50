"""Licences named in documents, found by ordered signature rules.

Each licence has several signatures, from a machine-readable identifier down to a mere mention.  A
rule is only tried on documents that hold its keyword.  Where one detection lies within another of
higher priority, only the outer one counts, so the "general public license" inside an Affero notice
does not report a second licence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .places import with_places
from .storage import stored

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases always reported, with their label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Licences: label, keyword that every signature with its name contains (? is a space or hyphen), name
# pattern, SPDX identifier pattern.
LICENSES = [
    ("apache", "apache", r"apache (?:software )?licen[cs]e", r"apache-[\d.]+"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", None),
    ("gpl", "gpl", r"(?:gnu )?gpl", r"gpl-[\d.]+(?:-only|-or-later|\+)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e", None),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[cs]e", None),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", r"lgpl-[\d.]+(?:-only|-or-later|\+)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", None),
    ("agpl", "agpl", r"(?:gnu )?agpl", r"agpl-[\d.]+(?:-only|-or-later)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", None),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", r"gfdl-[\d.]+"),
    ("mit", "mit licen", r"mit licen[cs]e", r"mit"),
    ("mit", "expat", r"expat licen[cs]e", None),
    ("bsd", "bsd", r"(?:new |simplified |modified |[234]-clause )?bsd licen[cs]e", r"bsd-[234]-clause"),
    ("isc", "isc licen", r"isc licen[cs]e", r"isc"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e", None),
    ("mpl", "mpl", r"mpl", r"mpl-[\d.]+"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e", None),
    ("epl", "epl-", r"epl-[\d.]+", r"epl-[\d.]+"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", None),
    ("cddl", "cddl", r"cddl", r"cddl-[\d.]+"),
    ("cpl", "common public", r"common public licen[cs]e", r"cpl-[\d.]+"),
    ("eupl", "european union public", r"european union public licen[cs]e", None),
    ("eupl", "eupl", r"eupl", r"eupl-[\d.]+"),
    ("artistic", "artistic", r"artistic licen[cs]e", r"artistic-[\d.]+"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", r"zlib"),
    ("boost", "boost", r"boost software licen[cs]e", r"bsl-[\d.]+"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("psf", "python software", r"python software foundation licen[cs]e", r"psf-[\d.]+"),
    ("php", "php licen", r"php licen[cs]e", r"php-[\d.]+"),
    ("ofl", "open font", r"sil open font licen[cs]e", r"ofl-[\d.]+"),
    ("odbl", "open database", r"open database licen[cs]e", r"odbl-[\d.]+"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", r"ms-pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", r"ms-rl"),
    ("openssl", "openssl", r"openssl licen[cs]e", r"openssl"),
    ("cc0", "cc0", r"cc0", r"cc0-[\d.]+"),
    ("cc-by", "creative commons attribution", r"creative commons attribution(?: licen[cs]e)?", None),
    ("cc-by", "cc?by", r"cc[ -]by", r"cc-by-[\d.]+"),
    ("cc-by-sa", "sharealike", r"creative commons attribution[ -]sharealike", None),
    ("cc-by-sa", "by?sa", r"cc[ -]by[ -]sa", r"cc-by-sa-[\d.]+"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution[ -]noncommercial", None),
    ("cc-by-nc", "by?nc", r"cc[ -]by[ -]nc", r"cc-by-nc-[\d.]+"),
    ("cc-by-nd", "by?nd", r"cc[ -]by[ -]nd", r"cc-by-nd-[\d.]+"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in) the public domain", None),
    ("proprietary", "all rights reserved", r"all rights reserved", None),
]

# What every signature contains some of; texts without it are passed over in one reading.
HINT = r"(?i)licen[cs]e|gpl|mpl|gfdl|cddl|eupl|wtfpl|epl-|cc[\s-]+by|cc0|creative\s+commons|public\s+domain|rights\s+reserved"

# Signature forms: priority (1 first), certainty, pattern around a licence's name or identifier.
FORMS = [
    (1, 1.0, "id", r"spdx-license-identifier: ?{}"),
    (2, 0.95, "name", r"(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{}(?:,? (?:version |v)?\d+(?:\.\d+)*)?"),
    (2, 0.9, "name", r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms of (?:the )?)?{}"),
    (2, 0.9, "name", r"licen[cs]e: ?{}"),
    (3, 0.8, "name", r"{},? (?:version |v)\d+(?:\.\d+)*(?: or (?:any )?later(?: version)?)?"),
    (3, 0.7, "name", r"(?:copy|text|terms|conditions) of (?:the )?{}"),
    (4, 0.5, "name", r"{}"),
]


def signatures() -> list[tuple[str, int, float, str, str]]:
    """All rules: keyword, priority, certainty, label and regular expression.

    A space in a pattern stands for any white space.
    """
    rules = []
    for label, keyword, name, spdx in LICENSES:
        for priority, certainty, of, form in FORMS:
            if subject := (spdx if of == "id" else name):
                body = form.format(f"(?:{subject})").replace(" ?", r"\s*").replace(" ", r"\s+").replace(r"[\s+-]", r"[\s-]+")
                key = "spdx-license-identifier" if of == "id" else keyword
                rules.append((key, priority, certainty, label, f"(?i)(?<!{WORD}){body}(?!{WORD})"))
    return rules


def _n_words(text):
    return F.size(F.array_remove(F.split(text, NO_WORD + "+"), ""))


def phrase_places(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word and the labels of :data:`PHRASES`.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lower-cased.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    form = lambda phrase: phrase.replace(" ", NO_WORD + "+")
    whole = lambda inner: f"(?i)(?<!{WORD})(?:{inner})(?!{WORD})"
    every = F.lit(whole("|".join(map(form, PHRASES))))
    hit = docs.withColumn("_phrases", F.regexp_extract_all(text, every, F.lit(0)))
    some = F.size("_phrases") > 0
    hit = hit.withColumn("_between", F.when(some, F.split(text, every, -1))).withColumn("n_words", _n_words(text).cast("long"))
    last = F.col("n_words") - _n_words(F.element_at("_between", -1)) - _n_words(F.element_at("_phrases", -1))
    has = lambda phrase: F.exists("_phrases", lambda p: p.rlike(whole(form(phrase))))
    labels = F.array_compact(F.array(*[F.when(has(phrase), label) for phrase, label in PHRASES.items()]))
    return hit.withColumns({
        "n_base": F.size("_phrases").cast("long"), "first_word": F.when(some, _n_words(F.get("_between", F.lit(0)))).cast("long"),
        "last_word": F.when(some, last).cast("long"), "base": labels}).drop("_phrases", "_between")


def detections(docs: DataFrame) -> DataFrame:
    """Licence detections that no detection of higher priority contains.

    Returns doc_id, label, certainty, start and end, in characters.  Null texts have none.
    """
    spark = docs.sparkSession
    rules = spark.createDataFrame(signatures(), "keyword string, priority int, certainty double, label string, pattern string")
    keywords = sorted({r[0] for r in signatures()})
    docs = docs.where(F.col("text").rlike(HINT))
    # Rules accept any run of white space between words, so each run becomes one space for the keywords.
    spaced = F.regexp_replace(F.translate("text", "\n\t\r\f\v-", " " * 6), " {2,}", " ")
    # As an exploded value, the lower-cased text is made once and not again for every keyword.
    plain = docs.select("doc_id", "text", F.explode(F.array(F.lower(spaced))).alias("_plain"))
    held = [F.when(F.contains("_plain", F.lit(k.replace("-", " ").replace("?", " "))), k) for k in keywords]
    gated = plain.withColumn("_keys", F.array_compact(F.array(*held))).drop("_plain")
    # The rules are a fixed list of a few hundred, so they are sent to every task.
    tried = gated.where(F.size("_keys") > 0).withColumn("keyword", F.explode("_keys")).join(F.broadcast(rules), "keyword")
    found = with_places(tried.where(F.rlike("text", "pattern")), "places", F.col("text"), F.col("pattern"))
    one = found.select("doc_id", "priority", "certainty", "label", F.explode("places").alias("p")).select(
        "doc_id", "priority", "certainty", "label", "p.start", "p.end").distinct()
    # Whatever contains a detection stands before it in this order.
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "priority", "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("priority") <= p, F.col("end"))).over(before).alias(f"_{p}") for p in (1, 2, 3)]
    ranked = one.select("*", *reach)
    inside = F.lit(False)
    for p in (1, 2, 3):
        inside |= (F.col("priority") > p) & F.coalesce(F.col(f"_{p}") >= F.col("end"), F.lit(False))
    return ranked.where(~inside).select("doc_id", "label", "certainty", "start", "end")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: phrase counts and places, all labels and a score from 0 to 1.

    The score is the certainty of the surest detection.  Null and empty texts have no words and no
    labels.  ``doc_id`` identifies a document; repeated rows of one id share their labels.
    """
    base = stored(phrase_places(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base"), "license-phrases")
    more = detections(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("certainty").alias("certainty"))
    joined = base.join(more, "doc_id", "left")
    every = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    least = F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", F.array_sort("base")).alias("base_labels"),
                         F.concat_ws(",", every).alias("labels"), F.greatest(least, F.coalesce("certainty", F.lit(0.0))).alias("score"))


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
