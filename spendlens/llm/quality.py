"""Quality rules with thresholds that each language and source sets for itself.

Every document is measured in one pass of built-in functions.  For each measure, language and
source a quantile sketch is built; sketches merge, so a source with few documents borrows those of
its whole language, and new batches of documents can be added to stored sketches.  A document is
rejected if a measure lies far outside the usual spread of its own group, or by the fixed base
rules (too short, or mostly repeated three-word runs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored

SPACE = r"[\x20\x09-\x0D]+"

# Measures judged by adaptive thresholds, all shares from 0 to 1 where high is bad: the rank up to which
# a group's documents count as usual, and the spread assumed where they are all equal up to it.
# Repetition is rare, so its ranks are high: below them most groups have none.
MEASURES = {"mark_share": (0.8, 0.02), "symbol_share": (0.8, 0.01), "dup_line_share": (0.95, 0.1), "repeat_share": (0.9, 0.08)}


def repeated_words(windows: Column, ordered: Column) -> Column:
    """Words covered by three-word windows that occur more than once.

    ``windows`` are window hashes in text order; ``ordered`` is null if none repeats, else the
    structs (h, i) of hash and position, sorted.
    """
    same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
    repeats = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
    starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end"))
    return F.coalesce(F.aggregate(starts, none, step, lambda a: a["n"]), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``quality``: counts of the whole text and the shares judged.

    A null or empty text has no words and all counts and shares are 0.  Repeated rows are measured
    alike.  A column named ``quality`` is replaced; all others pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    n = F.size("_words")
    at = lambda i: F.get(F.col("_words"), i)
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2))))
    hashed = split.withColumn("_windows", windows)
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    hashed = hashed.withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(pairs)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = hashed.select(
        *docs.columns, n.cast("long").alias("_n"), F.length(F.array_join("_words", "")).cast("long").alias("_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("_symbols"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", "")).cast("long").alias("_marks"),
        lines.alias("_lines"), repeated_words(F.col("_windows"), F.col("_ordered")).cast("long").alias("_repeat"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), b), F.lit(0.0))
    dup = (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
    measured = counted.withColumn("_dup", dup).withColumn("_n_lines", F.size("_lines"))
    return measured.withColumn("quality", F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        F.col("_dup").alias("n_dup_lines"), F.col("_repeat").alias("n_repeat_words"),
        share("_marks", F.col("_chars")).alias("mark_share"), share("_symbols", F.col("_chars")).alias("symbol_share"),
        share("_dup", F.col("_n_lines")).alias("dup_line_share"), share("_repeat", F.col("_n")).alias("repeat_share"),
    )).drop("_n", "_chars", "_symbols", "_marks", "_lines", "_repeat", "_dup", "_n_lines")


def sketches(measured: DataFrame) -> DataFrame:
    """One mergeable quantile sketch per language, source and measure, over all documents with words."""
    return measured.where("quality.n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(f"quality.{m}").alias(m) for m in MEASURES])


def thresholds(groups: DataFrame, spread: float = 8.0, least: int = 200) -> DataFrame:
    """The highest accepted value of each measure per language and source, from their sketches.

    It is the median plus ``spread`` times the distance from the median to the measure's upper rank, both
    read off the group's own sketch.  Groups of
    under ``least`` documents use the merged sketch of their language, and languages of under
    ``least`` documents the merged sketch of all.
    """
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("n_lang"), *[x.alias(f"{m}_lang") for x, m in zip(merged, MEASURES)])
    whole = groups.agg(*[x.alias(f"{m}_all") for x, m in zip(merged, MEASURES)])
    joined = groups.join(by_lang.crossJoin(F.broadcast(whole)).withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))

    def limit(m: str, rank: float, none: float) -> Column:
        sketch = F.when(F.col("n") >= least, F.col(m)).when(F.col("n_lang") >= least, F.col(f"{m}_lang")).otherwise(F.col(f"{m}_all"))
        q = lambda r: F.kll_sketch_get_quantile_double(sketch, F.lit(r))
        own = q(rank) - q(0.5)
        return (q(0.5) + spread * F.when(own > 0, own).otherwise(none)).alias(f"most_{m}")

    return joined.select("lang", "source", *[limit(m, *usual) for m, usual in MEASURES.items()])


def judge(measured: DataFrame) -> DataFrame:
    """Measured documents with ``base_failed`` and ``kept``.

    ``measured`` is stored first, as it is read for the sketches and again for the verdicts.
    Languages and sources may be null; null is a group like any other.  Columns of the names added
    are replaced.  An empty table gives an empty result.
    """
    measured = stored(measured.drop("base_failed", "kept"), "quality")
    limits = stored(thresholds(sketches(measured)), "quality-limits")
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    n, repeats = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    base = (n < 50) | (100 * repeats > 50 * n)
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(F.col(f"quality.{m}") <= F.col(f"most_{m}"), F.lit(True))
    return measured.join(limits, same, "left").select(*measured.columns, base.alias("base_failed"), (~base & usual).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    return judge(measure(docs)).where("kept").select(*docs.columns)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    measured = measure(read_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "quality")
    counts = [f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge(measured).select("doc_id", *counts, "base_failed", "kept")
