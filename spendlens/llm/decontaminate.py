"""Find and remove benchmark passages in training documents.

The benchmark's windows of consecutive words form a hash set that is broadcast to the scan of the
documents.  A document window whose hash is in the set is compared word by word before it counts.
The set is cut into slices of at most ``slice_windows`` windows, and the documents are scanned
against one slice after the other within the same stage, so a larger benchmark takes more time,
not more memory for each broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, ship_package
from ..sources.tables import read_table
from .words import ALNUM, hash_windows, split_words, texts_of

HITS = "struct<n_words: long, places: array<struct<first: long, last: long>>, items: array<long>>"


def phrase(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The lower-cased words at these places, joined by single spaces."""
    return b" ".join(text[a:b] for a, b in zip(starts.tolist(), ends.tolist())).lower()


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Windows of the benchmark texts: hash, size, the words and the item; repeats once per item.

    An item with fewer words than ``window`` is one window; one without words has none.
    """
    ship_package(benchmark.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), texts_of(batch.column("text"))):
                hashes, starts, ends = split_words(text, ALNUM)
                size = min(window, len(hashes))
                if size:
                    found = hash_windows(hashes, size).view(np.int64)
                    for k in range(0, len(found), 10_000):
                        part = found[k:k + 10_000]
                        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([size] * len(part)), pa.array([item] * len(part), pa.int64()),
                                                          pa.array([phrase(text, starts[i:i + size], ends[i:i + size]) for i in range(k, k + len(part))])],
                                                         names=["hash", "size", "item_id", "words"])

    return benchmark.select("item_id", "text").mapInArrow(cut, "hash long, size long, item_id long, words binary").distinct()


class WindowSet:
    """Benchmark windows of one slice, searched by hash and confirmed by their words."""

    def __init__(self, rows):
        self.items: dict[tuple[int, bytes], list[int]] = {}
        by_size: dict[int, list[int]] = {}
        for r in rows:
            self.items.setdefault((r["size"], bytes(r["words"])), []).append(r["item_id"])
            by_size.setdefault(r["size"], []).append(r["hash"])
        self.hashes = {size: np.unique(np.array(h, np.int64).view(np.uint64)) for size, h in by_size.items()}

    def find(self, text: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Word intervals (first, last; joined where they meet) covered by windows, and the items."""
        places, items = [], set()
        for size, known in self.hashes.items():
            windows = hash_windows(hashes, size)
            at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            for k in np.flatnonzero(known[at] == windows).tolist():
                found = self.items.get((size, phrase(text, starts[k:k + size], ends[k:k + size])))
                if found:
                    places.append((k, k + size - 1))
                    items.update(found)
        return join_places(places), items


def join_places(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, last in sorted(places):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [tuple(x) for x in out]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, slice_windows: int = 2_000_000) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: n_words, the word intervals hit and the items found.

    Needs a column ``text``; all other columns pass through.  A null or empty text has no words.
    Null item ids are reported as null.  An empty benchmark hits nothing.  A column of the name
    ``benchmark_hits`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    windows = benchmark_windows(benchmark, window).checkpoint()
    n_slices = max(1, -(-windows.count() // slice_windows))
    out = docs.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for k in range(n_slices):
        rows = windows.where(F.pmod("hash", F.lit(n_slices)) == k).collect()  # at most about slice_windows rows
        known = spark.sparkContext.broadcast(WindowSet(rows))

        out = out.withColumn("benchmark_hits", F.arrow_udf(_scanner(known), HITS)("text", "benchmark_hits"))
    return out


def _scanner(known):
    """The Arrow function that adds the hits of one broadcast slice to those found before."""

    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for text, old in zip(texts_of(texts), before):
            hashes, starts, ends = split_words(text, ALNUM)
            places, items = known.value.find(text, hashes, starts, ends)
            if old.is_valid:
                earlier = old.as_py()
                places = join_places(places + [(p["first"], p["last"]) for p in earlier["places"]])
                items.update(earlier["items"])
            found.append({"n_words": len(hashes), "places": [{"first": a, "last": b} for a, b in places],
                          "items": sorted(items, key=lambda i: (i is not None, i))})
        return pa.array(found, before.type)

    return scan


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = 10) -> DataFrame:
    """Remove benchmark passages: whole ``documents`` that hold any, or only the ``spans`` themselves.

    With ``spans`` each passage, from its first word to its last, is replaced by one space.  Clean
    documents stay as they are; columns are those of ``docs``.
    """
    found = find_benchmark(docs, benchmark, window)
    if remove == "documents":
        return found.where(F.size("benchmark_hits.places") == 0).select(*docs.columns)
    if remove != "spans":
        raise ValueError("remove is 'documents' or 'spans'")

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([text.as_py() if not spans else cut_words(text.as_py(), spans)
                         for text, spans in zip(texts, places.to_pylist())], texts.type)

    kept = found.withColumn("text", F.arrow_udf(cut, "string")("text", "benchmark_hits.places"))
    return kept.select(*docs.columns)


def cut_words(text: str, spans: list[dict]) -> str:
    """``text`` without the words of the intervals ``spans`` and what stands between them."""
    import re

    words = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]
    out, at = [], 0
    for s in spans:
        out.append(text[at:words[s["first"]][0]])
        at = words[s["last"]][1]
    return " ".join([*out, text[at:]])


def summarize_hits(found: DataFrame) -> DataFrame:
    """Per document: words, words hit, benchmark items found and a digest of their ids."""
    hits = F.col("benchmark_hits")
    n_hit = F.aggregate(hits["places"], F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1)
    ids = F.array_sort(F.transform(hits["items"], lambda i: i.cast("string")))
    return found.select("doc_id", hits["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return summarize_hits(find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
