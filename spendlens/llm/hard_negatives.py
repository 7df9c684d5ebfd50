"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The candidates are dealt into pieces of bounded size, each with its own cover tree.  Queries are packed into
blocks, and each block meets each piece in some task; only the first few rows of a piece travel on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .cover_tree import CoverTree, Searches
from .storage import stored
from .vectors import is_finite, matrix, whole_numbers

PIECE, BLOCK = 8192, 1024


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``size`` rows; the last one may hold fewer."""
    held, n = [], 0
    for b in batches:
        while b.num_rows:
            held.append(b.slice(0, size - n))
            n, b = n + held[-1].num_rows, b.slice(size - n)
            if n == size:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _trees(rows: DataFrame, pieces: int, width: int) -> DataFrame:
    """The rows (id, label, vector) in ``pieces`` parts of equal size, each as trees of up to ``PIECE`` rows."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _cut(batches, PIECE):
            tree = CoverTree(matrix(t["vector"].combine_chunks(), width), t["id"].to_numpy(), t["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([pickle.dumps(tree)], pa.binary())], names=["piece", "tree"])

    return stored(rows.repartition(pieces).mapInArrow(build, "piece int, tree binary"), "cover-trees")


def _search(queries: DataFrame, trees: DataFrame, pieces: int, width: int, k: int, same_label: bool) -> DataFrame:
    """For each query (id, about, label, vector, low, high) its first ``k`` rows: id, about, found, score, rank.

    ``about`` tells apart the queries of one id.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _cut(batches, BLOCK):
            plain = {c: t[c].to_numpy() for c in ("id", "about", "label", "low", "high")}
            block = pickle.dumps(plain | {"vector": matrix(t["vector"].combine_chunks(), width)})
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block, tree in zip(b.column("block"), b.column("tree")):
                q = pickle.loads(block.as_py())
                wanted = Searches(q["vector"], q["id"], q["label"], q["low"], q["high"], same_label, k)
                at, found, scores = pickle.loads(tree.as_py()).search(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (q["id"][at], q["about"][at], found, scores)], names=["id", "about", "found", "score"])

    blocks = queries.mapInArrow(pack, "block binary").withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    found = blocks.join(trees, "piece").select("block", "tree").mapInArrow(search, "id long, about long, found long, score long")
    ranked = Window.partitionBy("id", "about").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                        scale: int = 256) -> DataFrame:
    """Hard negatives of ``rows`` (id, label, vector) for the rows where ``anchors`` holds.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two such
    vectors.  Each anchor's positives are the first ``positives`` other rows of its label by score, ties by the
    smaller id.  For each positive the first ``negatives`` rows of other labels follow whose score is
    between ``least`` and ``most`` percent of the positive's: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows with a null id, label or vector, or with a null, NaN or infinite component take no part.  Of
    rows with equal ids one counts, that with the least label and vector.  Shorter vectors count as filled
    up with zeros.  Scores are exact up to 2**53.  No candidates, or none in a window, give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    one = usable.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole_numbers(F.col("vector"), scale).alias("vector"))).alias("r"))
    kept = stored(one.select(F.col("id").cast("long").alias("id"), "r.label", "r.vector"), "negative-candidates")
    n, width = kept.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    pieces = max(1, -(-n // PIECE))
    trees = _trees(kept, pieces, max(1, width))
    chosen = kept.where(anchors)
    every = chosen.select("id", F.lit(0).cast("long").alias("about"), "label", "vector", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    best = stored(_search(every, trees, pieces, max(1, width), positives, True).select("id", F.col("found").alias("about"), "score"), "positives")
    windows = best.join(chosen, "id").select("id", "about", "label", "vector", F.ceil(F.col("score") * least / 100).cast("double").alias("low"),
                                             F.floor(F.col("score") * most / 100).cast("double").alias("high")).where("low <= high")
    found = _search(windows, trees, pieces, max(1, width), negatives, False)
    scored = best.select("id", "about", F.col("score").alias("positive_score"))
    return found.join(scored, ["id", "about"]).select(
        F.col("id").alias("anchor_id"), F.col("about").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
