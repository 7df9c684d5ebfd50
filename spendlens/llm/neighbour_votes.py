"""Quality of documents by a vote of their nearest labelled neighbours.

A document is described by how it is written, not by what it is about: by the pairs of neighbouring
character kinds (small letter, capital, digit, white space, each punctuation mark) and by repeated
words.  These terms are weighted by rarity and reduced to a few latent dimensions in which labelled
documents with similar make-up lie close together.  The labelled vectors are few and are sent to all tasks,
which compare every document with all of them, block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .storage import stored
from .words import ALNUM, split_words, texts_of

_PUNCTUATION = np.array([c for c in range(33, 127) if not chr(c).isalnum()])
# Kinds: 0 small letters and non-ASCII bytes, 1 capitals, 2 digits, 3 control characters, 4 space, 5 line feed, then each mark.
_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[48:58], _KIND[:32], _KIND[32], _KIND[10] = 1, 2, 3, 4, 5
_KIND[_PUNCTUATION] = 6 + np.arange(len(_PUNCTUATION))
KINDS = 6 + len(_PUNCTUATION)
TERMS = KINDS * KINDS + 2


def count_terms(text: bytes) -> np.ndarray:
    """How often each pair of kinds occurs, how many words equal the one before, and how many occurred before."""
    kinds, words = _KIND[np.frombuffer(text, np.uint8)], split_words(text, ALNUM)[0]
    counts = np.zeros(TERMS, np.float32)
    counts[:-2] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    counts[-2:] = (words[1:] == words[:-1]).sum(), len(words) - len(np.unique(words))
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


@dataclass
class NeighbourVotes:
    """Labelled documents in the latent space, and how to bring others there."""

    rarity: np.ndarray
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length one
    labels: np.ndarray
    neighbours: int = 15

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Documents in the latent space, at length one; those without any term at zero."""
        return _unit(_unit(np.log1p(counts) * self.rarity) @ self.axes)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, each weighted by its cosine to the fourth power.

        All documents as near as the last neighbour vote too.  Without a similar document the share among
        all labelled ones is returned.
        """
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), prior)
        cosines = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        last = np.partition(cosines, len(self.labels) - k, axis=1)[:, len(self.labels) - k]
        weights = np.where(cosines >= last[:, None] - 1e-6, np.square(np.square(np.maximum(cosines, 0))), 0).astype(np.float64)
        return (weights @ self.labels + 1e-6 * prior) / (weights.sum(axis=1) + 1e-6)


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, dimensions: int = 64) -> NeighbourVotes:
    """Learn from the texts of ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    At most ``most_rows`` labelled documents, drawn by a hash of their id, are used; this bounds what the
    driver holds and what is sent to the tasks.  Of several labels of a document the larger counts.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def describe(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts_of(texts):
            counts = count_terms(t)
            some = np.flatnonzero(counts)
            out.append(np.concatenate([some.astype(np.float32), counts[some]]).tobytes())
        return pa.array(out, pa.binary())

    # Rows of one id that stand in ``docs`` several times could exceed the bound, so one text is taken.
    one = texts.groupBy("doc_id").agg(F.min(F.struct("quality", "text")).alias("r")).select("doc_id", "r.*")
    rows = stored(one.select("doc_id", "quality", F.arrow_udf(describe, "binary")("text").alias("terms")), "labelled-terms").orderBy("doc_id").toArrow()
    counts = np.zeros((rows.num_rows, TERMS), np.float32)
    for row, terms in zip(counts, rows["terms"].to_pylist()):
        places, values = np.frombuffer(terms, np.float32).reshape(2, -1)
        row[places.astype(np.int64)] = values
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    model = NeighbourVotes(rarity, np.eye(TERMS, dtype=np.float32), np.empty((0, dimensions), np.float32), np.empty(0))
    if len(counts):
        weighted = _unit(np.log1p(counts) * rarity)
        model.axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))[1][:, ::-1][:, :dimensions].astype(np.float32)
        model.vectors, model.labels = model.place(counts), rows["quality"].to_numpy().astype(np.float64)
    return model


def score_quality(docs: DataFrame, model: NeighbourVotes, block: int = 256) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; a null text counts as empty."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for at in range(0, len(texts), block):
            out.append(sent.value.vote(np.stack([count_terms(t) for t in texts_of(texts[at:at + block])])))
        return pa.array(np.concatenate(out), pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def judge_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, folds: int = 5) -> DataFrame:
    """``docs`` (doc_id, text) with ``held_out``, ``score`` and ``predicted``, 1 from ``least`` on.

    One in ``folds`` ids, by CRC-32 of the id as text, is held out: its label is never learned.  A null id is
    held out as well.  Without any label every score is 0.5.  Repeated rows are each scored; columns of the names
    added are replaced.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))
    model = fit(docs, labels.where(~held_out))
    return score_quality(docs.withColumn("held_out", held_out), model).withColumn("predicted", (F.col("score") >= least).cast("int"))


def run_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, read_table(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")
