"""Mix documents so that the tokens of each domain match target weights, without hard labels.

A classifier fitted on labelled documents gives each document its probabilities of belonging to
each domain.  Each document then gets a rate, the number of times it is expected to appear, such
that the expected tokens per domain match the targets, while rates stay near one.  That is a least-squares problem with one unknown per document; it is solved by projected
gradient steps, each of which sums one small vector over the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .storage import stored
from .words import ALNUM, split_words, texts_of

# The domains that the labels tell apart, with their share of the tokens wanted in the mixture.
TARGETS = {"clean": 0.985, "low": 0.01, "toxic": 0.005}


def label_domains(labels: DataFrame) -> DataFrame:
    """One domain per labelled document: toxic before low quality; rows without a label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "clean")
    return labels.groupBy("doc_id").agg(F.max(domain).alias("domain")).where("domain is not null and doc_id is not null")


@dataclass
class Classifier:
    """Softmax regression on the presence of selected words and a few figures of style."""

    domains: list[str]
    words: np.ndarray  # sorted hashes
    weights: np.ndarray  # (words + style + 1) x domains

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Places of the selected words present, the style figures and the number of words."""
        hashes = split_words(text, ALNUM)[0]
        known = np.unique(hashes)
        at = np.minimum(np.searchsorted(self.words, known), max(0, len(self.words) - 1))
        present = at[self.words[at] == known] if len(self.words) else at[:0]
        return present, style(text, len(hashes), len(known)), len(hashes)

    def predict(self, text: bytes) -> tuple[np.ndarray, int]:
        present, figures, n = self.features(text)
        k = len(self.words)
        z = self.weights[present].sum(axis=0) + figures @ self.weights[k:-1] + self.weights[-1]
        e = np.exp(z - z.max())
        return e / e.sum(), n


def style(text: bytes, n_words: int, n_distinct: int) -> np.ndarray:
    """Shares of symbols, of capitals and of repeated words."""
    data = np.frombuffer(text, np.uint8)
    size = max(1, len(data))
    counts = np.bincount(data, minlength=128)
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return np.array([marks / size, counts[65:91].sum() / size, 1 - n_distinct / max(1, n_words)]) * 10


def _distinct(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(split_words(t, ALNUM)[0]).view(np.int64) for t in texts_of(texts)], pa.list_(pa.int64()))


def fit(docs: DataFrame, domains: DataFrame, most_rows: int = 20_000, most_words: int = 2_000) -> Classifier:
    """Fit on at most about ``most_rows`` labelled documents, drawn by a hash of their id.

    Words are selected whose presence differs between one domain and the rest by over five standard
    deviations.  ``most_rows`` bounds what the driver holds while fitting.
    """
    ship_package(docs.sparkSession)
    total = domains.count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most_rows / max(1, total)))
    rows = stored(docs.select("doc_id", "text").join(domains.where(drawn), "doc_id").select("text", "domain"), "training-rows")
    sizes = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    names = sorted(sizes)
    if not names:
        return Classifier(["unknown"], np.empty(0, np.uint64), np.zeros((4, 1)))
    n = sum(sizes.values())
    counted = rows.select("domain", F.explode(F.arrow_udf(_distinct, "array<long>")("text")).alias("word"))
    table = counted.groupBy("word").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(names)])
    every = sum((F.col(f"n{k}") for k in range(len(names))), F.lit(0))
    scores = [(F.col(f"n{k}") - every * sizes[d] / n) / F.sqrt(every * sizes[d] / n * (1 - sizes[d] / n) + 0.5) for k, d in enumerate(names)]
    strongest = F.greatest(F.lit(0.0), *scores)
    chosen = table.where(every >= 5).select("word", strongest.alias("z")).where("z > 5").orderBy(F.desc("z"), "word").limit(most_words).collect()
    words = np.sort(np.array([r["word"] for r in chosen], np.int64).view(np.uint64))
    model = Classifier(names, words, np.zeros((len(words) + 4, len(names))))

    def encode(texts: pa.Array) -> pa.Array:
        found = [model.features(t) for t in texts_of(texts)]
        return pa.array([{"present": p.tolist(), "style": s.tolist()} for p, s, _ in found])

    encoded = rows.select("domain", F.arrow_udf(encode, "struct<present: array<long>, style: array<double>>")("text").alias("f")).toPandas()
    x = np.zeros((len(encoded), len(words) + 4), np.float32)
    for i, f in enumerate(encoded["f"]):
        x[i, np.asarray(f["present"], np.int64)] = 1
        x[i, len(words):-1] = f["style"]
    x[:, -1] = 1
    y = (encoded["domain"].to_numpy()[:, None] == np.array(names)[None, :]).astype(np.float32)
    model.weights = _softmax_fit(x, y)
    return model


def _softmax_fit(x: np.ndarray, y: np.ndarray, steps: int = 400, decay: float = 1e-5) -> np.ndarray:
    """Softmax regression by Adam on all rows at once."""
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        g = x.T @ (p - y) / len(x) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w.astype(np.float64)


def _scorer(model):
    def score(texts: pa.Array) -> pa.Array:
        found = [model.value.predict(t) for t in texts_of(texts)]
        return pa.array([{"posterior": p.tolist(), "n_words": n} for p, n in found], pa.struct([("posterior", pa.list_(pa.float64())), ("n_words", pa.int64())]))

    return score


def posteriors(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``membership``: its domain probabilities, in the model's order, and its words."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("membership", F.arrow_udf(_scorer(sent), "struct<posterior: array<double>, n_words: long>")("text"))


def rate(history: list[np.ndarray], repeat: bool = True) -> Column:
    """A document's rate after the gradient steps so far, from its expected tokens per domain.

    The rate starts at one; each step moves it against the gradient, but not below zero and, without
    ``repeat``, not above one.  The steps are the
    same few numbers for all documents, so no rate has to be stored between them.
    """
    if not history:
        return F.lit(1.0)
    steps = F.array(*[F.array(*[F.lit(float(v)) for v in g]) for g in history])
    slope = lambda g: F.aggregate(F.zip_with(F.col("membership.posterior"), g, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    return F.aggregate(steps, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - slope(g) if repeat else F.least(F.lit(1.0), r - slope(g))))


def solve_rates(scored: DataFrame, domains: list[str], targets: dict[str, float], repeat: bool = True,
                steps: int = 60) -> tuple[Column, dict]:
    """Rates whose expected tokens per domain match the targets, with the totals wanted and reached.

    The domain with the largest target keeps its tokens and thereby sets the total; of equal ones, the one that gives
    the smaller total.  The others are thinned out or, where they hold too little, repeated; without ``repeat`` such a
    domain keeps what it holds, so that targets are limits for domains that are not wanted.  Residuals
    are measured in the metric of the domains' own covariance, so a few steps suffice whatever the
    sizes of the domains.  Domains without a target get none; those without tokens cannot be had.
    """
    n, p = F.col("membership.n_words").cast("double"), F.col("membership.posterior")
    d = len(domains)
    each = lambda w: [F.coalesce(F.sum(w * n * p[i]), F.lit(0.0)) for i in range(d)]
    gram = lambda w: [F.coalesce(F.sum(F.when(w > 0, n * p[i] * p[j])), F.lit(0.0)) for i in range(d) for j in range(d)]
    ask = lambda w: np.array(scored.agg(*[c.alias(f"c{i}") for i, c in enumerate(each(w) + gram(w))]).first(), np.float64)
    found = ask(F.lit(1.0))
    weights = np.array([max(0.0, targets.get(x, 0.0)) for x in domains])
    open_ = (found[:d] > 0) & (weights > 0)
    if not open_.any():
        return F.lit(1.0), {"wanted": dict.fromkeys(domains, 0.0), "reached": dict(zip(domains, found[:d])), "steps": 0}
    main = min(np.flatnonzero(open_), key=lambda k: (-weights[k], found[k]))
    wanted = np.where(open_, weights / weights[main] * found[main], 0.0)
    wanted = wanted if repeat else np.minimum(wanted, found[:d])
    history: list[np.ndarray] = []
    gap, size = np.abs(found[:d] - wanted).sum(), 1.0
    while len(history) < steps and gap > 1e-3 * wanted.sum() and size > 0.01:
        # With a document's share as its direction, weighted by its tokens, a step in the metric of the documents
        # still in use solves the problem but for the bounds.  With an upper bound, a step that does not help is tried again, shorter.
        metric = np.linalg.pinv(found[d:].reshape(d, d) + np.eye(d) * 1e-9 * max(1.0, found[:d].sum()))
        tried = [*history, size * (metric @ (found[:d] - wanted))]
        then = ask(rate(tried, repeat))
        if repeat or np.abs(then[:d] - wanted).sum() < 0.98 * gap:
            history, found, gap, size = tried, then, np.abs(then[:d] - wanted).sum(), min(1.0, 2 * size)
        else:
            size /= 4
    return rate(history, repeat), {"wanted": dict(zip(domains, wanted)), "reached": dict(zip(domains, found[:d])), "steps": len(history)}


@dataclass
class Mixture:
    """How to mix documents: the classifier, each document's rate from its memberships, and the token totals."""

    model: Classifier
    rate: Column
    totals: dict
    memberships: DataFrame  # doc_id, membership

    def rated(self, scored: DataFrame) -> DataFrame:
        """Documents with ``membership``, their ``rate`` and ``copies``, the whole number of times to use them.

        ``copies`` is the rate rounded up or down by a hash of ``doc_id``, so its mean is the rate and runs agree.
        """
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
        return scored.withColumn("rate", self.rate).withColumn("copies", F.floor(F.col("rate") + draw))


def fit_mixture(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, repeat: bool = True) -> Mixture:
    """Find the rates at which the tokens of each domain match ``targets``, their shares of the mixture.

    Only ids and memberships are stored, not texts.  Without documents of two domains among the
    labelled ones all rates are one.
    """
    model = fit(docs, label_domains(labels))
    scored = stored(posteriors(docs.select("doc_id", "text"), model).select("doc_id", "membership"), "memberships")
    chosen, totals = solve_rates(scored, model.domains, TARGETS if targets is None else targets, repeat) if len(model.domains) > 1 else (F.lit(1.0), {})
    return Mixture(model, chosen, totals, scored)


def assign_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, repeat: bool = True) -> DataFrame:
    """``docs`` with ``membership``, ``rate`` and ``copies`` (:class:`Mixture`).

    A null or empty text has no tokens; its rate only follows its probabilities.  Columns of the names added are
    replaced.
    """
    mixture = fit_mixture(docs, labels, targets, repeat)
    return mixture.rated(posteriors(docs, mixture.model))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, repeat: bool = True) -> DataFrame:
    """The mixture: each document as many times as its rate says, with the columns of ``docs``."""
    drawn = assign_rates(docs, labels, targets, repeat).where("copies > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document, with the token totals wanted and reached by domain."""
    mixture = fit_mixture(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    totals = [F.create_map(*[F.lit(x) for pair in mixture.totals.get(kind, {}).items() for x in (pair[0], float(pair[1]))]).cast("map<string,double>").alias(kind)
              for kind in ("wanted", "reached")]
    return mixture.rated(mixture.memberships).select("doc_id", F.col("membership.n_words").alias("n_words"), F.col("membership.posterior").alias("posterior"), "rate", "copies", *totals)
