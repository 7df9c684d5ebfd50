"""Token totals of a mixture match the targets, at the rates of a plain least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import mixing


def scored(spark, posteriors, words):
    rows = [(i, (p.tolist(), int(n))) for i, (p, n) in enumerate(zip(posteriors, words))]
    return spark.createDataFrame(rows, "doc_id long, membership struct<posterior: array<double>, n_words: long>")


@pytest.mark.parametrize("targets", [(0.5, 0.5), (0.98, 0.02), (0.2, 0.8)])
def test_even_targets_over_an_uneven_corpus(spark, targets):
    rng = np.random.default_rng(5)
    first = np.where(rng.random(2000) < 0.9, rng.uniform(0.9, 1, 2000), rng.uniform(0, 0.1, 2000))
    p, n = np.column_stack([first, 1 - first]), rng.integers(1, 300, 2000)
    table = scored(spark, p, n)
    chosen, totals = mixing.solve_rates(table, ["a", "b"], dict(zip("ab", targets)))
    rates = np.array([r[0] for r in table.orderBy("doc_id").select(chosen.cast("double")).collect()])
    reached = (rates * n) @ p
    assert rates.min() >= 0 and reached / reached.sum() == pytest.approx(targets, abs=2e-3)
    assert list(totals["reached"].values()) == pytest.approx(reached) and list(totals["wanted"].values()) == pytest.approx(reached, rel=0.1)
    if rates.min() > 0:  # then the bound plays no part, and the solution nearest to one is known
        wanted = np.array(list(totals["wanted"].values()))
        plain = 1 + p @ np.linalg.solve((p * n[:, None]).T @ p, wanted - n @ p)
        assert rates == pytest.approx(plain, abs=0.02)


def test_a_corpus_without_what_is_wanted(spark):
    table = scored(spark, np.array([[1.0, 0.0]] * 5), [10] * 5)
    chosen, totals = mixing.solve_rates(table, ["a", "b"], {"b": 1.0})
    assert {r[0] for r in table.select(F.lit(1.0) * chosen).collect()} == {1.0} and totals["steps"] == 0
    assert mixing.solve_rates(table.limit(0), ["a", "b"], {"a": 1.0})[1]["steps"] == 0


def test_without_repeats_scarce_domains_keep_what_they_hold(spark):
    p = np.array([[0.999, 0.001, 0.0]] * 80 + [[0.02, 0.0, 0.98]] * 20)
    table = scored(spark, p, [10] * 100)
    chosen, totals = mixing.solve_rates(table, ["clean", "low", "toxic"], {"clean": 0.9, "low": 0.05, "toxic": 0.05}, repeat=False)
    rates = np.array([r[0] for r in table.orderBy("doc_id").select(chosen.cast("double")).collect()])
    assert rates[:80].min() > 0.99 and rates.max() <= 1 and rates[80:] == pytest.approx(0.05 / 0.9 * 800 / 196, abs=0.02)
