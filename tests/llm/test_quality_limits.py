"""Quality thresholds follow the documents of each group; all counts equal a plain recount."""

import re
from collections import Counter

import numpy as np

from spendlens.llm import quality
from tests.llm.test_corpus import DOCS, prose


def test_each_group_sets_its_own_limits(spark):
    rng = np.random.default_rng(8)
    marks = lambda seed, share: " ".join(w + "!" * int(rng.random() < share) for w in prose(seed, 60).split())
    # One source writes with many exclamation marks, the other hardly any; one document of each has a third source's habit.
    rows = [(i, marks(i, 0.3 + 0.4 * rng.random() if i % 2 else 0.1 * rng.random()), "en", f"s{i % 2}", 0) for i in range(600)]
    rows += [(1000, marks(1, 1.0) + "!" * 20, "en", "s0", 0), (1001, marks(2, 1.0) + "!" * 20, "en", "s1", 0), (1002, None, None, None, 0)]
    measured = quality.measure(spark.createDataFrame(rows, DOCS))
    limits = {r["source"]: r["most_mark_share"] for r in quality.thresholds(quality.sketches(measured)).collect()}
    shares = {r["doc_id"]: r["quality"]["mark_share"] for r in measured.collect()}
    for k in (0, 1):
        own = np.array([shares[i] for i in range(k, 600, 2)])
        middle, upper = np.quantile(own, [0.5, 0.8])
        assert abs(limits[f"s{k}"] - (middle + 8 * (upper - middle))) < 0.1 * limits[f"s{k}"]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(measured).collect()}
    assert not kept[1000] and kept[1001] and not kept[1002] and sum(kept[i] for i in range(600)) > 590
    assert quality.judge(quality.measure(spark.createDataFrame([], DOCS))).count() == 0


def test_counts_equal_a_plain_recount(spark):
    texts = ["a b c a b c a b c\n\n# x\n# x \n# x\n", "é" * 5 + " *|<>%$ ", "\x0b\n \t", "", None, " ".join("ab ba aa".split() * 50) + "\n" + prose(3, 1500), prose(4, 90) + "\n" + prose(4, 90)]
    found = quality.measure(spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    for r in found:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r["quality"])[:5] == expected
