"""Corpus operators against brute force and exact round trips, on small made-up rows with odd ones."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

from spendlens.llm import decontaminate, license_scan, mixing, near_dedup, page_text, quality, secret_scan, token_files, url_rules, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeiourstln"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), prose(2, 80), prose(3, 4000), None, "", "one two", "Zwölf Äpfel " * 60, prose(4, 60) + "\n" + "### " * 90]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "a", 0) for i, t in enumerate(texts)], DOCS)


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, size=4).collect()}
    assert [found[i]["component_id"] for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9]
    assert found[5]["n_shingles"] == found[6]["n_shingles"] == 0 and found[7]["n_shingles"] == 1
    assert sorted(r["doc_id"] for r in near_dedup.keep_one(docs, size=4).collect()) == [0, 3, 4, 5, 6, 7, 8, 9]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(5)
    pairs = [rng.integers(0, 2**63, 220).astype(np.uint64) for _ in range(60)]
    a = near_dedup.super_minhash([np.sort(x[:200]) for x in pairs], 240)
    b = near_dedup.super_minhash([np.sort(x[20:]) for x in pairs], 240)
    assert abs((a == b).mean() - 180 / 220) < 0.02


@pytest.mark.parametrize("slice_windows", [2_000_000, 20])
def test_benchmark_hits(spark, docs, slice_windows):
    whole = docs.where("doc_id = 3").first()["text"]
    items = spark.createDataFrame([(1, " ".join(whole.split()[20:45])), (2, "One, TWO!"), (3, None), (4, prose(9, 30))], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.summarize_hits(decontaminate.find_benchmark(docs, items, slice_windows=slice_windows)).collect()}
    assert {i: r["n_hit"] for i, r in found.items() if r["contaminated"]} == {3: 25, 7: 2}
    kept = {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(docs, items, remove="spans").collect()}
    assert kept[3].split() == whole.split()[:20] + whole.split()[45:] and kept[5] is None
    assert decontaminate.decontaminate(docs, items).count() == 8


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in token_files.encode_and_read_back(docs, path).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (start, len(ids), zlib.crc32(ids.tobytes())) == tuple(found[r["doc_id"]])[1:]
        start += len(ids)


def test_sequences_and_masks_at_any_place(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = token_files.write_token_files(docs.repartition(3), str(tmp_path / "out"), path, length=64, batch_rows=4).orderBy("shard").collect()
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    wanted = np.concatenate([[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for t in texts])
    at = 0
    for r in manifest:
        reader = token_files.open_file(str(tmp_path / "out"), r["sequences_file"])
        for k in reversed(range(r["n_sequences"])):
            ids, mask = token_files.sequence(reader, k, batch_rows=4)
            first = at + 64 * k
            here = wanted[first:min(first + 64, at + r["n_tokens"])]
            assert len(ids) == len(mask) == 64 and mask.sum() == len(here) and (ids[mask] == here).all() and not ids[~mask].any()
        at += r["n_tokens"]
    assert at == len(wanted)


@pytest.mark.parametrize("text", [
    "<|ENDOFTEXT|> a, b.", "x<|endoftext|>y Z.", "a.. b,. c),\nd, ", "É, é. ß, İ. ΑΣ ς. ", "it's, we'll. n't,", "end.", "e\u0301te, ﬁ. ǅ, x\u200b.", "A\x00, b.\x0b c,"])
def test_words_encoded_apart_equal_whole_texts(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        token_files.WordEncoder(f.read()).check(text)


def test_small_word_memory_gives_the_same_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read(), most=40)
    for text in [prose(i % 3, 30 + i) + ", it's 3 x É! é" for i in range(12)] + ["", prose(7, 90)]:
        encoder.check(text)


def test_quality_counts(docs):
    found = {r["doc_id"]: r for r in quality.judge(quality.measure(docs)).collect()}
    for r in found.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(runs) if runs.count(w) > 1 for k in range(3)} if len(words) < 1000 else set()
        assert (r["quality"]["n_words"], r["quality"]["n_repeat_words"]) == (len(words), len(covered))
    assert found[0]["kept"] and not found[5]["kept"] and not found[9]["kept"]


def test_license_scan(spark):
    rows = [(1, "See: the GNU  General-Public License, or the MIT license."), (2, "Licensed under the Mozilla Public License"), (3, None), (4, "submit license")]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (2, 2, 8, "gpl,mit")
    assert found[2]["labels"] == "mpl" and found[2]["score"] == 0.95 and found[3]["n_words"] == 0 and found[4]["labels"] == ""


def test_secret_parts_need_company(spark):
    weak = "aB3dE6gH9jK2mN5pQ8sT1vW4"  # made up for the test, as are all credentials here
    rows = [(1, f"é login: alice, then {weak}"), (2, weak), (3, "Password = 12345678"), (4, "token: api_key: abcdefghijk"), (5, None)]
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["spans"] == "identifier:2:14,credential:21:45" and found[2]["spans"] == ""
    assert found[3]["spans"] == "assign:0:19" and found[4]["n_assign"] == 0 and found[5]["spans"] == ""


def test_url_rules(spark):
    rows = [(1, "http://A.Example.org/es/1?x"), (2, "https://example.org/en/12"), (3, "x://b.com/de/"), (4, None), (5, "no url"), (6, "http://notorg/")]
    found = {r["page_id"]: r for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [found[i]["rule"] for i in range(1, 7)] == ["example.org/es/", "example.org/en/1", "com/de/", None, None, None]
    assert found[1]["host"] == "a.example.org" and found[4]["path"] == "" and found[4]["verdict"] in ("allow", "block")


def test_page_text(spark):
    page = "<nav><a>Home</a></nav><article><h1>T&amp;{0}</h1><p>Line<br>two  {0}<p><b>Bold</b></article><div class='comments'>hi {0}</div>"
    rows = [(i, "http://h.example/", page.format(i)) for i in range(3)] + [(9, None, None)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "T&1\n\nLine two 1\n\nBold" and found[9] == ""


def test_names_of_article_header_and_page_layout():
    page = "<body class='with-sidebar'><div class='site-header'>Site</div><article><div class='entry-header'>Title</div>Text</article></body>"
    assert [b["text"] for b in page_text.page_blocks(page) if not b["around"]] == ["Title", "Text"]


def test_revisits(spark):
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: {}\r\nWARC-Target-URI: http://www.h.example/a\r\nWARC-Date: 2024-01-0{}T00:00:00Z\r\n\r\n"
    full = "HTTP/1.1 200 OK\r\nETag: \"{0}\"\r\nAge: 1\r\nContent-Type: text/html\r\n\r\nbody {0}"
    same = "HTTP/1.1 304 Not Modified\r\nETag: W/\"{}\"\r\nAge: 2\r\nContent-Type: x\r\n\r\n"
    rows = [(head.format("revisit", "r0", 1) + same.format(1),), (head.format("response", "a", 2) + full.format(1),), (head.format("revisit", "r1", 3) + same.format(1),),
            (head.format("response", "b", 4) + full.format(2),), (head.format("revisit", "r2", 5) + same.format(1),), ("junk",)]
    found = {r["record_id"]: r for r in warc.resolve_revisits(warc.parse_records(spark.createDataFrame(rows, "record string"))).collect()}
    assert {k: r["resolution"] for k, r in found.items()} == {"r0": "missing", "r1": "resolved", "r2": "changed"}
    assert found["r1"]["content"] == "body 1" and found["r1"]["headers"]["age"] == "2" and found["r1"]["headers"]["content-type"] == "text/html"


def test_mixture_reaches_targets(spark):
    bad = "vilest"  # stands for a toxic word
    rows = [(i, prose(i, 60) + (f" {bad}" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "1 AS quality", "int(doc_id % 4 = 0) AS toxic")
    found = mixing.assign_rates(docs, labels, {"clean": 0.95, "toxic": 0.05}).selectExpr("doc_id", "rate", "copies").toPandas()
    held_out = found[found.doc_id >= 300]
    assert (held_out.rate[held_out.doc_id % 4 == 0] < 0.4).mean() > 0.9 and (held_out.rate[held_out.doc_id % 4 > 0] > 0.8).mean() > 0.9
    assert mixing.mix(docs, labels.limit(0)).count() == 400
