"""What a host's pages share, and what copies of its articles must not lose; all pages are made up."""

from collections import defaultdict

import numpy as np

from spendlens.llm import page_text

PAGES = "page_id long, url string, html string"


def texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", html) for i, html in enumerate(pages)]
    return [r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_marked_articles_keep_shared_blocks(spark):
    own = [f"<p>Members only</p><article><p>Text {i // 4}</p><h2>References</h2></article>" for i in range(12)]
    assert texts(spark, own) == [f"Text {i // 4}\n\nReferences" for i in range(12)]


def test_copies_do_not_become_template(spark):
    pages = ["<p>Members only</p><div>Copied story</div>"] * 8 + [f"<p>Members only</p><div>Story {i}</div>" for i in range(5)]
    assert texts(spark, pages) == ["Copied story"] * 8 + [f"Story {i}" for i in range(5)]


def test_names_of_regions_count_as_a_whole():
    kept = lambda html: [b["text"] for b in page_text.page_blocks(html) if not b["around"]]
    assert kept("<article class='post has-comments'><p>Text</p></article>") == ["Text"]
    assert kept("<div class='no-sidebar'><article><p>Text</p></article></div>") == ["Text"]
    assert kept("<div class='search'><article><p>A long enough text</p></article></div><p>Short</p>") == ["A long enough text", "Short"]
    assert kept("<article><p><span class='search'>Found</span> in the text <span class='ad'>Buy!</span>here</p></article>") == ["Found in the text here"]
    assert kept("<article><p>Text</p><div class='post-comments'>Hi</div><ul class='share-links'><li>x</ul></article><div class='ad-slot'>Buy</div>") == ["Text"]
    assert kept("<p>A story in plain markup</p><div id='comments'><article>Nice!</article></div>") == ["A story in plain markup"]
    assert kept("<div class='menu-wrapper menu'><nav>Home</nav><main><p>Text</p></main></div>") == ["Text"]


def plain_template(pages):
    """Texts of a host's template, deduced page by page without any hashing."""
    distinct = {}
    for blocks in pages:
        shown = [b for b in blocks if not b["around"]]
        distinct[tuple(b["text"] for b in shown)] = [t for b in shown if not b["main"] for t in (((b["path"],), b["text"]), ((b["path"], b["text"]), b["text"]))]
    pages = [[t[0] for t in tokens] for tokens in distinct.values()]
    classes = defaultdict(list)
    for token in {t for p in pages for t in p}:
        vector = tuple(p.count(token) for p in pages)
        if sum(map(bool, vector)) >= max(5, len(pages) / 2):
            classes[vector].append(token)
    block = lambda p, t: p.index(t) // 2
    valid = {}
    for vector, tokens in classes.items():
        orders = {tuple(sorted(b for b in {block(p, t) for t in tokens})) and tuple(frozenset(t for t in tokens if block(p, t) == b) for b in sorted({block(p, t) for t in tokens}))
                  for p in pages if tokens[0] in p}
        if len(orders) == 1 and len(tokens) > 1:
            valid[vector] = tokens
    if not valid:
        return set()
    root = max(valid, key=lambda v: (sum(map(bool, v)), len(valid[v])))
    at = lambda p, tokens: sorted(block(p, t) for t in tokens)
    gap = lambda p, place: sum(r < place for r in at(p, valid[root])) if valid[root][0] in p else 0
    nested = [v for v, tokens in valid.items() if v == root or all(gap(p, at(p, tokens)[0]) == gap(p, at(p, tokens)[-1]) for p in pages if tokens[0] in p)]
    return {t for v in nested for t in valid[v] if len(t) == 2}


def test_templates_equal_a_plain_deduction(spark):
    rng = np.random.default_rng(6)
    pages = []
    for i in range(14):
        items = "".join(f"<li>Item {rng.integers(0, 40)}</li>" for _ in range(rng.integers(1, 4)))
        offer = "<section><h3>Offer</h3><i>now</i><h4>Ends soon</h4></section>" if i % 3 else ""
        pages.append(f"<body><h5>The Daily</h5><h1>Title {i}</h1>{offer}<p>Story {i} {'word ' * (i % 4)}</p><ul>{items}</ul>"
                     f"{'<p>Common words</p>' if i % 2 else ''}<address>Town</address></body>")
    found = texts(spark, pages)
    cut = [page_text.page_blocks(p) for p in pages]
    template = plain_template(cut)
    assert {text for _, text in template} >= {"The Daily", "Town", "Ends soon"}
    assert found == ["\n\n".join(b["text"] for b in blocks if (b["path"], b["text"]) not in template) for blocks in cut]
    assert all(f"Title {i}" in t and "The Daily" not in t and "Ends soon" not in t for i, t in enumerate(found))
