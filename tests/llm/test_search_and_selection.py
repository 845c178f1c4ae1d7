"""Importance resampling, main text and lexical search on small invented rows, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caskflow.llm import lexical_search, main_text, resampling

TERM = re.compile("[0-9a-z\x80-\U0010ffff]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: common and rare words, repeated ids and rows, empty, null and very long ones."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdeé0", k=rng.randrange(1, 5))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=range(1, 151), k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ?!\n", "Éa-ÉA_éa", texts[0], "x" * 40_000 + " " + words[3], " ".join(rng.choices(words, k=30_000))]
    return [*enumerate(texts), (7, texts[7]), (7, texts[8]), (None, texts[9])]


def frames(spark, rows, queries):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    return docs, spark.createDataFrame(queries, "item_id long, text string").withColumn("rank", F.lit(0))


def expected_draw(rows, targets, longest, percent):
    def buckets(text):
        words = terms(text)
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = [(doc_id, len(terms(text)), buckets(text)) for doc_id, text in rows]
    seen, wanted = Counter(b for *_, x in found for b in x), Counter(b for t in targets for b in buckets(t))
    ratio = (seen.total() + 10_000) / (wanted.total() + 10_000)
    scored = []
    for doc_id, size, own in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * ratio / (seen[b] + 1))) for b in own)
        digest = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        scored.append((size >= 20, (doc_id, len(own), weight, weight + noise)))
    drawn = sorted((r for ok, r in scored if ok), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    size = percent * len(drawn) // 100
    ranked = [(*r, k + 1) for k, r in enumerate(drawn[:size])]
    return Counter(ranked + [(*r, None) for r in drawn[size:]] + [(*r, None) for ok, r in scored if not ok])


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 50), (1, 100), (1, 0)])
def test_resampling_equals_a_full_sort(spark, rows, longest, percent):
    targets = [text for _, text in rows[5:40]] + [None]
    docs, target = frames(spark, rows, [*enumerate(targets)])
    got = resampling.importance_resample(docs, target, longest=longest, percent=percent)
    assert Counter(map(tuple, got.collect())) == expected_draw(rows, targets, longest, percent)


def test_resampling_separates_ties_by_id(spark):
    values = spark.createDataFrame([(k // 10,) for k in range(100)] + [(None,)], "v long")
    assert [resampling.highest_cut(values, "v", n) for n in (1, 10, 11, 100, 101, 0)] == [9, 9, 8, 0, None, None]
    assert resampling.highest_cut(values.filter("v = 4"), "v", 3) == 4


def test_resampling_of_nothing(spark, rows):
    docs, target = frames(spark, rows, [(1, "a")])
    assert resampling.importance_resample(docs.limit(0), target).count() == 0
    assert resampling.importance_resample(docs, target.limit(0)).count() == len(rows)


def expected_ranks(rows, queries):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    held = [(doc_id, x) for doc_id, x in held if x]
    n, length = len(held), sum(x.total() for _, x in held)
    df, want = Counter(t for _, x in held for t in x), Counter()
    for item_id, text in queries:
        scores = []
        for doc_id, x in held:
            m = 10 + (90 * x.total() * n) // length
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) & set(x)}
            score = sum(w * ((1_000_000_000 * x[t]) // (1000 * x[t] + 8 * m)) for t, w in weight.items())
            scores += [(-score, doc_id is None, doc_id)] if score else []
        want.update((item_id, k + 1, d, -s) for k, (s, _, d) in enumerate(sorted(scores, key=lambda r: r[:2] + (r[2] or 0,))[:10]))
    return want


def test_search_equals_scoring_every_document(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "INDEX_BYTES", 2_000)  # many blocks, so that bounds skip some
    queries = [(k, text) for k, text in rows[:30]] + [(1, None), (2, "unknown-term"), (3, rows[3][1]), (None, "éa")]
    docs, items = frames(spark, rows, queries)
    assert Counter(map(tuple, lexical_search.rank_documents(docs, items).collect())) == expected_ranks(rows, queries)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 7)
    assert Counter(map(tuple, lexical_search.rank_documents(docs, items).collect())) == expected_ranks(rows, queries)
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_cut_is_a_minimum():
    rng = random.Random(22)
    for _ in range(300):
        gains = [rng.randrange(-6, 7) for _ in range(rng.randrange(2, 10))]
        cut, ties = main_text.Cut(gains), []
        for _ in range(rng.randrange(16)):
            a, b = rng.sample(range(len(gains)), 2)
            ties.append((a, b, rng.randrange(1, 6)))
            cut.tie(*ties[-1])

        def cost(sides):
            lost = sum(max(g, 0) if not s else max(-g, 0) for g, s in zip(gains, sides))
            return lost + sum(w for a, b, w in ties if sides[a] != sides[b])

        assert cost(cut.source_side()) == min(map(cost, itertools.product((False, True), repeat=len(gains))))


# Made-up pages. What belongs to the main text is in capitals.
PAGES = {
    "declared": """<title>no</title><nav><ul><li><a href=/>home</a></ul></nav><div class="ad">buy this, it is a very good thing
        to have, as all of our friends say.</div><article><h1>TITLE &amp; MORE</h1><p>A<b>B</b>C<br>D&nbsp; E<p>SHORT<div id="comments">
        <article>i do not agree with this text at all, and never will.</article></div><script>var a = "</p><p>no";</script>
        <form><label>mail</label><input></form></article><footer>&copy; no</footer>""",
    "plain": """<body class="with-sidebar"><form id=all><div><a href=1>home</a> | <a href=2>all news</a></div><div><h2>A TITLE OF SOME WORDS</h2>
        <p>THIS PARAGRAPH IS LONG ENOUGH TO LOOK LIKE TEXT, AND ENDS AS SENTENCES DO.<p>OK<p>ANOTHER ONE FOLLOWS THAT IS AS
        LONG AS THE FIRST, SO THE SHORT ONE IS BETWEEN THEM.</div><div class=cookieBar>we use cookies to make this site work,
        and you can say no to them.</div><div><a href=3>imprint</a> <a href=4>privacy</a></div></form>""",
    "hindi": "<article><p>यह एक वाक्य है।</p></article>",
    "broken": "<article><p>OPEN <a href='x>TEXT",
    "empty": "",
    "hidden": "<main><p hidden>no</p><p style='display: none'>no</p><p>YES</main>",
}


def test_main_text_of_pages(spark):
    rows = [(k, name, html) for k, (name, html) in enumerate(PAGES.items())] + [(1, None, None), (None, "n", "<main>X</main>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = main_text.extract_main_text(pages).collect()
    got = {r.url: r.text for r in found}
    assert got["declared"] == "TITLE & MORE ABC D E SHORT"
    plain = " ".join(re.sub("<[^>]*>", " ", PAGES["plain"]).split())
    assert got["plain"] == plain[plain.index("A TITLE") : plain.index(" we use")]
    assert got["hindi"] == re.sub("<[^>]*>", "", PAGES["hindi"])
    assert (got["empty"], got["hidden"], got[None], got["n"]) == ("", "YES", "", "X")
    assert got["broken"].startswith("OPEN")
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == len(rows)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
