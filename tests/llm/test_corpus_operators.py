"""The corpus operators on small invented rows, against brute force, round trips and odd input."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caskflow.llm import (
    chat_format,
    decontaminate,
    jaccard_join,
    language,
    line_quality,
    mixing,
    pii,
    token_shards,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string"


def prose(rng: random.Random, words: int) -> str:
    """Made-up words, so that texts share nothing by chance."""
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words)) + "."


def docs_of(spark, texts, lang="en", source="a.com"):
    return spark.createDataFrame([(k, t, lang, source) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(spark, empty):
    rng = random.Random(1)
    core = prose(rng, 120).split()
    texts = [None, "", " \n", "one", "ONE", "one two", prose(rng, 3000)]
    for _ in range(60):  # a family of copies with a few words changed, some near the threshold
        copy = list(core)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(120)] = "changed" + str(rng.random())
        texts.append(" ".join(copy))
    texts += [texts[-1].upper(), texts[-2] + " " + prose(rng, 10)]
    for k in range(40):  # pairs near the threshold, and short texts, that minimum hashes alone may leave in two groups
        long, short = prose(rng, 60).split(), prose(rng, 4 + k % 8)
        texts += [" ".join(long), " ".join([*long[: 55 + k % 5], "x y"]), " ".join(["x", *long[5:]]), short, f"{short} z"]
    found = jaccard_join.near_duplicate_classes(docs_of(spark, texts).withColumn("group", F.lit(1))).collect()

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(sets[k]), root(k)) for k in range(len(texts))
    }
    assert jaccard_join.near_duplicate_classes(empty).count() == 0


def test_documents_without_or_with_repeated_ids(spark):
    rng = random.Random(17)
    texts = [prose(rng, 30) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (2, texts[2]), (3, texts[3]), (3, texts[4]), (3, None)]
    docs = spark.createDataFrame([(k, t, "en", "a.com") for k, t in rows], DOCS)
    kept = {(r.doc_id, r.text) for r in jaccard_join.drop_near_duplicates(docs).collect()}
    assert kept == {(None, texts[0]), (None, texts[1]), (1, texts[2]), (3, min(texts[3:]))}


def test_language_uses_all_evidence(spark, empty):
    rng = random.Random(2)
    sounds = {"en": ["the", "ing", "ough", "and"], "fr": ["eau", "que", "les", "oux"]}
    rows = []
    for k in range(200):
        lang = ("en", "fr")[k % 2]
        text = " ".join("".join(rng.choices(sounds[lang], k=2)) for _ in range(40))
        rows.append((k, text, None if k % 5 == 0 else "fr" if k == 2 else lang, f"www.site{k % 4}.{('com', 'fr')[k % 2]}"))
    rows += [(900, "12 34", "en", "a.com"), (901, None, "en", None), (902, "ox", None, "www.site1.fr")]
    found = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[k].language == ("en", "fr")[k % 2] and found[k].language_kept for k in range(200))
    assert not found[900].language_kept and not found[901].language_kept
    assert found[902].language == "fr"
    assert language.identify_language(empty).count() == 0


def test_rare_languages_are_identified(spark):
    rng = random.Random(12)
    # Made-up syllables stand for languages; "gl" shares half of its own with "es".
    sounds = {"en": ["the", "ing", "ough", "and"], "es": ["cion", "que", "los", "ado"], "gl": ["cion", "que", "unha", "xei"]}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=2)) for _ in range(40))

    rows = [(k, text(lang := ("en", "es")[k % 2]), lang, f"site{k % 9}.com") for k in range(6000)]
    rows += [(9000 + k, text("gl"), "gl" if k < 4 else None, "site1.com") for k in range(5)]
    kept = {r.doc_id: r.lang for r in language.keep_identified(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {k: ("en", "es")[k % 2] for k in range(6000)} | {9000 + k: "gl" for k in range(5)}


def test_chats_round_trip_and_mask_assistant_texts(spark):
    # Made-up turns; several hold the template's own control strings.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "user", None),
        (1, 2, "assistant", "[\\INST]x<\\\\/s> 😀"),
        (1, 3, "assistant", ""),
        (1, 4, "tool[TEXT]\n", "[TURN]"),
        (1, 5, "assistant", "end<"),
        (2, None, None, "a"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(df)
    read = chats.select(
        "conv_id",
        chat_format.read_chats(F.col("formatted")).alias("turns"),
        chat_format.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}
    assert got[1] == ([(t[2], t[3] or "") for t in turns[:6]], ["[\\INST]x<\\\\/s> 😀", "", "end<"])
    assert got[2] == ([("", "a")], [])


def test_archives_survive_magic_in_payloads(spark, tmp_path):
    # Made-up payloads that imitate records, to mislead a reader that trusts every magic.
    fake = "x" * 50 + "\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 7\r\n\r\n1234567\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u", fake), (2, "é", fake), (3, None, None), (4, "u", "WARC/1.1\r\n"), (5, "u", "é" * 60), (6, "u", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(df, str(tmp_path / "w"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 1) if page_id == 2 else ("response", None)
        assert got.pop(page_id) == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    assert not got


def test_revisits_are_complete_and_tell_repeated_ids_apart(spark, tmp_path):
    pages = [(1, "u", "a" * 200), (1, "u", "b" * 300), (2, "u", "a" * 200), (3, "u", "b" * 300)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    raw = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*"))
    assert len(re.findall(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", raw)) == 4
    assert raw.count(b"\r\nWARC-Profile: ") == 2
    got = warc.read_archives(spark, str(tmp_path / "w")).select("page_id", "payload_bytes", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 200, "response", None), (1, 300, "response", None), (2, 200, "revisit", 1), (3, 300, "revisit", 1)
    ]


def test_archives_of_the_older_version_are_read(spark, tmp_path):
    # Made-up records of version 1.0; the first payload names both versions.
    payloads = [b"WARC/1.0\r\nWARC/1.1\r\nWARC/1.", b"x"]
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n"
    (tmp_path / "old.warc").write_bytes(
        b"".join((record % (k, len(p))).encode() + p + b"\r\n\r\n" for k, p in enumerate(payloads))
    )
    got = {r.page_id: r.payload_digest for r in warc.read_archives(spark, str(tmp_path / "old.warc")).collect()}
    assert got == {k: hashlib.sha256(p).hexdigest() for k, p in enumerate(payloads)}


def test_mix_meets_targets(spark, empty):
    rng = random.Random(3)
    rows = [(k, prose(rng, rng.randrange(1, 80)), "en", ("a", "b", None)[k % 3]) for k in range(600)] + [(999, None, "en", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    keys = spark.createDataFrame([("=a", 5.0), ("=b", 2.0), ("null", 1.0)], "key string, weight double")
    got = mixing.mix_report(docs, keys).toPandas()
    sums = got.groupby("target")["taken"].sum()
    assert len(sums) == 3 and all(abs(taken - target) <= 0.01 * target for target, taken in sums.items())
    assert got["copies"].max() <= 3 and abs(sums.index.to_series().sum() - got["size"].sum()) < 1
    assert mixing.mix_documents(docs, keys).count() == got["copies"].sum()
    assert mixing.mix_report(empty, keys).count() == 0


def test_lines_are_judged_before_texts(spark, empty):
    good = "This is a whole sentence with more than ten words in it."
    other = "Another one follows, so that only the bar between them has to go."
    texts = [f"{good}\nHome | News | About | Contact\n{other}", "a | b | c | d | e | f | g | h | i | j | k |", None, "x " * 50]
    rows = line_quality.line_quality(docs_of(spark, texts)).collect()
    assert [r.kept for r in rows] == [True, False, False, False]
    assert rows[0].clean_text == f"{good}\n{other}"
    assert rows[3].n_repeat_words == 50
    assert line_quality.line_quality(empty).count() == 0


def test_clean_texts_of_any_language_stay(spark):
    texts = [
        "राम आज सुबह जल्दी घर से बाजार गया।\nउसने वहाँ ताजे फल और सब्जियाँ खरीदीं।\nफिर वह शाम को घर लौट आया।",
        "هل ذهبت إلى السوق هذا الصباح مع أخيك؟\nوماذا اشتريت من هناك لأهل البيت؟",
        "วันนี้ อากาศ ดี มาก เรา ไป ตลาด\nแม่ ซื้อ ผัก และ ผลไม้ สด",
        "今天 天气 很 好， 我们 去 公园。\n孩子 们 在 那里 玩 得 很 高兴！",
        "The river runs beneath the hill,\nthe evening wind is cold and still,\nand no one walks the lane but me,\nwho waits to hear the sea.",
    ]
    assert all(r.kept and r.lost_chars == 0 for r in line_quality.line_quality(docs_of(spark, texts)).collect())


def test_recurring_lines_go_but_copies_stay(spark):
    rng = random.Random(24)
    footer = "Besuchen Sie auch unsere anderen Seiten zum Thema Garten."
    articles = [prose(rng, 40) for _ in range(30)]
    copied, shared = f"{prose(rng, 30)}\n{prose(rng, 12)}", prose(rng, 60)
    copies = [copied.replace(copied.split()[k % 30], "changed", 1) for k in range(40)]
    rows = [f"{text}\n{footer}\n{shared}" for text in articles] + copies
    found = line_quality.line_quality(docs_of(spark, rows)).orderBy("doc_id").collect()
    assert [r.clean_text for r in found] == [f"{text}\n{shared}" for text in articles] + copies
    assert all(r.kept for r in found) and {r.lost_chars for r in found[:30]} == {len(footer)}


def test_base_counts_equal_brute_force(spark):
    rng = random.Random(25)
    parts = ["a", "b", "é", "#", "|x", " ", " ", "\t", "\n", "\n", "\x0b", "\u00a0", "a b a b a b a\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)]
    for row in line_quality.line_quality(docs_of(spark, texts), clean_text=False).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_edited_benchmark_items_are_found(spark, empty):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (12, 30, 55)]
    edited = items[1].split()
    del edited[3], edited[17]
    edited[9] = "other"
    texts = [f"{prose(rng, 40)} {items[0].upper()} {prose(rng, 9)}", " ".join(edited), prose(rng, 200), None, items[2][:150]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None)], "item_id long, text string")
    got = decontaminate.benchmark_matches(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in got} == {(0, 0, 0), (1, 1, 3)}
    assert decontaminate.drop_contaminated(docs_of(spark, texts), benchmark).count() == 3
    assert decontaminate.benchmark_matches(empty, benchmark).count() == 0
    assert decontaminate.benchmark_matches(docs_of(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("words", [20, 50, 120, 300])
def test_passages_with_any_kind_of_edit_are_found(spark, words):
    rng = random.Random(words)
    items = [[prose(rng, 1)[:-1] for _ in range(words)] for _ in range(20)]
    rows = []
    for item, kind in itertools.product(range(20), ("deleted", "inserted", "replaced")):
        copy = list(items[item])
        for _ in range(words // 5):
            at = rng.randrange(len(copy))
            copy[at : at + (kind != "inserted")] = [] if kind == "deleted" else [prose(rng, 1)]
        rows.append((1000 * item + len(rows), kind, f"{prose(rng, 30)} {' '.join(copy)} {prose(rng, 200)}"))
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id // 1000, r.doc_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    caught = Counter(kind for doc_id, kind, _ in rows if (doc_id // 1000, doc_id) in found)
    assert min(caught[kind] for kind in ("deleted", "inserted", "replaced")) >= 18


def test_contaminated_documents_go_whatever_their_id(spark):
    rng = random.Random(18)
    item = prose(rng, 30)
    rows = [(None, item), (None, prose(rng, 30)), (1, prose(rng, 9)), (1, item), (2, None)]
    docs = spark.createDataFrame([(k, t, "en", "a.com") for k, t in rows], DOCS).withColumn("item_id", F.lit("clash"))
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[1], rows[2], rows[4]}


def test_toxicity_generalises_to_held_out_texts(spark, empty):
    rng = random.Random(5)
    # Made-up insults stand for toxic words.
    texts = [prose(rng, 30) + (" blorg zwick!" if k % 4 == 0 else "") for k in range(400)] + [None]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((got[k] >= 0.5) == (k % 4 == 0) for k in range(400)) and got[400] < 0.5
    assert toxicity.toxicity_scores(empty, labels).count() == 0
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_rare_toxic_words_count(spark):
    rng = random.Random(15)
    # Made-up insults stand for toxic words; each is in five texts, four of them labelled.
    common = prose(rng, 400).split()
    texts = [" ".join(rng.choices(common, k=30)) + (f" blorg{k // 4 % 100}x!" if k % 4 == 0 else "") for k in range(2000)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(1600)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs_of(spark, texts), labels).collect()}
    assert sum(got[k] >= 0.5 for k in range(1600, 2000, 4)) >= 90
    assert sum(got[k] >= 0.5 for k in range(1600, 2000) if k % 4) <= 10


def test_rare_and_frequent_terms_add_up():
    rng = np.random.default_rng(16)
    n, terms = 200, 1500
    dense = (rng.random((n, terms)) < np.linspace(0.3, 0.01, terms)).astype(float)
    example, term = np.nonzero(dense)
    index = toxicity.ExampleIndex(
        np.arange(terms - 1, dtype=np.uint64), np.ones(terms), np.arange(n), rng.integers(0, 2, n).astype(float),
        (example, term, dense[example, term]), 0.1,
    )
    weights = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    for row in weights[:20]:
        _, cosines = index.nearest(np.flatnonzero(row), row[row > 0])
        assert np.allclose(cosines, np.sort(weights @ row)[::-1][: toxicity.NEIGHBOURS])


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(6)
    n, terms = 300, 12
    dense = rng.integers(0, 3, (n, terms)) * (rng.random((n, terms)) < 0.4)
    dense[dense.sum(axis=1) == 0, 0] = 1
    example, term = np.nonzero(dense)
    index = toxicity.ExampleIndex(
        np.arange(terms - 1, dtype=np.uint64), np.ones(terms), np.arange(n), rng.integers(0, 2, n).astype(float),
        (example, term, dense[example, term]), 0.1,
    )
    weights = np.where(dense > 0, 1 + np.log(np.maximum(dense, 1)), 0)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    for row in weights[:40]:
        _, cosines = index.nearest(np.flatnonzero(row), row[row > 0])
        assert np.allclose(cosines, np.sort(weights @ row)[::-1][: toxicity.NEIGHBOURS])


def test_personal_data_positions(spark, empty):
    # Made-up addresses and numbers.
    text = "é😀 a@b.co, 1.2.3.4 300.1.1.1, 4111 1111 1111 1111 +1 (900) 555-2077."
    got = pii.find_personal_data(docs_of(spark, [text, None, "1" * 30000])).select(
        "doc_id", pii.written_spans(F.col("base")).alias("spans")
    )
    spans = {r.doc_id: r.spans for r in got.collect()}
    want = [("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (900) 555-2077")]
    assert spans[0] == ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in want)
    assert spans[1] == spans[2] == ""
    redacted = docs_of(spark, ["ab cd ef"]).withColumn(
        "spans", F.expr("array(named_struct('kind','x','start',3,'end',5), named_struct('kind','y','start',4,'end',6))")
    )
    assert redacted.select(pii.redact(F.col("text"), F.col("spans"))).first()[0] == "ab <x>ef"
    assert pii.find_personal_data(empty).count() == 0


def test_unnamed_keys_are_found_among_many_numbers(spark):
    rng = random.Random(19)

    def key():  # made-up credentials
        return "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=32))

    texts = [" ".join(str(rng.randrange(10**7, 10**8)) for _ in range(12)) for _ in range(1500)]
    texts += [f"{prose(rng, 5)} password: {key()} {prose(rng, 3)}" for _ in range(300)]
    unnamed = {len(texts) + k for k in range(9)}
    texts += [f"{prose(rng, 5)} see: {key()} {prose(rng, 3)}" for _ in unnamed]
    found = pii.find_personal_data(docs_of(spark, texts)).filter(F.size("more") > 0).select("doc_id").collect()
    added = {r.doc_id for r in found}
    assert len(added & unnamed) >= 8  # recall of keys without a telling word
    assert len([k for k in added if k < 1500]) <= 0.05 * len(added)  # precision


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    fitted = []

    class Recorded(pii.GBTClassifier):
        def fit(self, examples):
            fitted.append(examples.agg(F.sum("weight")).first()[0])
            return super().fit(examples)

    monkeypatch.setattr(pii, "GBTClassifier", Recorded)
    # Made-up numbers and credentials.
    texts = [" ".join(str(10**7 + 31 * (20 * d + k)) + "," for k in range(20)) for d in range(3000)]
    texts += [f"password: {'aB3' * 9}{k:03d}" for k in range(40)]
    docs = docs_of(spark, texts)
    pii.find_personal_data(docs)
    candidates = pii._with_features(pii._candidates(docs))
    assert fitted[-1] == sum(fitted[:-1]) == candidates.count()


def test_exact_rules_equal_the_patterns(spark):
    rng = random.Random(20)
    parts = ["a@b.co", "x.y@c-d.e.f", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (900) 555-2077", "+", "@", ".", " ", "7", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)]

    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(x) <= 255 for x in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: luhn(re.sub("[^0-9]", "", found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15),
    }
    got = pii.find_personal_data(docs_of(spark, texts)).select("doc_id", pii.written_spans(F.col("base")).alias("spans"))
    for row in got.collect():
        matches = [(k, m) for k, (p, ok) in rules.items() for m in re.finditer(p, texts[row.doc_id]) if ok(m.group())]
        assert row.spans == ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in matches)


def test_token_shards_are_the_same_in_every_run(spark, tmp_path):
    rng = random.Random(23)
    docs_of(spark, [prose(rng, 60) for _ in range(200)]).repartition(6).write.parquet(str(tmp_path / "docs"))
    found = []
    for run in ("a", "b"):
        docs = spark.read.parquet(str(tmp_path / "docs"))
        token_shards.write_shards(docs, str(tmp_path / run), token_shards.read_ranks(), key=5, length=64, per_shard=50)
        slots = token_shards.read_slots(spark, str(tmp_path / run), 0, 10_000, 64, 50).collect()
        found.append({r.slot: bytes(r.ids) for r in slots})
    assert found[0] == found[1] and len(found[0]) > 50


def test_token_shards_hold_every_document_once(spark, tmp_path):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(0, 90)) for _ in range(50)] + [None, "<|endoftext|>", "a  b \n"]
    ranks = token_shards.read_ranks()
    index = token_shards.write_shards(docs_of(spark, texts), str(tmp_path / "s"), ranks, key=5, length=64, per_shard=10)
    count = index.count()
    assert sorted(r.slot for r in index.collect()) == list(range(count))
    read = token_shards.read_slots(spark, str(tmp_path / "s"), 0, count, 64, 10)
    stored = spark.read.parquet(str(tmp_path / "s" / "sequences")).orderBy("part", "place").collect()
    assert sorted(bytes(r.ids) for r in read.collect()) == sorted(bytes(r.ids) for r in stored)
    ids = np.frombuffer(b"".join(bytes(r.ids)[: 2 * r.n_tokens] for r in stored), "<u2")
    encoder = token_shards.Encoder(ranks)
    got = [x[:-1].tobytes() for x in np.split(ids, np.flatnonzero(ids == encoder.separator) + 1)[:-1]]
    assert sorted(got) == sorted(encoder.ids(t or "") for t in texts)
    assert token_shards.read_slots(spark, str(tmp_path / "s"), 12, 15, 64, 10).count() == 3


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000])
def test_permutation_is_one_to_one(count):
    slots = token_shards.permute(np.arange(count), count, key=9)
    assert sorted(slots.tolist()) == list(range(count))


def test_word_hashes_follow_the_words():
    from caskflow.llm.text import hashed_words

    column = pa.array(["a bb\tA", None, "\x0bbb  a", "é,"])
    found = [words.of(k).tolist() for words in hashed_words(column, lower=True, bare=True) for k in range(len(words))]
    assert [len(x) for x in found] == [3, 0, 2, 1]
    assert found[0][0] == found[0][2] == found[2][1] and found[0][1] == found[2][0]
