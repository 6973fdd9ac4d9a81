"""Tokens, main texts, classifiers, contamination, search and archives.

All texts are made up for the tests."""

import hashlib
import random
import time

import numpy as np
import tiktoken

from pyspark.sql import functions as F

from vertexload.llm import bpe, contamination, html_text, language, linear, quality, repeated_passages, top_scores, warc
from vertexload.llm.scratch import owners_for


def test_bpe_equals_the_whole_text_encoder_and_comes_back(spark):
    ranks = bpe.read_ranks(bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe._ranks(ranks), special_tokens={})
    rng = random.Random(4)
    signs = [*"ab  \n\t'sS1²½é.,!", "\x1c", "\x85", " ", "　", "你", "​", "😀", " the", "'re", "<|endoftext|>"]
    texts = [None, "", " ", "the the", "x" * 5000, *("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(200))]
    docs = spark.createDataFrame([(i % 150 or None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(4)
    found = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    expected = [(i % 150 or None, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in enumerate(texts)]
    order = lambda x: (x[0] or 0, bytes(x[2]))
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found), key=order) == sorted(expected, key=order)
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, and more of them than you would believe.</div>
<article><h1>A&nbsp;title &amp; more</h1><p>First <b>bold</b>
 text that goes on for a while, as texts do.<p>Second one, unclosed.<br>Same block.<div class="ad">Buy this now!</div><p>Of.</article>
<aside><p>Other stories that may be of interest to you today.</p></aside>
<section id="comments"><p>I have read this and I think that it is a very long comment indeed, dear author.</p></section>
<form><input value="x"><p>Sign up</p></form><footer>&copy; someone"""


def test_main_text(spark):
    article = "A title & more\nFirst bold text that goes on for a while, as texts do.\nSecond one, unclosed. Same block.\nOf."
    plain = "<div><p>No article here, but a fair amount of text in this paragraph.</p><p>And in that.</p></div><ul><li><a href=x>a</a></ul>"
    pages = [(1, PAGE), (2, None), (3, ""), (4, "just text < 5"), (5, plain), (6, "<nav>only a menu</nav>"), (7, "<div>" * 3000 + "deep" + "</div>" * 3000)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert found[1] == article
    assert (found[2], found[3], found[4], found[6], found[7]) == ("", "", "just text < 5", "", "deep")
    assert found[5].startswith("No article here, but a fair amount of text in this paragraph.\nAnd in that.")


def test_names_do_not_cut_off_what_holds_the_article():
    lines = [f"Paragraph {i} of a text that goes on for a while, as texts do." for i in range(6)]
    text, body = "\n".join(lines), "".join(f"<p>{x}</p>" for x in lines)
    beside = '<div class="sidebar"><p>Other stories of today.</p></div>'
    comments = '<div id="comments">' + '<article class="comment"><p>I have read this and I think that it is long.</p></article>' * 20 + "</div>"
    for name in ("elementor-widget-container", "content no-sidebar", "layout-with-sidebar"):
        for page in ("<div class='{}'>{}</div>", "<div class='{}'><article>{}</article></div>", "<main><div class='{}'>{}</div></main>", "<article><div class='{}'>{}</div></article>"):
            assert html_text.main_text(page.format(name, body) + ("" if "widget" in name else beside)) == text
    assert html_text.main_text("<div>" + "".join(f"<div class='text-widget'><p>{x}</p></div>" for x in lines) + "</div>") == text
    assert html_text.main_text(f"<main><article class='post comments-open'>{body}</article>{comments}</main>") == text
    assert html_text.main_text(f"<div class='ad'>{body}</div><article><p>A short one.</p></article>") == "A short one."


def test_parts_beside_the_densest_container_stay():
    lines = [f"Paragraph {i} of a text that goes on for a while, as texts do." for i in range(4)]
    body = "".join(f"<p>{x}</p>" for x in lines)
    links = "<ul>" + "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(9)) + "</ul>"
    whole = "\n".join(["Title", *lines, "Short end."])
    assert html_text.main_text(f"<div><h1>Title</h1><div>{body}</div><div><p>Short end.</p></div></div>") == whole
    assert html_text.main_text(f"<body><div>{links}</div><div>{links}<h1>Title</h1><div>{body}</div><div><p>Short end.</p></div></div>") == whole


def test_deeply_nested_pages_take_linear_time():
    for page in ("<div>" * 100_000, "<div class=ad>" * 100_000, "<p><table><td>" + "<div>" * 100_000, "<ul><li>" * 50_000):
        start = time.process_time()
        html_text.main_text(page + "deep")
        assert time.process_time() - start < 20  # minutes, if each tag looked at all open ones


def test_quality_and_language_on_held_out_texts(spark):
    rng = random.Random(5)
    words = {"xa": ["shra", "ombo", "tilu", "wen"], "xb": ["krzy", "gdzo", "wiet", "prz"], "xc": ["aioe", "ueia", "oaui", "eaiu"]}
    rows = []
    for i in range(600):
        lang, good = rng.choice(list(words)), rng.random() < 0.7
        own = ["".join(rng.choices(words[lang], k=2)) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(own) + "." if good else " ".join(f"{w}$$$" for w in own), lang, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").cache()
    learned, rest = docs.where("doc_id < 400"), docs.where("doc_id >= 400").select("doc_id", "text").unionByName(spark.createDataFrame([(900, None), (901, "123 !")], "doc_id long, text string"))
    model = quality.fit(learned.select("doc_id", "text"), learned.select("doc_id", "quality"))
    languages = language.fit(learned)
    found = {r.doc_id: r for r in rest.select("doc_id", quality.score(rest, model).alias("score"), language.predict(rest, languages).alias("found")).collect()}
    known = [r for r in rows if r[0] >= 400]
    assert sum((found[i].score >= 0.5) == bool(good) for i, _, _, good in known) >= 0.97 * len(known)
    assert sum(found[i].found.lang == lang for i, _, lang, _ in known) >= 0.97 * len(known)
    assert [(found[i].found.lang, found[i].found.ambiguous, 0 <= found[i].score <= 1) for i in (900, 901)] == [("und", True, True)] * 2
    assert language.fit(docs.limit(0)).names == []


def test_codewords_differ_in_half_of_their_bits():
    for n in (2, 4, 8, 9, 30):
        words = language.codewords(n)
        assert {int((a != b).sum()) for i, a in enumerate(words) for b in words[:i]} == {(words.shape[1] + 1) // 2}


def test_weights_of_useless_slots_stay_zero():
    learner = linear.Ftrl(3, 1)
    for i in range(200):
        learner.learn(np.array([i % 2]), np.array([1.0]), np.array([i % 2]))
    weights = learner.weights(slice(None))[:, 0]
    assert weights[0] < -0.5 < 0.5 < weights[1] and weights[2] == 0


def align(a, b):
    """The plain table of a local alignment."""
    above, best = [0] * (len(b) + 1), 0
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, above[j] + (1 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best / len(a)


def test_edited_copies_of_test_items_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 40)))) for i in range(30)]
    docs, leaked = [], {}
    for i in range(200):
        own = [word() for _ in range(rng.randint(0, 200))]
        if i % 4 == 0:
            item, text = items[rng.choice([0, i % 30])]
            copy = [word() if rng.random() < 0.1 else w.upper() + "," for w in text.split() if rng.random() > 0.03]
            at = rng.randint(0, len(own))
            own[at:at] = copy
            score = align(text.split(), [w.lower().strip(",") for w in own])
            if score >= 0.5:
                leaked[i] = (item, score)
        docs.append((i, " ".join(own), "x"))
    docs += [(300, None, "x"), (301, "", "x"), (302, items[5][1][:20], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    tests = spark.createDataFrame([*items, (None, "a b c d e"), (77, None), (78, "two words"), (79, "")], "item_id long, text string")
    assert len(leaked) > 45
    found = {r.doc_id: [(m.item_id, m.score) for m in r.matches] for r in contamination.with_matches(table, tests).collect()}
    assert found == {i: [leaked[i]] if i in leaked else [] for i, _, _ in docs}
    assert contamination.with_matches(table, tests.limit(0)).where("size(matches) > 0").count() == 0


def test_a_frequent_edited_copy_is_found_beside_an_exact_one(spark):
    item = [f"word{i}" for i in range(38)]
    edited = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(item))
    docs = spark.createDataFrame([(i, f"before {edited} after") for i in range(300)] + [(300, " ".join(item))], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: [m.score for m in r.matches] for r in contamination.with_matches(docs, tests).collect()}
    assert found == {i: [align(item, edited.split())] for i in range(300)} | {300: [1.0]}


def test_copies_without_three_untouched_words_in_a_row_are_found(spark):
    rng = random.Random(10)
    items = {i: [f"w{rng.randint(0, 60)}" for _ in range(n)] for i, n in enumerate([3, 4, 5, 5, 8, 13, 30, 31, 40])}
    docs = {0: "a b x d e".split(), 1: [w for i, word in enumerate(items[6]) for w in ([word, "added"] if i % 2 else [word])]}
    for i in range(2, 300):
        words = list(rng.choice([*items.values()]))
        for _ in range(rng.randint(0, len(words) // 2)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [f"w{rng.randint(0, 60)}"] * rng.randint(0, 1)
        docs[i] = [f"w{rng.randint(0, 60)}" for _ in range(rng.randint(0, 30))] + words
    items[9] = "a b c d e".split()
    expected = {(i, item): align(own, words) for i, words in docs.items() for item, own in items.items() if align(own, words) >= 0.5}
    assert expected[0, 9] == 0.6 and 0.5 <= expected[1, 6] < 0.55
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = contamination.with_matches(table, tests).collect()
    assert {(r.doc_id, m.item_id): m.score for r in found for m in r.matches} == expected


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = {i: rng.normal(0, 0.3, 16) for i in range(400)}
    vectors |= {i: vectors[1] for i in range(400, 500)} | {500: vectors[3] * 1e7}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(600, None), (601, [None] * 16), (602, [float("nan")] * 16), (603, [float("inf")] + [0.0] * 15), (604, []), (None, rows[0][1]), rows[2], (605, [1.0])]
    table = top_scores.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the cells are in different partitions
    try:
        found = top_scores.top_scores(table.where("vec_id % 20 = 0"), table, k=20, block=64).where("query_id < 600").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    ids, whole = np.array([*vectors]), np.floor(64 * np.array([*vectors.values()])).astype(np.int64)
    expected = set()
    for i in ids[ids % 20 == 0]:
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:20]
        expected |= {(int(i), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_archives_come_back_whole_from_any_ranges(spark, work_dir):
    rng = random.Random(8)
    noise = "".join(chr(rng.randint(1, 0x2FF)) for _ in range(40_000))
    bodies = ["short", None, "", "é" * 60, "same " * 40, noise, "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 30]
    pages = [(i, f"http://a.example/{i} x\r\ny" if i % 3 else None, bodies[i % len(bodies)]) for i in range(60)] + [(None, None, "no id"), (0, None, "short")]
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3))
    archives = warc.write_archives(marked, f"{work_dir}/archives").cache()
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    expected = sorted(
        (f"urn:page:{'' if i is None else i}", *(("revisit", f"urn:page:{first[html or '']}") if len((html or "").encode()) >= 100 and first[html or ""] != i else ("response", None)), len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
        for i, _, html in pages
    )
    for size in (997, 50_000, 1 << 24):
        records = warc.read_archives(archives, size)
        found = records.collect()
        assert sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest.removeprefix("sha256:")) for r in found) == expected
        assert all(r.payload is None or hashlib.sha256(r.payload).hexdigest() == r.payload_digest[7:] for r in found)
        if size == 50_000:
            assert records.select(F.spark_partition_id()).distinct().count() > 1, "ranges are read by different tasks"


def test_more_text_gives_more_owners(spark, monkeypatch):
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [owners_for(spark, n, 10) for n in (0, 10 * shares, 10 * shares + 1, 1000 * shares)] == [shares, shares, shares + 1, 100 * shares]
    texts = [(i, f"word{i} and some more words like these {'x' * (i % 7)}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    ranks = bpe.read_ranks(bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    few = {(r.doc_id, bytes(r.ids)) for r in bpe.encode(docs, ranks).collect()}
    passages = {tuple(r) for r in repeated_passages.without_repeated_passages(docs, window=4).collect()}
    monkeypatch.setattr(bpe, "OWNER_BYTES", 300)
    monkeypatch.setattr(repeated_passages, "OWNER_WORDS", 50)
    assert {(r.doc_id, bytes(r.ids)) for r in bpe.encode(docs, ranks).collect()} == few
    assert {tuple(r) for r in repeated_passages.without_repeated_passages(docs, window=4).collect()} == passages
