"""Near duplicates, repeated lines and repeated passages against plain versions.

Texts that a test builds are made up for it."""

import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import combinations

import pytest

from vertexload.llm import near_duplicates, near_lines, repeated_passages
from vertexload.llm.components import connected_components
from vertexload.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, document string, place int"


def prose(rng, n):
    return [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 400)) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 9)] + [(20, i) for i in range(21, 26)] + [(30, 31), (31, 32), (32, 30), (40, 40)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 10)} | {i: 20 for i in range(20, 26)} | {30: 30, 31: 30, 32: 30}


def test_near_copies_share_a_group(spark):
    rng = random.Random(1)
    base, other = prose(rng, 300), prose(rng, 300)
    copies = []
    for i in range(12):  # each differs from the others in twice as many words as from the base
        words = list(base)
        words[20 + 23 * i] = "changed"
        words[5 + 11 * i] = "too"
        copies.append((100 + i, " ".join(words)))
    texts = [(7, " ".join(base)), *copies, (3, " ".join(other)), (4, " ".join(other).upper() + "!"), (5, " ".join(other[150:] + other[:150])),
             (8, None), (9, None), (10, ""), (11, ""), (12, "too short"), (13, "too short"), (14, "also short"), (None, " ".join(base)), (7, " ".join(base))]
    found = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert len(found) == len(texts)
    group = {row.doc_id: row.group_id for row in found}
    assert {group[i] for i, _ in copies} | {group[None]} == {7}
    assert (group[3], group[4], group[5]) == (3, 3, 5), "the order of words counts"
    assert [group[i] for i in range(8, 15)] == [8, 9, 10, 10, 12, 12, 14]
    kept = near_duplicates.one_of_each_group(table(spark, texts)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, i) for i in (3, 5, 7, 8, 9, 10, 12, 14)] + [(True, 0)]
    assert kept[0].document == "x"


def test_classes_equal_those_of_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    shingles = {}
    for key, text in docs.collect():
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        seen, own = Counter(), {}
        for i in range(len(words) - 4):
            run = tuple(words[i : i + 5])
            own[run, seen[run]] = i
            seen[run] += 1
        shingles[key] = own
    root = {key: key for key in shingles}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, one), (b, other) in combinations(sorted(shingles.items()), 2):
        if not one or not min(len(one), len(other)) >= 0.8 * max(len(one), len(other)):
            continue
        if len(common := one.keys() & other.keys()) < 0.8 * max(len(one), len(other)):
            continue
        ends = []  # the longest run of common shingles in the same order
        for place in (other[x] for x in sorted(common, key=one.get)):
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        if len(ends) >= 0.8 * (len(one) + len(other) - len(ends)):
            first, second = sorted((top(a), top(b)))
            root[second] = first
    groups = near_duplicates.near_duplicates(docs).collect()
    assert len(groups) == len(shingles)
    assert {r.doc_id: r.group_id for r in groups if shingles[r.doc_id]} == {key: top(key) for key in shingles if shingles[key]}


def test_pairs_within_a_family_of_pages_are_found(spark):
    rng = random.Random(9)
    shared, texts = prose(rng, 280), []
    for i in range(0, 160, 2):  # each two are 0.8 alike, and 0.6 like the others
        both = prose(rng, 52)
        texts += [(i + k, " ".join(shared + both + prose(rng, 32))) for k in (0, 1)]
    found = {row.doc_id: row.group_id for row in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(160)}


def test_texts_are_read_for_sketches_and_once_to_compare_them(spark, monkeypatch):
    rng = random.Random(4)
    shared, plans, keep = prose(rng, 150), {}, Scratch.keep

    def kept(self, table, name):
        plans[name] = table._jdf.queryExecution().optimizedPlan().toString()
        return keep(self, table, name)

    monkeypatch.setattr(Scratch, "keep", kept)
    texts = [(i, " ".join(shared + prose(rng, 80))) for i in range(30)]
    texts += [(30 + i, f"{text} {i}") for i, text in texts[:10]]
    found = {row.doc_id: row.group_id for row in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: i % 30 for i in range(40)}
    assert "rest" in plans, "texts that share much, but not enough, are compared again"
    assert sum("MapInArrow" in plan for plan in plans.values()) == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_lines.without_repeated_lines(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0


@pytest.mark.parametrize("a, b, near", [
    ("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a b", True), ("b c", "a b c", True), ("a b c", "b a c", False), ("a b c d", "a b", False), ("", "a", True),
])
def test_one_edit(a, b, near):
    assert near_lines.one_edit(a.split(), b.split()) is near


def test_lines_with_one_changed_word_go(spark):
    rng = random.Random(2)
    lines = [prose(rng, n) for n in (12, 13, 30, 9, 6, 5, 4, 3)]
    texts = []
    for i in range(90):
        picked = []
        for _ in range(4):
            words = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
            picked.append(" ".join(words))
        texts.append((i, "\n".join([*picked, "", "...", "short one"])))
    texts += [(90, None), (91, ""), (None, texts[0][1])]
    words = [[re.findall(r"[a-z0-9]+", line.lower()) for line in (t or "").split("\n")] for _, t in texts]
    earlier, expected = [], {}
    for (i, text), own in zip(texts, words, strict=True):
        keep = []
        for line, w in zip((text or "").split("\n"), own, strict=True):
            gone = bool(w) and any(w == e or max(len(w), len(e)) >= 5 and near_lines.one_edit(w, e) for e in earlier)
            earlier.append(w)
            keep += [] if gone else [line]
        expected[i] = None if text is None else "\n".join(keep)
    found = near_lines.without_repeated_lines(table(spark, texts))
    assert found.columns == ["doc_id", "text", "document", "place", "removed_lines"]
    assert {row.doc_id: row.text for row in found.collect()} == expected


def test_repeated_passages_go(spark):
    rng = random.Random(3)
    passage, stock = prose(rng, 45), prose(rng, 19)
    texts = []
    for i in range(80):
        parts = [prose(rng, rng.randint(0, 30)), passage[rng.randint(0, 20) : rng.randint(21, 45)], stock, ["é x"] * rng.choice([0, 50])]
        rng.shuffle(parts)
        texts.append((i * 7 % 80, rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part)))
    texts += [(100, None), (101, ""), (102, " \n ")]
    seen, expected = set(), {}
    for i, text in sorted(texts, key=lambda x: x[0]):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in covered), len(words), len(covered))
    found = repeated_passages.without_repeated_passages(table(spark, texts)).collect()
    assert {row.doc_id: (row.text, row.n_words, row.n_removed) for row in found} == expected
