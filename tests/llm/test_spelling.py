"""Spelling variants against a plain comparison of all words."""

import random

import pytest

from vertexload.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return long[at + 1 :] == short[at + (len(a) == len(b)) :]


def plain(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {a: sorted((b for b in counts if one_edit(a, b)), key=lambda b: (-counts[b], b)) for a in counts}
    form = {a: near[a][0] if near[a] and counts[near[a][0]] >= times * counts[a] else None for a in counts}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {a: (counts[a], len(near[a]), form[a], counts.get(form[a]), root(a)) for a in counts}


def made_up_counts(seed: int) -> dict[str, int]:
    """Random short words of few letters, so that many are near each other."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abcé", k=draw.randint(5, 9))) for _ in range(700)}
    words |= {"settlement", "setlement", "setlment", "x" * 40, "x" * 41, "x" * 20 + "y" + "x" * 20}
    return {w: draw.choice([4, 5, 5, 6, 30, 40, 200, 1100]) for w in sorted(words)}


@pytest.mark.parametrize("block_chars", [spelling.BLOCK_CHARS, 40])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block_chars):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", block_chars)
    counts = made_up_counts(block_chars)
    rows = [(w, n) for w, n in counts.items()] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS n_near")
    found = spelling.spelling_variants(words).collect()
    expected = plain({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}, 5)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == expected
    assert len(found) == len(expected)


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaaa": 5, "aaaaab": 25, "aaaabb": 125, "aaabbb": 625, "aabbbb": 3125}
    words = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("word", "explode(sequence(1, n))")
    assert {r.word: r.root for r in spelling.spelling_variants(words).collect()} == dict.fromkeys(counts, "aabbbb")


def test_words_are_whole_runs_with_only_a_to_z_lowered(spark):
    docs = spark.createDataFrame([(1, "The ÉCOLE’s naïve—word2word × K"), (2, None), (None, ""), (3, "abcdefg ab")], "doc_id long, text string")
    words = [(r.doc_id, r.word) for r in spelling.words_of(docs).collect()]
    assert sorted(words) == sorted([(1, w) for w in ["the", "École", "s", "naïve", "word", "word", "×", "k"]] + [(3, "abcdefg"), (3, "ab")])
    assert [r.word for r in spelling.words_of(docs, least_length=6).collect()] == ["abcdefg"]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("single",)] * 5, "word string").union(spark.createDataFrame([("",)], "word string"))).count() == 1
