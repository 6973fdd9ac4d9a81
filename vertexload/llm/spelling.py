"""Grouping of spelling variants: words that are one edit away from a far more
frequent word.

Two words are near if one inserted, deleted or replaced code point makes one
the other. That is so exactly if their common beginning and their common end
together reach the longer one's length less one. Common beginnings and ends are
counted for whole blocks of words at once, on matrices of code points: one row
a word, padded to one width, once from the front and once from the back.

An edit leaves the first or the second half of a word untouched, so only words
that share one of these halves are compared. The words of one half form a
group. Groups are cut into blocks, and each pair of blocks is a tile of its
own, so no task holds a whole group, however many words share a half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.llm.scratch import Scratch

#: Latin letters, as a class of a regular expression.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Code points of one block of words.
BLOCK_CHARS = 16_384

_NEAR = "word string, n_near long, form string, form_n long"
_NEAR_ARROW = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 1) -> DataFrame:
    """Every occurrence of a word of ``least_length`` letters or more in every
    whole text: ``key``, ``word``. Only A to Z are lower-cased. A NULL text has
    no words."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.col("word")
    lowered = F.when(word.rlike("[À-Þ]"), F.translate(word, capitals, capitals.lower())).otherwise(F.lower(word))
    return docs.select(F.col(key), F.explode(runs).alias("word")).select(key, lowered.alias("word"))


def _points(words: list[str]) -> np.ndarray:
    """One row of code points for each word, filled up with zeros."""
    return np.array(words, f"U{max(map(len, words))}").view(np.uint32).reshape(len(words), -1)


def _common(a: list[str], b: list[str]) -> np.ndarray:
    """The length of the common beginning of each word of ``a`` with each of ``b``."""
    rows, columns = _points(a), _points(b)
    alike = np.ones((len(a), len(b)), bool)
    length = np.zeros(alike.shape, np.int32)
    for k in range(min(rows.shape[1], columns.shape[1])):
        alike &= rows[:, k, None] == columns[None, :, k]
        if not alike.any():
            break
        length += alike
    return length


def near_words(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which words of ``a`` are one edit away from which of ``b``, and the
    lengths of their common beginnings."""
    sizes_a, sizes_b = (np.fromiter(map(len, words), np.int32, len(words)) for words in (a, b))
    start, end = _common(a, b), _common([w[::-1] for w in a], [w[::-1] for w in b])
    longer = np.maximum(sizes_a[:, None], sizes_b)
    same = (start >= longer) & (sizes_a[:, None] == sizes_b)
    return (start + end >= longer - 1) & ~same, start


def _compare_tile(length: int, suffix: bool, left: list[tuple[str, int]], right: list[tuple[str, int]]) -> Iterator[tuple]:
    """The near words of each word of ``left`` in ``right``: how many, and the
    most frequent (the first in code-point order of equals)."""
    right = sorted(right, key=lambda word: (-word[1], word[0]))
    a, b = [word for word, _ in left], [word for word, _ in right]
    near, start = near_words(a, b)
    # Each pair counts in one group only: that of the shorter length, and by
    # the common first half if there is one.
    near &= np.minimum(*np.ix_([len(w) for w in a], [len(w) for w in b])) == length
    if suffix:
        near &= start < length // 2
    counts, best = near.sum(1), near.argmax(1)
    for i in np.flatnonzero(counts):
        yield a[i], int(counts[i]), *right[best[i]]


def _compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (_, length, suffix, one, other), members in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        left, right = [], []
        for *_, block, word, n in members:
            (left if block == one else right).append((word, n))
        pairs = [(left, left)] if one == other else [(left, right), (right, left)]
        found = [row for a, b in pairs if a and b and (a is not b or len(a) > 1) for row in _compare_tile(length, suffix, a, b)]
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(_NEAR_ARROW.names, row)) for row in found], schema=_NEAR_ARROW)


def near_word_stats(words: DataFrame, least_length: int) -> DataFrame:
    """For each of the distinct ``words`` (word, n) that has near words: word,
    n_near, and the most frequent of them with its n (form, form_n)."""
    size = F.length("word")
    half = F.floor(F.col("length") / 2).cast("int")
    halves = (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where(F.col("length") >= least_length)
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("suffix"))
        .withColumn("half", F.when(F.col("suffix"), F.expr("right(word, int(length / 2))")).otherwise(F.substring("word", F.lit(1), half)))
    )
    group = ["half", "length", "suffix"]
    blocks = F.ceil(F.col("members") * F.col("length") / BLOCK_CHARS).cast("int")
    large = halves.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).select(*group, blocks.alias("blocks")).where("blocks > 1")
    blocked = halves.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    paired = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [*group, "low", "high"]
    tiles = paired.select(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "word", "n")
    found = tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_compare_tiles, _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def follow_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """From each word along its forms to the last: word, root. Each round
    doubles the steps taken; forms grow more frequent, so there is an end."""
    roots, rounds = scratch.keep(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        rounds += 1
        moved = scratch.keep(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{rounds}")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the distinct words of ``words`` (one row an occurrence, column
    ``word``; others are left out) that have ``least_length`` code points and
    ``least_count`` occurrences.

    Returns one row a word: ``word``, ``n``, ``n_near`` (its near words),
    ``form`` (its most frequent near word, if that is at least ``times`` as
    frequent; the first in code-point order of equals), ``form_n``, and ``root``
    (from the word along the forms to the last; the word itself if it has no
    form). NULL words don't count.
    """
    if least_length < 2 or times < 2:
        raise ValueError("words need two code points or more, and forms must be more frequent")
    scratch = Scratch(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = scratch.keep(counted.where(F.col("n") >= least_count), "words")
    found = counted.join(near_word_stats(counted, least_length), "word", "left")
    frequent = F.col("form_n") >= times * F.col("n")
    found = scratch.keep(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "near")
    roots = follow_forms(found.where("form IS NOT NULL"), scratch)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
