"""Finding passages of test items in training documents.

Seeds are pairs of neighbouring words of a test item. A copy that scores high
enough keeps a known number of them untouched, whatever was changed, added or
left out. So each item is looked up by its rarest pairs only: one more than a
copy can lose. A hit puts the item at a place in the document. If enough of its
pairs are there, the words are aligned with the item (Smith-Waterman). No copy is
missed, and what is found in a document depends on no other document.

Test items are taken in blocks of bounded size. Only a block's seeds are sent
to the tasks; the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from vertexload.llm.text_blocks import PLAIN_WORDS, Tokens, column_bytes, row_blocks, window_hashes, within_rows

SEED_WORDS = 2
ITEMS = 5_000
MATCH = StructType([StructField("item_id", LongType()), StructField("score", DoubleType()), StructField("at_word", LongType())])


@dataclass
class Seeds:
    """Test items as word hashes, and their rarest seeds sorted by hash."""

    ids: np.ndarray
    words: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def filter(self) -> np.ndarray:
        """For each value of a hash's first 20 bits, whether a seed has it."""
        out = np.zeros(1 << 20, bool)
        out[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
        return out

    def hits(self, windows: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window's index and a seed's index with equal hashes."""
        at = np.flatnonzero(near[(windows >> np.uint64(44)).astype(np.int64)])
        lo, hi = np.searchsorted(self.hashes, windows[at], "left"), np.searchsorted(self.hashes, windows[at], "right")
        n = hi - lo
        return np.repeat(at, n), np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())


def intact_seeds(words: int, least: float) -> int:
    """How many seeds of an item a copy of score ``least`` has at least: each
    change costs a point and breaks up one pair of neighbouring equal words."""
    return max(math.ceil(words * least - 1e-9) - 1, 1)


def seeds_of(ids: list[int], texts: list[str], least: float) -> Seeds:
    data, rows = column_bytes(pa.array([t.lower() for t in texts], pa.string()))
    tokens = Tokens(data, rows, PLAIN_WORDS)
    windows = within_rows(tokens.first, SEED_WORDS)
    hashes = window_hashes(tokens.hashes, SEED_WORDS)[windows] if len(windows) else np.zeros(0, np.uint64)
    item = np.searchsorted(tokens.first, windows, "right") - 1

    def uses(x: np.ndarray) -> np.ndarray:
        _, which, n = np.unique(x, return_inverse=True, return_counts=True)
        return n[which]

    # Of seeds as frequent as each other, those of rare words come first.
    of_words = uses(tokens.hashes)
    order = np.lexsort((of_words[windows] * of_words[windows + 1], uses(hashes), item)) if len(windows) else windows
    sizes = np.diff(tokens.first)
    rank = np.arange(len(order)) - np.searchsorted(item, item)
    needed = np.array([n - intact_seeds(n, least) if n > SEED_WORDS else 0 for n in sizes.tolist()], np.int64)
    chosen = order[rank < needed[item]]
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    words = [tokens.hashes[a:b] for a, b in zip(tokens.first, tokens.first[1:], strict=False)]
    return Seeds(np.array(ids, np.int64), words, hashes[chosen], item[chosen], (windows - tokens.first[item])[chosen])


def aligned(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The best local alignment of ``item`` with each row of ``passages``: one
    point for an equal word, minus one for a changed, added or missing one."""
    steps = np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), len(steps)), np.int64)
    best = np.zeros(len(passages), np.int64)
    for word in item:
        row = np.maximum(above - 1, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(passages == word, 1, -1))
        row = np.maximum.accumulate(row + steps, axis=1) - steps  # words added in the passage
        best = np.maximum(best, row.max(axis=1))
        above = row
    return best


def find(tokens: Tokens, seeds: Seeds, near: np.ndarray, least: float) -> list[tuple[int, int, float, int]]:
    """Row, item id, score and place of the best match of each item in each row of a block."""
    windows = within_rows(tokens.first, SEED_WORDS)
    if not len(windows):
        return []
    pairs = np.zeros(len(tokens.hashes), np.uint64)  # 0 at a row's last word
    pairs[windows] = window_hashes(tokens.hashes, SEED_WORDS)[windows]
    at, seed = seeds.hits(pairs, near)
    if not len(at):
        return []
    item = seeds.item[seed]
    row = np.searchsorted(tokens.first, at, "right") - 1
    step = np.maximum(np.array([len(words) for words in seeds.words])[item] // 4, 2)
    # Hits that put the item at about the same place share a passage.
    tried = np.unique(np.stack([item, row, (at - seeds.place[seed]) // step * step], axis=1), axis=0)
    found: dict[tuple[int, int], tuple[float, int]] = {}
    for mine in np.split(tried, np.flatnonzero(np.diff(tried[:, 0])) + 1):
        words = seeds.words[mine[0, 0]]
        own = window_hashes(words, SEED_WORDS)
        # Each added word moves the rest by one place, and costs a point.
        room = int(len(words) * (1 - least)) + 1
        around = np.arange(-room, len(words) + max(len(words) // 4, 2) + room)
        for part in np.split(mine, range(2000, len(mine), 2000)):
            places = part[:, 2:] + around
            inside = (places >= tokens.first[part[:, 1]][:, None]) & (places < tokens.first[part[:, 1] + 1][:, None])
            places = np.clip(places, 0, len(pairs) - 1)
            able = (np.isin(pairs[places], own) & inside).sum(axis=1) >= intact_seeds(len(words), least)
            part, passages = part[able], np.where(inside[able], tokens.hashes[places[able]], 0)
            for (i, r, place), points in zip(part.tolist(), aligned(words, passages).tolist(), strict=True):
                if points / len(words) >= least:
                    found[r, i] = max(found.get((r, i), (0.0, 0)), (points / len(words), -max(0, place - int(tokens.first[r]))))
    return [(r, int(seeds.ids[i]), score, -place) for (r, i), (score, place) in sorted(found.items())]


def _matches(docs: DataFrame, seeds: Seeds, text: Column, least: float) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def search(texts: pa.Array) -> pa.Array:
        seeds, near, out = shared.value, shared.value.filter(), []
        for lo, hi, data, rows in row_blocks(texts):
            own: list[list[dict]] = [[] for _ in range(hi - lo)]
            for row, item, score, place in find(Tokens(data, rows, PLAIN_WORDS), seeds, near, least):
                own[row].append({"item_id": item, "score": score, "at_word": place})
            out += own
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("at_word", pa.int64())])))

    return F.arrow_udf(search, ArrayType(MATCH))(text)


def with_matches(docs: DataFrame, items: DataFrame, text: str = "text", to: str = "matches", least: float = 0.5) -> DataFrame:
    """Add column ``to``: an array of ``item_id``, ``score`` and ``at_word`` (about
    where the copy begins) for the test items found in each whole document.

    ``items`` has ``item_id`` and ``text``. ``score`` is the alignment's points
    for each word of the item: 1 for an exact copy. Words are compared without
    case and punctuation. Items of fewer than three words, or without an id or
    text, match nothing; a NULL document has no matches. Items that repeat an id
    are searched each.
    """
    words = F.lower(F.coalesce(F.col(text), F.lit("")))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    blocks = -(-items.count() // ITEMS)
    found = F.array().cast(ArrayType(MATCH))
    for block in range(blocks):
        # about ITEMS rows each, and at most a few times as many
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = F.concat(found, _matches(docs, seeds_of([r.item_id for r in rows], [r.text for r in rows], least), words, least))
    return docs.withColumn(to, found)
