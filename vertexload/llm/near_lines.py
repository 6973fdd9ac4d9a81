"""Removing lines that repeat an earlier line, up to one changed word.

Two lines are within one word edit if they are equal after at most one word is
deleted from each. So every line would emit all its variants with one word
deleted, as hashed keys, and lines with equal keys are candidates. Most lines
can't have a partner, though: if two lines differ in one word, they share their
first or their last half. Only lines that share a half with a different line
emit variants, which keeps the join small and loses nothing.

For a key only the earliest line is kept while grouping, so a line with any
number of copies costs each task one row. Pairs are then verified on the words
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from vertexload.llm.scratch import Scratch
from vertexload.llm.text_blocks import _BASE, PLAIN_WORDS, Tokens, column_bytes, mixed, powers, row_blocks

#: One changed word leaves four fifths of a line of five words. Among shorter
#: lines, which share less, only those with equal words count as repeats.
LEAST_WORDS = 5

_LINE = "document long, place long, line int, whole long, halves array<long>"
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))


def split_lines(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The start of every line of a block; rows start lines too, and one more entry marks the end."""
    return np.unique(np.concatenate([rows, np.flatnonzero(data == 0x0A) + 1]))


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums over which the words from i to j hash to (s[j] - s[i]) / base^i."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes)), dtype=np.uint64)])


def part_hash(sums: np.ndarray, down: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    return mixed((sums[j] - sums[i]) * down[i] + (j - i).astype(np.uint64))


def line_keys(tokens: Tokens, lines: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line: its number of words, its hash, and four hashes of halves.

    A partner with one word less has its halves one word shorter, so each line
    gives the halves for its own length and for one less.
    """
    first = np.searchsorted(tokens.starts, lines)
    a, b = first[:-1], first[1:]
    sums = prefix_sums(tokens.hashes)
    down = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(tokens.hashes), _BACK, np.uint64)]))
    n = b - a
    halves = []
    for size in (n, np.maximum(n - 1, 0)):
        left = size // 2
        halves += [part_hash(sums, down, a, a + left), ~part_hash(sums, down, b - (size - left), b)]
    return n, part_hash(sums, down, a, b), np.stack(halves, axis=1)


def variants(words: np.ndarray, left: bool, right: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a line's variants with one word deleted: first those in which
    the deleted word's place counts (a word was changed there), then those in
    which it doesn't (a word was added). If only the ``left`` or ``right`` half
    is shared with other lines, the word is in the other one."""
    n = len(words)
    sums, up = prefix_sums(words), powers(n + 1)
    middle = (n - 1) // 2
    at = np.arange(0 if right else middle, n if left else middle + 1)
    rest = sums[at] + (sums[n] - sums[at + 1]) * _BACK
    return mixed(rest * np.uint64(5) + up[at]), mixed(rest + np.uint64(n - 1))


def one_edit(a: list[int], b: list[int]) -> bool:
    """Whether at most one word must be changed, added or deleted."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_lines", least_words: int = LEAST_WORDS) -> DataFrame:
    """Drop every line for which an earlier one has the same words, or differs
    in one word, where the longer of both has at least ``least_words``; add the
    count ``removed``.

    Earlier means a smaller ``key``, or the same document and a line before; of
    different texts under one key, the line with the smaller number is earlier.
    Lines are judged on the input, not on what is left. Words are compared
    without case and punctuation; lines without words stay. Rows that repeat
    both key and text count as one document. A NULL key comes last; a NULL text
    stays NULL. All columns are kept.
    """
    scratch = Scratch(docs.sparkSession, "near-lines")
    document = F.xxhash64(F.col(key), F.col(text))
    narrow = docs.select(document.alias("document"), F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)).alias("place"), F.lower(text).alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, rows in row_blocks(batch.column(2)):
                starts = split_lines(data, rows)
                n, whole, halves = line_keys(Tokens(data, rows, PLAIN_WORDS), starts, least_words)
                row = np.searchsorted(rows, starts[:-1], "right") - 1
                number = np.arange(len(row)) - np.searchsorted(row, row)
                real = n > 0
                sizes = np.where(n[real] >= least_words - 1, 4, 0)  # one less, as a word may be missing
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), halves[real][sizes > 0].ravel().view(np.int64))
                at = pa.array(row[real])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo).take(at), batch.column(1).slice(lo, hi - lo).take(at), pa.array(number[real].astype(np.int32)), pa.array(whole[real].view(np.int64)), lists],
                    ["document", "place", "line", "whole", "halves"],
                )

    where = F.struct("place", "line", "document")
    lines = scratch.keep(narrow.mapInArrow(keys, _LINE), "lines")
    first = scratch.keep(lines.groupBy("whole").agg(F.min(where).alias("first"), F.count("*").alias("n"), F.any_value("halves").alias("halves")), "first")

    # lines that share a half with a different line
    halves = first.select("whole", F.posexplode("halves").alias("side", "half"))
    common = halves.groupBy("half").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least <> most").select("half")
    close = halves.join(common, "half", "left_semi").groupBy("whole").agg(F.bool_or(F.col("side") % 2 == 0).alias("left"), F.bool_or(F.col("side") % 2 == 1).alias("right"))
    close = scratch.keep(first.join(close, "whole").select("whole", "first", "left", "right"), "places")

    def words_of(texts: pa.Array, numbers: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        for i in range(len(texts)):
            data, rows = column_bytes(texts.slice(i, 1))
            starts, tokens = split_lines(data, rows), Tokens(data, rows, PLAIN_WORDS)
            first = np.searchsorted(tokens.starts, starts)
            yield i, [tokens.hashes[first[k] : first[k + 1]] for k in numbers[i].as_py()]

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 200):
                part = batch.slice(lo, 200)
                found = [w for _, own in words_of(part.column(0), part.column(1)) for w in own]
                yield pa.RecordBatch.from_arrays([part.column(2).flatten(), pa.array([w.view(np.int64) for w in found], pa.list_(pa.int64()))], ["whole", "words"])

    wanted = close.groupBy(F.col("first.document").alias("document")).agg(F.collect_list(F.struct(F.col("first.line").alias("line"), "whole")).alias("lines"))
    bodies = narrow.dropDuplicates(["document"]).join(wanted, "document").select("text", F.col("lines.line").alias("line"), F.col("lines.whole").alias("whole"))
    close = scratch.keep(close.join(bodies.mapInArrow(words, "whole long, words array<long>"), "whole"), "close")
    scratch.drop("places")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                own = part.column(1)
                variant, kind, sizes = [], [], []
                for i, (left, right) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)):
                    line = own[i].values.to_numpy().view(np.uint64)
                    changed, added = variants(line, left, right)
                    itself = mixed(prefix_sums(line)[-1:] + np.uint64(len(line)))
                    variant += [changed, added, itself]
                    kind += [np.zeros(len(changed), np.int8), np.ones(len(added), np.int8), np.full(1, 2, np.int8)]
                    sizes.append(2 * len(changed) + 1)
                at = pa.array(np.repeat(np.arange(len(part)), sizes))
                yield pa.RecordBatch.from_arrays([part.column(0).take(at), pa.array(np.concatenate(variant).view(np.int64)), pa.array(np.concatenate(kind))], ["whole", "variant", "kind"])

    emitted = close.select("whole", "words", "left", "right").mapInArrow(emit, "whole long, variant long, kind byte")
    # Variants are the bulk of the data, and few are shared. Those are found by
    # their hashes alone, and only they are joined and compared from then on.
    shared = scratch.keep(emitted.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1").select("variant"), "shared")
    met = scratch.keep(emitted.select("variant", "kind", "whole").join(shared, "variant", "left_semi"), "met")
    # A changed word meets a changed word; a line with a word deleted meets a whole line, and the reverse.
    side = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("place", "line", "whole")))
    placed = met.join(close.select("whole", "first.place", "first.line"), "whole")
    earliest = placed.groupBy("variant").agg(side(0).alias("changed"), side(1).alias("longer"), side(2).alias("shorter"))
    partner = F.when(F.col("kind") == 0, F.col("changed")).when(F.col("kind") == 1, F.col("shorter")).otherwise(F.col("longer"))
    pairs = met.join(earliest, "variant").select("whole", partner["whole"].alias("partner")).where("partner <> whole").distinct()

    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([max(len(x), len(y)) >= least_words and one_edit(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.bool_())

    known = close.select("whole", F.struct("first.place", "first.line", "whole").alias("at"), "words")
    near = (
        pairs.join(known, "whole").join(known.select(F.col("whole").alias("partner"), F.col("at").alias("partner_at"), F.col("words").alias("partner_words")), "partner")
        .where("partner_at < at").where(F.arrow_udf(verify, BooleanType())("words", "partner_words")).select("whole").distinct().withColumn("near", F.lit(True))
    )
    repeats = first.where("n > 1").select("whole", "first").join(near, "whole", "full")
    gone = lines.select("document", "place", "line", "whole").join(repeats, "whole").where(F.col("near") | (where != F.col("first")))
    gone = scratch.keep(gone.select("document", "line").distinct().groupBy("document").agg(F.sort_array(F.collect_list("line")).alias("gone")), "gone")
    scratch.drop("lines", "first", "close", "shared", "met")

    marked = docs.withColumn("__document", document).join(gone.withColumnRenamed("document", "__document").withColumnRenamed("gone", "__gone"), "__document", "left")
    return marked.withColumns({text: _without(text, "__gone"), removed: F.coalesce(F.size("__gone"), F.lit(0))}).drop("__document", "__gone")


def _drop_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    out = []
    for i, numbers in enumerate(gone.to_pylist()):
        drop = set(numbers)
        out.append("\n".join(line for k, line in enumerate(texts[i].as_py().split("\n")) if k not in drop))
    return pa.array(out, pa.string())


def _without(text: str, gone: str) -> Column:
    """``text`` without the lines numbered in ``gone``."""
    return F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.arrow_udf(_drop_lines, StringType())(F.coalesce(text, F.lit("")), F.coalesce(gone, F.array().cast("array<int>"))))
