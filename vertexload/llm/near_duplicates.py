"""Near-duplicate documents by Order MinHash.

A document's shingles are its runs of five words, numbered by occurrence. Each
hash function picks the two shingles with the smallest hashes and keeps them in
text order, so two documents agree on a sketch value only if they share both
shingles in the same order: a measure close to edit similarity.

Documents that agree on a value are first compared with the one among them that
agrees with the most others, and not with each other, so a group of any size
gives as many pairs as it has members. Pairs are checked by aligning their
shingles in order, within a band as wide as the least similarity allows. Classes
are the connected components of the pairs that pass.

Pages that share much text can be unlike that central one and still like each
other. So all documents that agree on a value and are in different classes are
sampled again: each keeps its minimum shingles in an order that puts rare ones
first, and as many of them as may be missing in a similar document, so any two
similar ones share one. The place of a shared shingle in that order bounds how many
more two documents can share, so what a whole family has in common, which comes
late, brings no two of its members together. Those that do meet are compared in
rounds, with a few of them first and with 64 times as many each time. Classes that
grow together in one round need no more comparisons in the next.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vertexload.llm.components import connected_components
from vertexload.llm.scratch import Scratch
from vertexload.llm.text_blocks import PLAIN_WORDS, Tokens, mixed, row_blocks, window_hashes, within_rows

SHINGLE_WORDS = 5
HASHES = 12
#: Sketch values on which two documents must agree to be compared; at a similarity of 0.8 one pair in 5,000 has fewer.
LEAST_AGREED = 2

_seeds = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (HASHES, 2), dtype=np.uint64) | np.uint64(1)
_LAST = np.uint64(2**64 - 1)


def numbered_shingles(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each row's shingles with their occurrence number, in text
    order, and the index of each row's first one."""
    at = within_rows(tokens.first, SHINGLE_WORDS)
    first = np.searchsorted(at, tokens.first)
    shingles = window_hashes(tokens.hashes, SHINGLE_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
    own = mixed(shingles + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    starts = np.flatnonzero(new)
    nth = np.empty(len(own), np.uint64)
    nth[order] = np.arange(len(own)) - np.repeat(starts, np.diff(np.append(starts, len(own))))
    return mixed(shingles + nth * np.uint64(0xA0761D6478BD642F)), first


def sketches(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have shingles, and their sketches."""
    sizes = np.diff(first)
    rows = np.flatnonzero(sizes)
    starts, sizes = first[rows], sizes[rows]
    out = np.zeros((len(rows), HASHES), np.uint64)
    if not len(rows):
        return rows, out
    for k, (times, plus) in enumerate(_seeds):
        hashed = (shingles ^ plus) * times
        hashed ^= hashed >> np.uint64(32)
        found = []
        for _ in range(2):
            least = np.minimum.reduceat(hashed, starts)
            at = np.flatnonzero(hashed == np.repeat(least, sizes))
            at = at[np.searchsorted(at, starts)]
            found.append((at, shingles[at]))
            hashed[at] = _LAST
        (a, x), (b, y) = found
        out[:, k] = mixed(np.where(a <= b, x, y) * np.uint64(3) + np.where(a <= b, y, x))
    return rows, out


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that two documents share in the same order, as a part of all
    their shingles; 0 if that is under ``least``.

    Numbered shingles are unique, so the longest common subsequence is the
    longest rising run of matched places. A match further off the diagonal than
    the number of shingles that may be missing can't be part of a good one.
    """
    together = len(a) + len(b)
    need = together * least / (1 + least)
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at - to) <= together - 2 * need
    at, to = at[inside], to[inside]
    if len(at) < need - 1e-9 or not together:
        return 0.0
    to = to[np.argsort(at)]
    if (np.diff(to) > 0).all():
        common = len(to)
    else:
        ends: list[int] = []
        for place in to.tolist():
            i = bisect_left(ends, place)
            ends[i : i + 1] = [place]
        common = len(ends)
    score = common / (together - common)
    return score if score >= least else 0.0


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row for each input row: ``key``, ``group_id`` and ``group_size``.

    ``group_id`` is the smallest key of the documents in the same class.
    Equal texts are always in one class, also if they are empty or have fewer
    than five words. Words are compared without case and punctuation. A NULL
    text is a class of its own. NULL keys are grouped too, but name no class.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(key).alias("key"), F.unhex(F.md5(text)).alias("copy"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, starts in row_blocks(batch.column(2)):
                shingles, first = numbered_shingles(Tokens(data, starts, PLAIN_WORDS))
                rows, values = sketches(shingles, first)
                sizes = np.zeros(hi - lo + 1, np.int32)
                sizes[rows + 1] = HASHES
                lists = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), values.ravel().view(np.int64))
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists, pa.array(np.diff(first))], ["key", "copy", "sketch", "shingles"])

    kind = docs.schema["key"].dataType.simpleString()
    lowered = docs.withColumn("text", F.lower("text"))
    all_docs = scratch.keep(lowered.mapInArrow(sketch, f"key {kind}, copy binary, sketch array<long>, shingles long"), "sketches")
    # one row for each different text, however many copies it has
    texts = all_docs.where("size(sketch) > 0").groupBy("copy").agg(F.first("sketch").alias("sketch"), F.first("shingles").alias("shingles"))
    texts = scratch.keep(texts, "different-texts")

    values = texts.select("copy", F.posexplode("sketch").alias("nth", "value"))
    shared = values.groupBy("nth", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.keep(values.join(shared, ["nth", "value"]), "members")
    central = members.groupBy("copy").agg(F.sum(F.log("n")).alias("weight"))
    hubs = members.join(central, "copy").groupBy("nth", "value").agg(F.max(F.struct("weight", "copy"))["copy"].alias("hub"))

    def likely(pairs: DataFrame) -> DataFrame:
        """The pairs that can be similar enough, by their lengths and sketches."""
        agreed = F.aggregate(F.zip_with("sketch", "hub_sketch", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
        both = pairs.join(texts, "copy").join(texts.select(F.col("copy").alias("hub"), F.col("sketch").alias("hub_sketch"), F.col("shingles").alias("hub_shingles")), "hub")
        return both.where(near_lengths & (agreed >= LEAST_AGREED)).select("copy", "hub")

    near_lengths = F.least("shingles", "hub_shingles") >= F.greatest("shingles", "hub_shingles") * (least - 1e-9)
    pairs = scratch.keep(likely(members.join(hubs, ["nth", "value"]).where("copy <> hub").select("copy", "hub").distinct()), "pairs")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, starts in row_blocks(batch.column(1)):
                own, first = numbered_shingles(Tokens(data, starts, PLAIN_WORDS))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(first.astype(np.int32), own.view(np.int64))], ["copy", "own"])

    def shingles_of(copies: DataFrame, name: str) -> DataFrame:
        """Each text's shingles in order, made once however often it is compared."""
        found = lowered.select("copy", "text").join(copies, "copy", "left_semi").groupBy("copy").agg(F.first("text").alias("text"))
        return scratch.keep(found.mapInArrow(shingle, "copy binary, own array<long>"), name)

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        (one, at), (other, to) = ((x.values.to_numpy(), x.offsets.to_numpy()) for x in (a, b))
        return pa.array([similarity(one[at[i] : at[i + 1]], other[to[i] : to[i + 1]], least) for i in range(len(a))], pa.float64())

    def alike(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
        # The columns of both sides keep their names, so that Spark shuffles the shingles once.
        both = pairs.select(F.col("copy").alias("a"), F.col("hub").alias("b")).join(bodies.alias("one"), F.expr("a = one.copy")).join(bodies.alias("other"), F.expr("b = other.copy"))
        return both.where(F.arrow_udf(compare, DoubleType())("one.own", "other.own") > 0).select("a", "b")

    def comparable(values: DataFrame) -> DataFrame:
        """Texts with enough of these sketch values to be similar to another one."""
        return values.groupBy("copy").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_AGREED).select("copy")

    # All comparisons read these shingles, so the texts are shuffled only once.
    shingled = shingles_of(comparable(members), "shingled")
    links = scratch.keep(alike(pairs, shingled), "links")
    scratch.drop("pairs")
    classes = connected_components(links)

    def in_classes(table: DataFrame) -> DataFrame:
        return table.join(classes.withColumnRenamed("node", "copy"), "copy", "left").withColumn("class", F.coalesce("component", "copy")).drop("component")

    def unsettled(placed: DataFrame, *bucket: str) -> DataFrame:
        """The rows of buckets that hold different classes."""
        mixed_up = placed.groupBy(*bucket).agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
        return placed.join(mixed_up, [*bucket], "left_semi")

    open_texts = comparable(unsettled(in_classes(members.select("copy", "nth", "value")), "nth", "value"))
    bodies = scratch.keep(shingled.join(open_texts, "copy", "left_semi"), "open")
    scratch.drop("members", "shingled")
    each = bodies.select("copy", F.explode("own").alias("bucket"))
    common = each.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    by_rarity = each.join(common, "bucket").groupBy("copy").agg(F.sort_array(F.collect_list(F.struct("n", "bucket"))).alias("common")).join(texts, "copy")
    # The rarest are those of one document only: they take their part of the sample, and match nothing.
    sampled = F.col("shingles") - F.ceil(F.col("shingles") * least - 1e-6) + 1 - (F.col("shingles") - F.size("common"))
    sample = F.slice("common", F.lit(1), F.greatest(sampled, F.lit(0)).cast("int"))["bucket"]
    rest = by_rarity.select("copy", "shingles", (F.col("shingles") - F.size("common")).alias("single"), F.posexplode(sample).alias("nth", "bucket"))
    # "later": the shingles after this one. Two texts share no more than those and the first one that they share.
    rest = scratch.keep(rest.select("copy", "shingles", "bucket", (F.col("shingles") - F.col("single") - F.col("nth") - 1).alias("later")), "rest")
    can_share = F.least("later", "hub_later") + 1 >= (F.col("shingles") + F.col("hub_shingles")) * (least / (1 + least)) - 1e-6
    # The shorter text of a pair has the stricter bound, so few of the rows can be its.
    shorter = F.col("later") + 1 >= F.col("shingles") * (2 * least / (1 + least)) - 1e-6
    largest = rest.where(shorter).groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
    # Digests are evenly spread, so the hubs of a round are those in a range of them.
    place = F.conv(F.hex(F.substring("copy", 1, 6)), 16, 10).cast("double") / 2**48 * largest
    done, turn = 0, 0
    while done < largest:
        reach = max(64, 64 * done)
        still = scratch.keep(unsettled(in_classes(rest), "bucket"), f"still-{turn}")
        hubs = still.where(shorter & (place >= done) & (place < reach))
        hubs = hubs.select("bucket", *(F.col(c).alias(f"hub_{c}") for c in ("class", "shingles", "later")), F.col("copy").alias("hub"))
        ordered = F.struct("hub_shingles", "hub") < F.struct("shingles", "copy")
        pairs = still.join(hubs, "bucket").where(ordered & F.expr("class <> hub_class") & near_lengths & can_share).select("copy", "hub").distinct()
        found = scratch.keep(alike(likely(pairs), bodies), f"links-{turn}")
        if not found.isEmpty():
            links = links.unionByName(found)
            classes = connected_components(links)
        scratch.drop(f"still-{turn}")
        done, turn = reach, turn + 1
    scratch.drop("rest", "open", "different-texts")

    placed = all_docs.select("key", "copy").join(classes.withColumnRenamed("node", "copy"), "copy", "left").select("key", F.coalesce("component", "copy").alias("class"))
    groups = placed.where("class is not null").groupBy("class").agg(F.min("key").alias("group_id"), F.count("*").alias("group_size"))
    found = placed.join(groups, "class", "left").select(F.col("key").alias(key), F.coalesce("group_id", F.when(F.col("class").isNull(), F.col("key"))).alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    found = scratch.keep(found, "groups")
    scratch.drop("sketches")
    return found


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """Keep one document of each class of :func:`near_duplicates`, the one with
    the smallest key, with all its columns.

    Of rows that repeat key and text, one is kept. Documents without a key are
    only compared with each other, and only equal texts go.
    """
    groups = near_duplicates(docs, key, text, least)
    first = groups.where(F.col("group_id") == F.col(key)).select(key).distinct().withColumn("__first", F.lit(True))
    found = docs.join(first, key, "left").where(F.col("__first") | F.col(key).isNull())
    return found.withColumn("__copy", F.md5(text)).dropDuplicates([key, "__copy"]).select(*docs.columns)
