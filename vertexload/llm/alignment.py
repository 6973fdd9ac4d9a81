"""Aligning the tokens of two tokenizers over whole document collections.

Both tokenizers cut the same bytes, so their tokens can be matched by where
they end. For each document, one dictionary per tokenizer leads from the byte
offset where a token ends to the number of tokens up to there. The offsets in
both are the cuts that the tokenizers share; in order, they slice both id lists
into groups that cover the same bytes. The last tokens of a group end together
and are linked.

How often two ids are linked in all documents tells how well they match. Linked
tokens end together, so one of them is the end of the other. The vocabularies
alone therefore bound how many different pairs there can be (a token has no
more ends than bytes), whatever the size of the collection, and the table of
counts is small enough to send to every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vertexload.llm.bpe import SPLIT_PATTERN
from vertexload.llm.pieces import SPACE
from vertexload.llm.scratch import Scratch

#: The faster library fails on runs of white space of about a million characters.
LONG_TEXT = 200_000

_ALIGNED = "n_a long, n_b long, groups string, links binary"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """A byte-level BPE vocabulary of the ``tokenizers`` library, applied to
    whole texts without special tokens."""

    def __init__(self, content: str):
        self.content, letters, whole = content, byte_letters(), json.loads(content)
        model, special = whole["model"], {token["id"] for token in whole["added_tokens"]}
        self.size_of = {i: len(token) for token, i in model["vocab"].items()}
        # Merges in the order of their ids are ranks, which the faster library takes too.
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        in_order = [model["vocab"][a + b] for a, b in pairs] == list(range(256, 256 + len(pairs)))
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if i not in special} if in_order else {}
        self.ranked = tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_str(self.content)
        library.encode_special_tokens = True
        return library

    def encode(self, text: str) -> list[int]:
        if self.ranked and len(text) < LONG_TEXT:
            return self.ranked.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


def shared_cuts(a: Iterable[int], b: Iterable[int]) -> tuple[list[int], list[int]]:
    """Where both id lists can be cut, given the lengths of their tokens in
    bytes: the numbers of tokens up to each cut, in order, for both lists."""
    ends_a, ends_b = (dict(zip(accumulate(sizes), count(1))) for sizes in (a, b))
    common = sorted(ends_a.keys() & ends_b.keys())
    return list(map(ends_a.__getitem__, common)), list(map(ends_b.__getitem__, common))


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.bytes, self.pieces = ByteEncoder(byte_vocabulary), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.piece_bytes = [piece_bytes(self.pieces, i) for i in range(self.pieces.get_piece_size())]
        self.piece_sizes = list(map(len, self.piece_bytes))
        # Every id as text, by what follows it in the list of groups.
        ids = range(max(len(self.piece_sizes), *self.bytes.size_of) + 1)
        self.inner, self.last_a, self.last_b = (np.array([f"{i}{sign}" for i in ids], object) for sign in ",|;")

    def align(self, text: str, b: list[int]) -> tuple[int, int, str, bytes]:
        """Align the tokens of a space and ``text`` with ``b``, the other
        tokenizer's: the numbers of tokens, the groups as text, and the links."""
        whole = " " + text
        if not text or b"".join(map(self.piece_bytes.__getitem__, b)) != whole.encode():
            return 0, 0, "", b""
        a = self.bytes.encode(whole)
        cuts_a, cuts_b = map(np.array, shared_cuts(map(self.bytes.size_of.__getitem__, a), map(self.piece_sizes.__getitem__, b)))
        a, b = np.array(a), np.array(b)
        # Each slice of a comes before the slice of b that covers the same bytes.
        before_a, before_b = np.append(0, cuts_b[:-1]), cuts_a
        named = np.empty(len(a) + len(b), object)
        named[np.arange(len(a)) + np.repeat(before_a, np.diff(cuts_a, prepend=0))] = self.inner[a]
        named[np.arange(len(b)) + np.repeat(before_b, np.diff(cuts_b, prepend=0))] = self.inner[b]
        last_a, last_b = a[cuts_a - 1], b[cuts_b - 1]
        named[cuts_a - 1 + before_a], named[cuts_b - 1 + before_b] = self.last_a[last_a], self.last_b[last_b]
        return len(a), len(b), "".join(named.tolist())[:-1], np.stack([last_a, last_b], 1).astype("<u4").tobytes()


def piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    """The bytes that a piece stands for."""
    piece = model.id_to_piece(i)
    return bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(SPACE, " ").encode()


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def align(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode a space and every whole text with both tokenizers and align the
    tokens; return ``key``, ``n_a``, ``n_b``, ``groups`` and ``links``.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    ``links`` holds the two ids that end each group, all as little-endian
    unsigned 32-bit integers. A text that is NULL or empty, or that a tokenizer
    changes (U+2581 becomes a space), has no tokens: zeros and empty values.
    Each input row gives one output row, whatever its key (NULL and repeated
    keys included). Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    key_type = docs.schema[key].dataType.simpleString()

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*shared.value)
        for batch in batches:
            for lo in range(0, len(batch), 100):
                keys, texts = batch.slice(lo, 100).columns
                texts = texts.fill_null("").to_pylist()
                found = zip(*map(tokens.align, texts, tokens.pieces.encode(texts, num_threads=1)))
                types = pa.int64(), pa.int64(), pa.string(), pa.binary()
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, found, types)], [key, "n_a", "n_b", "groups", "links"])

    return docs.select(key, text).mapInArrow(align_batches, f"`{key}` {key_type}, {_ALIGNED}")


def _pair_codes(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One number for each link of a column, and where each row's links end."""
    ids = np.frombuffer(b"".join(links.fill_null(b"").to_pylist()), "<u4").astype(np.int64)
    sizes = pc.binary_length(links.fill_null(b"")).to_numpy() // 8
    return (ids[::2] << 32) + ids[1::2], np.cumsum(np.append(0, sizes))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair of ids: a, b, n."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pair_codes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])

    return aligned.select("links").mapInArrow(count_pairs, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose count is the highest of their second id
    (ties included), and ``count_sum``, the sum of the links' counts."""
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    # At most one pair for each end of each token of the two vocabularies.
    table = counts.select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "n", best.alias("best")).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    @F.arrow_udf("n_best long, count_sum long")
    def sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, n, best = shared.value
        for links in batches:
            codes, ends = _pair_codes(links)
            found = np.searchsorted(pairs, codes)
            yield pa.StructArray.from_arrays([np.diff(np.append(0, np.cumsum(of[found], dtype=np.int64))[ends]) for of in (best, n)], ["n_best", "count_sum"])

    return aligned.withColumn("_sums", sums("links")).select("*", "_sums.*").drop("_sums")


def with_collection_counts(aligned: DataFrame) -> DataFrame:
    """:func:`with_link_counts` with the counts of all of ``aligned``, which is
    written once: the counts need all of it before the first row is complete."""
    aligned = Scratch(aligned.sparkSession, "alignment").keep(aligned, "aligned")
    return with_link_counts(aligned, link_counts(aligned))


def read_vocabulary(name: str) -> str:
    """A ``.json`` vocabulary of the folder that the environment names in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
