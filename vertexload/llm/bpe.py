"""Byte-level BPE encoding and decoding of whole document collections.

Most pre-tokens of a corpus are repeats, so each distinct one is encoded only
once. Documents are cut into chunks; a chunk sends its distinct pre-tokens to
the task that owns them (by hash), and keeps the order of all its pre-tokens as
a packed sequence of positions. The owner encodes each distinct pre-token once
and sends the ids back to every chunk that asked, where the documents are put
together again by position. A very frequent word is sent once per chunk, not
once per occurrence, so no task grows with a word's frequency.

Decoding looks every id up in the table of token bytes. That table is the
vocabulary, whose size doesn't depend on the corpus, so it is broadcast.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from vertexload.llm.scratch import owners_for
from vertexload.llm.text_blocks import pack_bytes, pack_numbers, unpack_bytes, unpack_numbers

#: What splits a text into pre-tokens. White space is Unicode's property, as in the reference tokenizer.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 8_000_000
#: Text for each owner of pre-tokens, so that what one task holds doesn't grow with the corpus.
OWNER_BYTES = 256 << 20
#: Compression of what chunks send; it moves twice, so it is worth more time than usual.
LEVEL = 9

_MESSAGE = "owner int, chunk long, kind string, codes binary, words binary, sizes binary"
_MESSAGE_ARROW = pa.schema([("owner", pa.int32()), ("chunk", pa.int64()), ("kind", pa.string()), ("codes", pa.binary()), ("words", pa.binary()), ("sizes", pa.binary())])


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file (a vocabulary: at most a few MB)."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> tiktoken.Encoding:
    """Takes every input as one pre-token."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    space = r"\p{White_Space}"
    return regex.compile(SPLIT_PATTERN.replace(r"[^\s", rf"[^{space}").replace(r"\S", rf"[^{space}]").replace(r"\s", space))


def pre_tokens(text: str) -> list[str]:
    return _splitter().findall(text)


def _message(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{f.name: columns.get(f.name) for f in _MESSAGE_ARROW}], schema=_MESSAGE_ARROW)


def _chunk_messages(chunk: int, keys: pa.Array, texts: list[str | None], owners: int) -> Iterator[pa.RecordBatch]:
    import pandas as pd

    # Only distinct words stay in memory; every occurrence is a number.
    number: dict[str, int] = {}
    order = []
    for text in texts:
        order.append(np.array([number.setdefault(word, len(number)) for word in pre_tokens(text)] if text else [], np.int32))
    counts = np.array([len(found) for found in order], np.int64)
    codes, distinct = np.concatenate(order).astype(np.int64), np.array(list(number), object)
    del number, order
    # Words are numbered as they appear, so a word's first place needs no number: 0 stands for the next new one.
    new = np.zeros(len(codes), bool)
    new[np.unique(codes, return_index=True)[1]] = True
    rows = pa.table({"key": keys}).to_batches()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("key", keys.type)])) as out:
        for batch in rows:
            out.write_batch(batch)
    yield _message(owner=chunk % owners, chunk=chunk, kind="order", codes=pack_numbers(np.where(new, 0, codes + 1), LEVEL), words=sink.getvalue().to_pybytes(), sizes=pack_numbers(counts))
    if not len(distinct):
        return
    owner = pd.util.hash_array(distinct, categorize=False) % owners
    by_owner = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[by_owner])) + 1
    for mine in np.split(by_owner, cuts):
        encoded = [distinct[i].encode("utf-8", "surrogatepass") for i in mine]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        yield _message(owner=int(owner[mine[0]]), chunk=chunk, kind="words", codes=pack_numbers(np.diff(mine, prepend=0)), words=pack_bytes(b"".join(encoded), LEVEL), sizes=pack_numbers(sizes, LEVEL))


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", owners: int | None = None) -> DataFrame:
    """Encode every whole text; return ``key`` and ``ids``.

    ``ids`` holds a document's token ids as little-endian unsigned 32-bit
    integers. A NULL or empty text gives empty ``ids``. Each input row gives one
    output row, whatever its key (NULL and repeated keys included). Other
    columns are left out.
    """
    spark = docs.sparkSession
    if owners is None:
        owners = owners_for(spark, docs.agg(F.sum(F.octet_length(text))).first()[0] or 0, OWNER_BYTES)
    shared = spark.sparkContext.broadcast(ranks)
    key_type = docs.schema[key].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same input partition always gives the same chunk numbers, so a
        # task that runs again after a lost executor repeats its messages.
        chunk = TaskContext.get().partitionId() << 32
        keys, texts, size = [], [], 0
        for batch in batches:
            lo = 0
            for i, value in enumerate(batch.column(1)):
                value = value.as_py()
                texts.append(value)
                size += len(value or "")
                if size >= CHUNK_CHARS:
                    keys.append(batch.column(0).slice(lo, i + 1 - lo))
                    yield from _chunk_messages(chunk, pa.concat_arrays(keys), texts, owners)
                    chunk, keys, texts, size, lo = chunk + 1, [], [], 0, i + 1
            if lo < len(batch):
                keys.append(batch.column(0).slice(lo))
        if texts:
            yield from _chunk_messages(chunk, pa.concat_arrays(keys), texts, owners)

    def encode_owned(table: pa.Table) -> pa.Table:
        encoder, known, out = _encoder(shared.value), {}, []
        for row in table.to_pylist():
            if row["kind"] == "order":
                out.append(row)
                continue
            data, ends = unpack_bytes(row["words"]), np.cumsum(unpack_numbers(row["sizes"])).tolist()
            ids, lo = [], 0
            for hi in ends:
                word = data[lo:hi]
                found = known.get(word)
                if found is None:
                    found = known[word] = encoder.encode_ordinary(word.decode("utf-8", "surrogatepass"))
                ids.append(found)
                lo = hi
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for found in ids for i in found), np.int64, int(sizes.sum()))
            out.append(row | {"kind": "ids", "words": pack_numbers(flat, LEVEL), "sizes": pack_numbers(sizes, LEVEL)})
        return pa.Table.from_pylist(out, schema=_MESSAGE_ARROW)

    def assemble(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        order = next(row for row in rows if row["kind"] == "order")
        found = [(np.cumsum(unpack_numbers(r["codes"]).astype(np.int64)), unpack_numbers(r["sizes"]), unpack_numbers(r["words"])) for r in rows if r["kind"] == "ids"]
        codes, counts = unpack_numbers(order["codes"]).astype(np.int64), unpack_numbers(order["sizes"]).astype(np.int64)
        codes = np.where(codes == 0, np.cumsum(codes == 0) - 1, codes - 1)
        keys = pa.ipc.open_stream(order["words"]).read_all().column(0).combine_chunks()
        size = np.zeros(sum(len(c) for c, _, _ in found), np.int64)
        start, base = np.zeros_like(size), 0
        for mine, sizes, ids in found:
            size[mine] = sizes
            start[mine] = base + np.cumsum(sizes.astype(np.int64)) - sizes.astype(np.int64)
            base += len(ids)
        ids = np.concatenate([ids.astype("<u4") for _, _, ids in found]) if found else np.zeros(0, "<u4")
        sizes = size[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        tokens = ids[np.repeat(start[codes] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])] * 4
        column = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(tokens)])
        return pa.table({key: keys, "ids": column.cast(pa.binary())})

    messages = docs.select(key, text).mapInArrow(split, _MESSAGE)
    encoded = messages.repartition(owners, "owner").groupBy("owner").applyInArrow(encode_owned, _MESSAGE)
    return encoded.groupBy("chunk").applyInArrow(assemble, f"`{key}` {key_type}, ids binary")


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add column ``to``: the bytes that the token ids in ``ids`` stand for.
    NULL gives NULL; an id outside the vocabulary is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index(ids)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in _ranks(shared.value).items()}
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                texts = [None if x is None else b"".join(map(table.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, to])

    return encoded.mapInArrow(look_up, StructType([*encoded.schema, StructField(to, BinaryType())]))


def vocabulary_path(name: str) -> str:
    """A rank file of the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``key``, ``ids`` and ``decoded`` of every document."""
    ranks = read_ranks(ranks_path)
    return decode(encode(docs, ranks), ranks)
