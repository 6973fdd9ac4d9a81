"""Removing passages that repeat an earlier one, word for word.

A passage counts if it has at least ``window`` words. Comparing all windows of
a corpus needs a long hash and a place for each, so most are ruled out first:

1. Every document is cut into reference blocks of half a window that don't
   overlap. Any repeated window holds at least one whole reference block of its
   earlier copy. So all runs of that many words probe the index of reference
   blocks. The index needs short hashes only, and no places.
2. Hits are extended to the windows that contain them. Only these are compared
   in full, by a 64-bit hash. The earliest copy of each stays, and the maximal
   repeats around the others go.

The texts are packed into chunks and written to the shared folder once. Chunks
send their different hashes, sorted, to the tasks that own a range of hashes,
and get an answer for each. So a passage that is in every document is sent once
for each chunk, and no task gets all its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.llm.scratch import owners_for
from vertexload.llm.text_blocks import SPACED_WORDS, Tokens, pack_bytes, pack_numbers, row_blocks, unpack_bytes, unpack_numbers, window_hashes, within_rows
from vertexload.session import new_work_dir

CHUNK_BYTES = 8 << 20
#: Words for each owner of a range of hashes, so that what one task holds doesn't grow with the corpus.
OWNER_WORDS = 32_000_000

_CHUNK = "chunk long, words long, keys binary, rows binary, text binary"
_ASK = "owner int, chunk long, hashes binary, notes binary"
_ASK_ARROW = pa.schema([("owner", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("notes", pa.binary())])
_ANSWER = "chunk long, owner int, answer binary"
_ANSWER_ARROW = pa.schema([("chunk", pa.int64()), ("owner", pa.int32()), ("answer", pa.binary())])


class Chunk:
    """The words of some documents, and their keys (NULL counts as the greatest)."""

    def __init__(self, row: dict):
        self.text = np.frombuffer(unpack_bytes(row["text"]), np.uint8)
        rows = unpack_numbers(row["rows"]).astype(np.int64)
        self.keys = np.frombuffer(unpack_bytes(row["keys"]), np.int64)
        self.tokens = Tokens(self.text, rows, SPACED_WORDS)

    def anchors(self, window: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start of each half window, its short hash, the different hashes in
        order, and notes on them: 1 for a reference block, 2 if it is repeated here."""
        at = within_rows(self.tokens.first, window // 2)
        hashes = window_hashes(self.tokens.hashes, window // 2)[at] >> np.uint64(64 - bits) if len(at) else np.zeros(0, np.uint64)
        row = np.searchsorted(self.tokens.first, at, "right") - 1
        reference = (at - self.tokens.first[row]) % (window // 2) == 0
        different, n = np.unique(hashes, return_counts=True)
        notes = np.where(n > 1, 2, 0)
        notes[np.searchsorted(different, hashes[reference])] |= 1
        return at, hashes, different, notes

    def first_windows(self, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the windows at ``at``, the different ones in order, and for
        each the index in ``at`` of its earliest copy here."""
        hashes = window_hashes(self.tokens.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
        row = np.searchsorted(self.tokens.first, at, "right") - 1
        by_place = np.lexsort((at, row, self.keys[row]))
        different, first = np.unique(hashes[by_place], return_index=True)
        return hashes, different, by_place[first]

    def key_of(self, at: np.ndarray) -> np.ndarray:
        return self.keys[np.searchsorted(self.tokens.first, at, "right") - 1]


def _shares(hashes: np.ndarray, bits: int, owners: int) -> Iterator[tuple[int, slice]]:
    """The ranges of sorted hashes, and who owns them."""
    owner = ((hashes >> np.uint64(max(0, bits - 32))) * np.uint64(owners) >> np.uint64(min(bits, 32))).astype(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(owner)]])
    for lo, hi in zip(cuts, cuts[1:], strict=False):
        if hi > lo:
            yield int(owner[lo]), slice(lo, hi)


def _ask(chunk: int, hashes: np.ndarray, notes: np.ndarray, bits: int, owners: int) -> pa.Table:
    rows = [{"owner": owner, "chunk": chunk, "hashes": pack_numbers(np.diff(hashes[at], prepend=np.uint64(0))), "notes": pack_numbers(notes[at])} for owner, at in _shares(hashes, bits, owners)]
    return pa.Table.from_pylist(rows, schema=_ASK_ARROW)


def _answered(judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Answer all that a range's owner was asked. ``judge`` gets all hashes (as
    numbers of the different ones), the notes and the asking chunks."""
    def answer(table: pa.Table) -> pa.Table:
        rows = table.select(["chunk", "owner", "hashes", "notes"]).sort_by("chunk").to_pylist()
        hashes = [np.cumsum(unpack_numbers(row["hashes"]), dtype=np.uint64) for row in rows]
        sizes = [len(h) for h in hashes]
        _, same = np.unique(np.concatenate(hashes), return_inverse=True)
        found = judge(same, np.concatenate([unpack_numbers(row["notes"]) for row in rows]).astype(np.int64), np.repeat(np.arange(len(rows)), sizes))
        answers = np.split(found, np.cumsum(sizes)[:-1])
        return pa.Table.from_pylist([{"chunk": r["chunk"], "owner": r["owner"], "answer": pack_bytes(np.packbits(a).tobytes())} for r, a in zip(rows, answers, strict=True)], schema=_ANSWER_ARROW)
    return answer


def _is_shared(same: np.ndarray, notes: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Whether a hash is a reference block's and has another copy."""
    n = np.bincount(same) + np.bincount(same, notes & 2).astype(np.int64)
    return ((n > 1) & (np.bincount(same, notes & 1) > 0))[same]


def _is_later(same: np.ndarray, keys: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Whether another chunk has an earlier copy."""
    order = np.lexsort((chunk, keys, same))
    first = np.ones(len(same), bool)
    first[1:] = same[order][1:] != same[order][:-1]
    out = np.empty(len(same), bool)
    out[order] = ~first
    return out


def _read(answers: list[dict], hashes: np.ndarray, bits: int, owners: int) -> np.ndarray:
    by_owner = {row["owner"]: row["answer"] for row in answers}
    out = np.zeros(len(hashes), bool)
    for owner, at in _shares(hashes, bits, owners):
        out[at] = np.unpackbits(np.frombuffer(unpack_bytes(by_owner[owner]), np.uint8), count=at.stop - at.start)
    return out


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Remove every word that a repeated window covers: ``key``, ``text`` (the
    kept words, joined by single spaces), ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space, compared as they are. A
    window is repeated if the same words also start earlier: in a document with
    a smaller key, or before it in the same document. Windows are judged on the
    input, not on what is left. A NULL text has no words; a NULL key comes last.
    Of rows with equal keys, one counts as the earlier. ``window`` is even.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "passages")
    last = 2**63 - 1

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi, data, rows in row_blocks(batch.column(1), CHUNK_BYTES):
                keys = batch.column(0).slice(lo, hi - lo).fill_null(last).to_numpy()
                words = len(Tokens(data, rows, SPACED_WORDS).hashes)
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "words": [words], "keys": [pack_bytes(keys.tobytes())], "rows": [pack_numbers(rows)], "text": [pack_bytes(data.tobytes())]})
                chunk += 1

    chunks = kept(docs.select(F.col(key).cast("long"), text).mapInArrow(pack, _CHUNK), "chunks")
    total = chunks.agg(F.sum("words")).first()[0] or 0
    owners = owners_for(spark, total, OWNER_WORDS)
    bits = min(64, max(32, int(total).bit_length() + 8))  # one false hit in some hundred probes

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                _, _, different, notes = Chunk(row).anchors(window, bits)
                yield from _ask(row["chunk"], different, notes, bits, owners).to_batches()

    def extend(texts: pa.Table, answers: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        chunk = Chunk(row)
        at, hashes, different, _ = chunk.anchors(window, bits)
        hit = np.zeros(len(chunk.tokens.hashes) + window, np.int64)
        hit[at[_read(answers.to_pylist(), different, bits, owners)[np.searchsorted(different, hashes)]]] = 1
        hits = np.concatenate([[0], np.cumsum(hit)])
        windows = within_rows(chunk.tokens.first, window)
        windows = windows[hits[windows + window // 2] > hits[windows]]
        _, different, first = chunk.first_windows(windows, window)
        return _ask(row["chunk"], different, chunk.key_of(windows[first]).view(np.uint64), 64, owners)

    def remove(texts: pa.Table, asked: pa.Table) -> pa.Table:
        chunk = Chunk(texts.to_pylist()[0])
        tokens = chunk.tokens
        later = [np.zeros(0, np.uint64)]
        for row in asked.to_pylist():
            hashes = np.cumsum(unpack_numbers(row["hashes"]), dtype=np.uint64)
            later.append(hashes)
        windows = within_rows(tokens.first, window)
        hashes, _, first = chunk.first_windows(windows, window)
        repeated = np.ones(len(windows), bool)
        repeated[first] = False
        repeated |= np.isin(hashes, np.concatenate(later))
        edges = np.zeros(len(tokens.hashes) + 1, np.int64)
        np.add.at(edges, windows[repeated], 1)
        np.add.at(edges, windows[repeated] + window, -1)
        keep = np.cumsum(edges[:-1]) == 0
        text, out = chunk.text.tobytes(), []
        for a, b in zip(tokens.first, tokens.first[1:], strict=False):
            mine = np.flatnonzero(keep[a:b]) + a
            out.append(b" ".join([text[i:j] for i, j in zip(tokens.starts[mine].tolist(), tokens.ends[mine].tolist(), strict=True)]).decode("utf-8", "replace"))
        n = np.diff(tokens.first)
        removed = n - np.diff(np.concatenate([[0], np.cumsum(keep)])[tokens.first])
        keys = pa.array(chunk.keys, mask=chunk.keys == last)
        return pa.table({key: keys, "text": pa.array(out, pa.string()), "n_words": n, "n_removed": removed})

    def later_hashes(table: pa.Table) -> pa.Table:
        """Keep of each question the hashes that have an earlier copy elsewhere."""
        answers = {row["chunk"]: row["answer"] for row in _answered(_is_later)(table).to_pylist()}
        rows = []
        for row in table.to_pylist():
            hashes = np.cumsum(unpack_numbers(row["hashes"]), dtype=np.uint64)
            is_later = np.unpackbits(np.frombuffer(unpack_bytes(answers[row["chunk"]]), np.uint8), count=len(hashes)).astype(bool)
            rows.append(row | {"hashes": pack_numbers(np.diff(hashes[is_later], prepend=np.uint64(0))), "notes": None})
        return pa.Table.from_pylist(rows, schema=_ASK_ARROW)

    by_chunk = chunks.groupBy("chunk")
    shared = chunks.mapInArrow(probe, _ASK).repartition(owners, "owner").groupBy("owner").applyInArrow(_answered(_is_shared), _ANSWER)
    asked = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(extend, _ASK)
    later = asked.repartition(owners, "owner").groupBy("owner").applyInArrow(later_hashes, _ASK)
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(remove, f"`{key}` long, text string, n_words long, n_removed long")
