"""Vectorised word hashing of Arrow text columns, and compact number packing.

Operators that compare words across documents need one 64-bit number per word,
not a Python string. The functions here read the UTF-8 bytes of an Arrow column
directly, about a megabyte at a time, so memory stays bounded by the block (or
by one document, if it is longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Words are runs of bytes that are not white space (space, tab to carriage return).
SPACED_WORDS = np.ones(256, np.uint8)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = 0

#: Words are runs of letters and digits; bytes beyond ASCII count as letters.
PLAIN_WORDS = np.zeros(256, np.uint8)
PLAIN_WORDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

#: Like PLAIN_WORDS, and runs of other printable signs are tokens of their own.
WORDS_AND_SIGNS = np.full(256, 2, np.uint8)
WORDS_AND_SIGNS[PLAIN_WORDS == 1] = 1
WORDS_AND_SIGNS[: 0x21] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2^64."""
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start in them (one more
    entry marks the end). NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    at = np.frombuffer(starts, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def row_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, starts)`` for runs of whole rows of
    about ``limit`` bytes; a longer row is a block of its own."""
    data, at = column_bytes(column)
    lo = 0
    while lo < len(at) - 1:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield lo, hi, data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        lo = hi


class Tokens:
    """Tokens of a block: ``hashes``, byte ``starts`` and ``ends``, and for each
    row the index of its first token in ``first`` (one more entry at the end)."""

    def __init__(self, data: np.ndarray, rows: np.ndarray, classes: np.ndarray):
        kind = classes[data]
        edge = np.empty(len(data), bool)
        edge[:1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        edge[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(data))
        if len(starts):
            within = np.arange(len(data), dtype=np.int32) - np.repeat(starts, ends - starts).astype(np.int32)
            sums = np.add.reduceat(_BYTE_VALUES[data] * powers(int((ends - starts).max()))[within], starts)
        else:
            sums = np.zeros(0, np.uint64)
        real = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
        self.hashes, self.starts, self.ends = mixed(sums[real]), starts[real], ends[real]
        self.first = np.searchsorted(self.starts, rows)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive entries."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= _BASE
        out += words[k : k + n]
    return mixed(out)


def within_rows(first: np.ndarray, width: int) -> np.ndarray:
    """The indexes of windows of ``width`` tokens that don't cross a row's end."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def pack_numbers(x: np.ndarray, level: int = 1) -> bytes:
    """Compress non-negative whole numbers: like bytes side by side, then zstd."""
    x = np.ascontiguousarray(x, "<u8")
    width = max(1, (int(x.max(initial=0)).bit_length() + 7) // 8)
    planes = x.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return width.to_bytes(1, "little") + len(x).to_bytes(8, "little") + pack_bytes(planes, level)


def unpack_numbers(blob: bytes) -> np.ndarray:
    width, n = blob[0], int.from_bytes(blob[1:9], "little")
    planes = np.frombuffer(unpack_bytes(blob[9:]), np.uint8).reshape(width, n)
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view("<u8")


def pack_bytes(data: bytes, level: int = 1) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def unpack_bytes(blob: bytes) -> bytes:
    n = int.from_bytes(blob[:8], "little")
    return pa.decompress(blob[8:], decompressed_size=n, codec="zstd", asbytes=True) if n else b""
