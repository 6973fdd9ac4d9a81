"""SentencePiece BPE encoding and decoding of whole document collections.

The encoder keeps one entry for each prefix of a text: the last piece of that
prefix's encoding. There is exactly one, because a row of pieces is the BPE
encoding of its text if and only if each piece is its own encoding and each two
neighbours stay apart when they are encoded together. An automaton over the
vocabulary finds the pieces that end at each character, a test of two
neighbours picks the right one, and the ids are read from the end backwards.
The work grows with a text's length, whatever merges the vocabulary has.

No piece holds a space after another character, so no merge ever crosses the
start of a word. Words are therefore encoded on their own, and a task remembers
the ones it met. Nothing is shuffled, and a document is encoded by one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: How the vocabulary writes a space.
SPACE = "▁"
#: Words and pairs that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Longer words are seldom met again.
LONGEST_REMEMBERED = 40


def read_model(path: str) -> bytes:
    """The content of a ``.model`` file (a vocabulary: at most a few MB)."""
    with open(path, "rb") as f:
        return f.read()


def merge(symbols: Iterable[str], scores: dict[str, float]) -> list[str]:
    """Join the two neighbours that make the piece of the highest score, the
    leftmost of equals first, until no two make a piece."""
    symbols, never = list(symbols), float("-inf")
    joined = [scores.get(a + b, never) for a, b in pairwise(symbols)]
    while joined and (best := max(joined)) > never:
        at = joined.index(best)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        del joined[at]
        for i in (at - 1, at):
            if 0 <= i < len(joined):
                joined[i] = scores.get(symbols[i] + symbols[i + 1], never)
    return symbols


class _Remembered(dict):
    """A bounded memory of a function's results."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        found = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) == REMEMBERED:
                self.clear()
            self[key] = found
        return found


class PieceEncoder:
    """Encodes texts as the model's own library does, without sampling.

    The model must be a BPE vocabulary with all 256 byte pieces, which spell
    the characters that it lacks, and without pieces that a user defined.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.bytes_of = [b""] * size
        for i in plain:
            self.bytes_of[i] = library.id_to_piece(i).replace(SPACE, " ").encode()
        spelled = {}
        for i in filter(library.is_byte, range(size)):
            value = int(library.id_to_piece(i)[1:-1], 16)
            spelled[value], self.bytes_of[i] = i, bytes([value])
        if len(spelled) < 256:
            raise ValueError("the model has no pieces for single bytes")
        ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in ids.items()}
        letters = {c for piece in ids for c in piece}
        self.inside = {a + b for piece in ids for a, b in pairwise(piece)}
        self.automaton = ahocorasick.Automaton()
        for piece in letters.union(ids):
            if merge(piece, self.scores) == [piece]:  # others never come out of an encoding
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        packed = lambda found: np.array(found, "<u4").tobytes()
        self.packed = {piece: packed([i]) for piece, i in ids.items()}
        self.spell = lambda char: packed([spelled[b] for b in char.encode()])
        # Cut before spaces, and around line ends and the like if no piece holds them.
        alone = "".join(chr(c) for c in range(32) if chr(c) not in letters)
        crossed = any(b == SPACE and a != SPACE for a, b in self.inside)
        others = re.escape(SPACE + alone)
        self.words = re.compile("(?s:.+)" if crossed else f"{SPACE}+[^{others}]*|[^{others}]+|[{others}]")
        self.apart = _Remembered(lambda both: merge(both[0] + both[1], self.scores) == list(both))
        self.word_ids = _Remembered(self._encode_word)

    def last_pieces(self, word: str) -> list[str | None]:
        """The last piece of each prefix's encoding; None after a character
        that no piece holds."""
        last: list[str | None] = [None] * (len(word) + 1)
        inside, apart = self.inside, self.apart
        for at, piece in self.automaton.iter(word):
            end = at + 1
            if last[end] is None:
                start = end - len(piece)
                before = last[start]
                if before is None or before[-1] + piece[0] not in inside or apart[before, piece]:
                    last[end] = piece
        return last

    def _encode_word(self, word: str) -> bytes:
        last, end, found = self.last_pieces(word), len(word), []
        while end:
            piece = last[end] or word[end - 1]
            found.append(self.packed.get(piece) or self.spell(piece))
            end -= len(piece)
        return b"".join(reversed(found))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, without begin and end."""
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(self.library.normalize(text))))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again; return ``key``, ``ids`` and
    ``decoded``.

    ``ids`` holds the token ids, with those for begin and end, as little-endian
    unsigned 32-bit integers. A NULL text counts as empty: begin, end and an
    empty decoded text. Each input row gives one output row, whatever its key
    (NULL and repeated keys included). Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key_type = docs.schema[key].dataType.simpleString()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (tokens.begin, tokens.end))
        for batch in batches:
            for lo in range(0, len(batch), 200):
                keys, texts = batch.slice(lo, 200).columns
                ids = [begin + tokens.encode(t.as_py() or "") + end for t in texts]
                decoded = [tokens.library.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [key, "ids", "decoded"])

    return docs.select(key, text).mapInArrow(encode_batches, f"`{key}` {key_type}, ids binary, decoded string")


def vocabulary_path(name: str) -> str:
    """A model file of the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
