"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier on byte n-grams
learns each bit. A text's language is the one whose codeword costs the least
under the logistic loss of the classifiers' outputs, so that a sure classifier
weighs more than a doubtful one, and a single wrong bit doesn't decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from vertexload.llm import linear

SLOTS = 1 << 16
UNKNOWN = "und"
FOUND = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())])


def byte_ngrams(data: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots of all runs of three bytes."""
    data = data.astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16) if len(data) > 2 else data[:0]
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)
    first = np.minimum(rows[:-1], len(slots))
    return [(slots.astype(np.int32), first, np.maximum(first, np.minimum(rows[1:] - 2, len(slots))))]


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of 0 and 1, any two of which differ in half of their bits.

    Rows of a Hadamard matrix without its constant column; at least 7 bits.
    """
    size = 8
    while size < n:
        size *= 2
    at = np.arange(size)
    bits = np.bitwise_count(at[:, None] & at[None, :]) & 1
    return bits[:n, 1:].astype(np.int64)


@dataclass(frozen=True)
class Languages:
    names: list[str]
    model: linear.Model


def fit(docs: DataFrame, most_each: int = 2_000) -> Languages:
    """Learn the languages named in ``lang`` from ``text``.

    ``most_each`` bounds the documents used for each language, about evenly
    chosen by a hash of the text. Rows without text or language are left out.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}  # a row for each language
    names = sorted(counts)
    if not names:
        return Languages([], linear.Model(np.zeros((SLOTS, 1), np.float32), np.zeros(1)))
    words = codewords(len(names))
    table = docs.sparkSession.createDataFrame(
        [(name, min(1_000_000, int(1_000_000 * most_each / counts[name]) + 1), word.tolist()) for name, word in zip(names, words, strict=True)],
        "lang string, share int, targets array<int>",
    )
    rows = docs.join(F.broadcast(table), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))
    return Languages(names, linear.fit(rows.select("text", "targets"), byte_ngrams, SLOTS, words.shape[1]))


def predict(docs: DataFrame, languages: Languages, text: str = "text") -> Column:
    """A struct for each whole text: ``lang``, ``score`` (0 to 1) and
    ``ambiguous`` (the second language is at least half as likely).

    A text without any letter, or NULL, is ``und`` with score 0, and ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def decode(texts: pa.Array) -> pa.Array:
        names = shared.value.names
        outputs = linear.outputs(texts, shared.value.model, byte_ngrams)
        signs = 2 * codewords(len(names)) - 1
        losses = np.stack([np.logaddexp(0, -outputs * word).sum(axis=1) for word in signs], axis=1)
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        best, second = likely.argmax(axis=1), np.sort(likely, axis=1)[:, -2] if len(names) > 1 else np.zeros(len(texts))
        return pa.StructArray.from_arrays([pa.array(names).take(pa.array(best)), pa.array(1 / likely.sum(axis=1)), pa.array(second >= 0.5)], ["lang", "score", "ambiguous"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not languages.names:
        return nothing
    return F.when(F.col(text).rlike(r"\p{L}"), F.arrow_udf(decode, FOUND)(text)).otherwise(nothing)
