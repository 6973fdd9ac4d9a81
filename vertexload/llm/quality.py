"""A text quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vertexload.llm import linear
from vertexload.llm.text_blocks import WORDS_AND_SIGNS, Tokens, window_hashes, within_rows

SLOTS = 1 << 18
#: A token that repeats the one before it, or the one before that, counts as this n-gram, whatever the token.
REPEATED = 1


def word_ngrams(data: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slots of single tokens and of pairs. Runs of signs are tokens too."""
    tokens = Tokens(data, rows, WORDS_AND_SIGNS)
    mask = np.uint64(SLOTS - 1)
    pairs = within_rows(tokens.first, 2)
    slots = (window_hashes(tokens.hashes, 2)[pairs] & mask).astype(np.int64) if len(pairs) else np.zeros(0, np.int64)
    before = np.maximum(pairs - 1, 0)
    repeats = (tokens.hashes[pairs] == tokens.hashes[pairs + 1]) | (tokens.hashes[before] == tokens.hashes[pairs + 1]) & (tokens.ends[pairs + 1] - tokens.starts[pairs + 1] > 1)
    slots[repeats] = REPEATED
    bounds = np.searchsorted(pairs, tokens.first)
    return [((tokens.hashes & mask).astype(np.int64), tokens.first[:-1], tokens.first[1:]), (slots, bounds[:-1], bounds[1:])]


def fit(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> linear.Model:
    """Learn to tell documents with ``quality`` 1 from those with 0.

    ``most`` bounds the labelled documents used, about evenly chosen by a hash
    of ``doc_id``. Rows without a label or text are left out; of a document with
    conflicting labels, the lower counts.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")  # about ``most`` rows of two numbers
    return linear.fit(rows.select("text", F.array("quality").alias("targets")), word_ngrams, SLOTS, 1)


def score(docs: DataFrame, model: linear.Model, text: str = "text") -> Column:
    """How likely each whole text is good: 0 to 1. NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(linear.outputs(texts, shared.value, word_ngrams)[:, 0], -700, 700))))

    return F.arrow_udf(rate, DoubleType())(text)
