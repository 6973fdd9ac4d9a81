"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, and the folder of
the tables. All but the last return the columns of ``documents``.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.llm import bpe, contamination, near_duplicates, near_lines, quality
from vertexload.session import new_work_dir
from vertexload.tables import read_table

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from ``labels`` takes for junk."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(docs, model) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    found = near_lines.without_repeated_lines(docs, removed="__removed")
    empty = (F.col("__removed") > 0) & (F.trim("text") == "")
    return found.where(~F.coalesce(empty, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    found = contamination.with_matches(docs, read_table(spark, sf_dir, "benchmark"), to="__matches")
    return found.where(F.size("__matches") == 0).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents: doc_id, n_tokens, ids (little-endian unsigned 32-bit
    integers), and the text that the ids stand for."""
    encoded = bpe.encode_documents(docs, bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    folder, so a lost executor never repeats earlier stages."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
