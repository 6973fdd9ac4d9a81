"""The operators applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and covers its whole table. Digests
stand in for texts and token ids, so that results stay small and comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.llm import alignment, bpe, contamination, html_text, language, near_duplicates, near_lines, pieces, quality, repeated_passages, top_scores, warc
from vertexload.session import new_work_dir
from vertexload.tables import read_table


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to BPE token ids and decoded again: doc_id,
    n_tokens, and digests of the ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode_documents(docs, bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: doc_id,
    n_tokens, and digests of the ids and of the decoded text."""
    model = pieces.read_model(pieces.vocabulary_path("piece_bpe_32k.model"))
    encoded = pieces.encode(read_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of two tokenizers aligned in every document: doc_id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, and a digest of the groups."""
    vocabulary, model = alignment.read_vocabulary("byte_bpe_50k.json"), pieces.read_model(pieces.vocabulary_path("piece_bpe_32k.model"))
    found = alignment.align(read_table(spark, data_dir, "documents"), vocabulary, model)
    cuts = (F.octet_length("links") / 8).cast("long")
    found = found.withColumn("groups_sha256", F.when(cuts > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    return alignment.with_collection_counts(found).select("doc_id", "n_a", "n_b", cuts.alias("n_groups"), cuts.alias("n_links"), "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text, n_chars."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to WARC files and read back: page_id,
    payload_bytes, payload_digest, record_type, refers_to."""
    pages = warc.mark_revisits(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    records = warc.read_archives(warc.write_archives(pages, new_work_dir(spark, "archives")))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four folds of
    five: doc_id, held_out (the fifth fold), score, predicted."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(docs, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), quality.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three folds of four:
    doc_id, held_out (the fourth fold), lang_pred, score, ambiguous."""
    docs = read_table(spark, data_dir, "documents")
    languages = language.fit(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), language.predict(docs, languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others:
    query_id, rank, vec_id, score."""
    vectors = top_scores.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_scores.top_scores(vectors.where("vec_id % 20 = 0"), vectors)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, score, at_word."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.with_matches(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, group_id, group_size."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat earlier ones: doc_id, text,
    removed_lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_lines.without_repeated_lines(docs)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without words of repeated passages of 20 words or more:
    doc_id, n_words, n_removed, and a digest of the kept words."""
    docs = repeated_passages.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
