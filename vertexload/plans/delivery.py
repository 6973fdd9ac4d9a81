"""Delivering vertices to an external bulk loader.

Vertices are encoded as raw-dialect records (what a loading job declares).
Rows the raw dialect cannot carry are set aside with their id; the rest are
written through the folder sink in bounded, tagged batches (see
:mod:`vertexload.sources.delivery`). Delivery is append only and at least
once; a retried task publishes no batch twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.sources.delimited import RAW, encode_delimited, raw_conflict
from vertexload.sources.delivery import FORMAT, FolderLoaderSink
from vertexload.specs import TextFormat
from vertexload.tables import qualified_path


def register_sink(spark: SparkSession) -> None:
    spark.dataSource.register(FolderLoaderSink)


def encode_for_delivery(vertices: DataFrame, key: str, fmt: TextFormat = RAW) -> DataFrame:
    """key, line and conflict (NULL when the record can be carried)."""
    conflict = None
    for f in vertices.schema.fields:
        if isinstance(f.dataType, T.StringType):
            c = raw_conflict(F.col(f.name), fmt)
            conflict = c if conflict is None else F.coalesce(conflict, c)
    return vertices.select(
        F.col(key), encode_delimited(vertices, fmt), (conflict if conflict is not None else F.lit(None).cast("string")).alias("conflict")
    )


def deliver_batches(
    spark: SparkSession,
    vertices: DataFrame,
    target: str,
    key: str = "id",
    batch_rows: int = 10_000,
    rejects: str | None = None,
    write_id: str | None = None,
    fmt: TextFormat = RAW,
    partitions: int | None = None,
) -> str:
    """Deliver ``vertices`` to the loader folder ``target``; return the write id.

    Rows that cannot be carried go to ``rejects`` (Parquet: key, line,
    conflict) when given. Each delivered batch holds at most ``batch_rows``
    lines and is tagged with the write id, its partition id and its sequence
    number within the partition. With ``partitions`` rows are dealt by key and
    sent in key order, so the same vertices give the same batches.
    """
    write_id = write_id or uuid.uuid4().hex[:16]
    encoded = encode_for_delivery(vertices, key, fmt)
    if rejects:
        encoded.filter(F.col("conflict").isNotNull()).write.mode("append").parquet(rejects)
    register_sink(spark)
    deliverable = encoded.filter(F.col("conflict").isNull())
    if partitions:
        deliverable = deliverable.repartition(partitions, F.col(key)).sortWithinPartitions(key)
    (
        deliverable
        .select("line")
        .write.format(FORMAT)
        .mode("append")
        .option("path", qualified_path(spark, target))
        .option("write_id", write_id)
        .option("batch_rows", str(batch_rows))
        .option("terminator", fmt.terminator)
        .save()
    )
    return write_id


def read_delivered(spark: SparkSession, target: str, write_id: str, fmt: TextFormat = RAW) -> DataFrame:
    """The lines of one delivery, read back from the published batch files,
    with the partition id and the batch file they came from. Only the format's
    terminator ends a line; other line breaks belong to the values."""
    return (
        spark.read.text(f"{target.rstrip('/')}/write_id={write_id}", lineSep=fmt.terminator)
        .withColumnRenamed("value", "line")
        .withColumn("batch_file", F.input_file_name())
    )


BATCH = ["write_id", "partition_id", "seq_no"]


def delivered_contents(spark: SparkSession, target: str, write_id: str, key: str = "id", fmt: TextFormat = RAW) -> DataFrame:
    """Which keys each batch of a delivery held, from the published files: the
    batch and the key (the records' first field, an integer)."""
    lines = read_delivered(spark, target, write_id, fmt)
    seq_no = F.regexp_extract("batch_file", r"batch-(\d+)\.txt$", 1).cast("bigint")
    held = F.substring_index("line", fmt.separator, 1).cast("bigint")
    return lines.select(F.lit(write_id).alias("write_id"), F.col("partition_id").cast("int"), seq_no.alias("seq_no"), held.alias(key))


def redeliver_failed(
    spark: SparkSession,
    vertices: DataFrame,
    contents: DataFrame,
    failed: DataFrame,
    target: str,
    key: str = "id",
    max_attempts: int = 4,
    fmt: TextFormat = RAW,
) -> DataFrame:
    """Deliver again every batch in ``failed``, as the vertices are now.

    ``failed`` holds one row per batch: write_id, partition_id, seq_no,
    job_name, n_lines and last_attempt. ``contents`` lists the keys that each
    batch held (write_id, partition_id, seq_no and the key). The lines are
    written under ``target``, in a folder for each batch. All batches are
    published together or not at all; a write that fails is tried again up to
    ``max_attempts`` times, however often the batches failed before, and the
    last error is raised.

    Returns, per batch: write_id, partition_id, seq_no, job_name, n_lines,
    n_lines_sent, final_attempt and status: ``committed``, or ``empty`` if no
    vertex of the batch exists or can be carried by the format.
    """
    held = contents.select(*BATCH, key).join(failed.select(*BATCH), BATCH, "left_semi").distinct()
    lines = encode_for_delivery(vertices, key, fmt).filter(F.col("conflict").isNull()).select(key, "line")
    batches = held.join(lines, key).select(*BATCH, "line").repartition(*BATCH)
    for attempt in range(1, max_attempts + 1):
        try:
            batches.write.mode("append").partitionBy(*BATCH).text(target, lineSep=fmt.terminator)
            break
        except Exception:
            if attempt == max_attempts:
                raise
    sent = held.join(lines, key).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("n_lines_sent"))
    n_sent = F.coalesce("n_lines_sent", F.lit(0)).cast("bigint")
    return failed.join(sent, BATCH, "left").select(
        *BATCH, "job_name", "n_lines", n_sent.alias("n_lines_sent"),
        F.when(n_sent > 0, F.col("last_attempt") + attempt).otherwise(F.col("last_attempt")).cast("int").alias("final_attempt"),
        F.when(n_sent > 0, "committed").otherwise("empty").alias("status"),
    )
