"""Streaming upserts of a feed into a vertex table.

The winning version per key is streaming state: a keyed aggregation keeps,
per id, the greatest rank struct with its attributes, checkpointed with the
stream. Each micro-batch emits only the ids whose winner changed; the sink
appends them. The current table is the stored table with the latest
emitted version of each id applied, which does not depend on how arrivals
were grouped into micro-batches.

Rejected rows (NULL key) are written by a second stream to a quarantine
folder with Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.operators.upsert import upsert_vertices
from vertexload.streaming.sinks import EPOCH, ChangeLog, run_until_caught_up, with_field


def stream_upsert(
    spark: SparkSession,
    stream: DataFrame,
    stored: DataFrame,
    work_dir: str,
    rank: Sequence[str],
    key: str = "id",
    attrs: Sequence[str] = ("name", "age"),
    compact: bool = False,
) -> DataFrame:
    """Upsert a stream of rows into ``stored`` by ``key``; return the table
    after everything available has been processed. With ``compact`` the
    emitted versions are folded into a snapshot afterwards, so later reads
    skip the older change rows.

    The row of a key with the greatest ``rank`` (then attributes) wins, NULL
    lowest. With ``rank`` starting at the landing time the last arrival
    wins; starting at the change time, only newer versions win. Stored rows
    rank below every streamed row.
    """
    attrs = list(attrs)
    ranked = list(rank) + attrs
    valid = stream.filter(F.col(key).isNotNull())
    winners = valid.groupBy(key).agg(F.max(F.struct(*ranked)).alias("_w"))
    versions = winners.select(key, *[F.col(f"_w.{c}").alias(c) for c in ranked])
    log = ChangeLog(spark, work_dir, with_field(versions.schema, EPOCH, T.LongType()), [key], ranked)
    rejects = stream.filter(F.col(key).isNull()).withColumn("reason", F.lit("missing_key"))
    run_until_caught_up(
        (versions.writeStream.outputMode("update").foreachBatch(log.sink()), f"{work_dir}/checkpoints/winners"),
        (rejects.writeStream.format("parquet").option("path", f"{work_dir}/quarantine"), f"{work_dir}/checkpoints/quarantine"),
    )
    if compact:
        log.compact()
    current = log.current()
    return upsert_vertices(stored.select(key, *attrs), current.select(key, *attrs), key)


def stream_lines_load(
    spark: SparkSession,
    lines: DataFrame,
    specs: DataFrame,
    stored: DataFrame,
    work_dir: str,
    key: str = "id",
    attrs: Sequence[str] = ("name", "age"),
) -> DataFrame:
    """Load landed delimited files as they arrive, each line once.

    A line that repeats an earlier file name and line number is dropped by the
    stream's state, so a file may arrive in any number of parts and more than
    once. Each micro-batch is classified by its loading jobs and kept in the
    work folder; its rejects go to the quarantine folder, and the winners
    (greatest file, then line) of its valid lines are appended as change rows.
    A repeated micro-batch replaces its own rejects.
    """
    from vertexload.operators import lines as line_ops
    from vertexload.operators.dedup import latest_per_key

    attrs = list(attrs)
    schema = T.StructType(
        [T.StructField(key, T.LongType()), T.StructField("file_name", T.StringType()),
         T.StructField("line_no", T.LongType())]
        + [T.StructField(a, T.StringType() if a == "name" else T.LongType()) for a in attrs]
        + [T.StructField(EPOCH, T.LongType())]
    )
    log = ChangeLog(spark, work_dir, schema, [key], ["file_name", "line_no"])

    def sink(batch: DataFrame, epoch: int) -> None:
        staged = f"{work_dir}/classified/epoch={epoch}"
        line_ops.classify(batch, specs).write.mode("overwrite").parquet(staged)
        classified = batch.sparkSession.read.parquet(staged)
        classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason") \
            .write.mode("overwrite").parquet(f"{work_dir}/quarantine/epoch={epoch}")
        valid = classified.filter(F.col("reason").isNull())
        winners = latest_per_key(valid, key, ["file_name", "line_no"], keep=[key, "file_name", "line_no", *attrs])
        winners.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.mode("append") \
            .partitionBy(EPOCH).parquet(log.changes_path)

    fresh = lines.dropDuplicates(["file_name", "line_no"])
    run_until_caught_up((fresh.writeStream.foreachBatch(sink), f"{work_dir}/checkpoints/lines"))
    current = log.current()
    return upsert_vertices(stored.select(key, *attrs), current.select(key, *attrs), key)
