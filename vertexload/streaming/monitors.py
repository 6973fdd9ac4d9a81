"""Streaming monitors: counts per landing window or day, acknowledgements per
15 minutes, and exact-repeat removal.

Aggregations run in update mode without a watermark, so every row counts
however late it lands; the per-group state lives in the checkpoint. Each
micro-batch's updated groups are appended as versioned rows and the latest
version of each group is the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.streaming.sinks import EPOCH, ChangeLog, run_until_caught_up, with_field


def running_aggregate(
    spark: SparkSession, grouped: DataFrame, key: Sequence[str], work_dir: str, name: str,
    compact: bool = False,
) -> DataFrame:
    """Run a streaming aggregation to completion of the available input and
    return the latest version of each group. With ``compact`` the emitted
    versions are folded into a snapshot afterwards, so later reads skip the
    older change rows."""
    log = ChangeLog(spark, f"{work_dir}/{name}", with_field(grouped.schema, EPOCH, T.LongType()), list(key), [EPOCH])
    run_until_caught_up(
        (grouped.writeStream.outputMode("update").foreachBatch(log.sink()), f"{work_dir}/checkpoints/{name}"),
    )
    if compact:
        log.compact()
    return log.current().drop(EPOCH)


def window_counts(spark: SparkSession, stream: DataFrame, work_dir: str, time_col: str = "ingested_at",
                  key: str = "id", width: str = "1 hour", compact: bool = False) -> DataFrame:
    """Per tumbling window of ``time_col``: n_rows, n_null_id, n_distinct_id.

    The stream keeps a row count per (window, key); distinct keys are counted
    from those groups once the stream has caught up.
    """
    per_key = stream.groupBy(F.window(time_col, width).alias("w"), F.col(key)).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n")
    groups = running_aggregate(spark, per_key, ["window_start", "window_end", key], work_dir, "per_key", compact)
    return groups.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("n_null_id"),
        F.count(F.col(key)).alias("n_distinct_id"),
    )


def late_rows_per_day(spark: SparkSession, stream: DataFrame, work_dir: str,
                      landed: str = "ingested_at", changed: str = "updated_at", compact: bool = False) -> DataFrame:
    """Per calendar day of landing: n_rows, n_late (landed more than 24 hours
    after the change) and max_lag_seconds (whole seconds, rounded down)."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col(changed), F.col(landed))
    daily = stream.groupBy(F.to_date(landed).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(landed) > F.col(changed) + F.expr("INTERVAL 24 HOURS")).alias("n_late"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )
    return running_aggregate(spark, daily, ["day"], work_dir, "daily", compact)


def ack_windows(spark: SparkSession, stream: DataFrame, work_dir: str, width: str = "15 minutes",
                compact: bool = False) -> DataFrame:
    """Per 15-minute window of acked_at and loading job: n_acks, n_committed,
    n_failed, n_lines_committed, n_rejected. Repeated acknowledgements (same
    batch and attempt) count once, however far apart they arrive."""
    acks = stream.dropDuplicates(["write_id", "partition_id", "seq_no", "attempt"])
    ok = F.col("status") == "committed"
    per_window = acks.groupBy(F.window("acked_at", width).alias("w"), F.col("job_name")).agg(
        F.count(F.lit(1)).alias("n_acks"),
        F.count_if(ok).alias("n_committed"),
        F.count_if(F.col("status").isin("failed", "timeout")).alias("n_failed"),
        F.sum(F.when(ok, F.col("n_lines"))).alias("n_lines_committed"),
        F.sum(F.when(ok, F.col("n_rejected"))).alias("n_rejected"),
    ).select(F.col("w.start").alias("window_start"), "job_name", "n_acks", "n_committed", "n_failed",
             "n_lines_committed", "n_rejected")
    return running_aggregate(spark, per_window, ["window_start", "job_name"], work_dir, "ack_windows", compact)


def distinct_rows(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Pass each distinct row of the stream on once (exactly-once file sink);
    the seen rows are operator state, kept across restarts."""
    out = f"{work_dir}/distinct"
    run_until_caught_up(
        (stream.dropDuplicates().writeStream.format("parquet").option("path", out).outputMode("append"), f"{work_dir}/checkpoints/distinct"),
    )
    return spark.read.schema(stream.schema).parquet(out)
