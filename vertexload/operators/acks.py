"""Acknowledgements from an external bulk loader.

One row per delivered batch attempt: a batch is (write_id, partition_id,
seq_no), an attempt adds ``attempt``. Acknowledgements can repeat and arrive
late and out of order; rows equal in batch and attempt are copies. All
reports fold copies first, then settle each batch with one aggregation, so
arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = ["write_id", "partition_id", "seq_no"]
ATTEMPT = BATCH + ["attempt"]


def committed():
    return F.col("status") == "committed"


def distinct_acks(acks: DataFrame) -> DataFrame:
    """One row per batch attempt."""
    return acks.dropDuplicates(ATTEMPT)


def settle_batches(acks: DataFrame) -> DataFrame:
    """Per batch: attempts, whether and when it committed, and its last try.

    Columns: the batch key, job_name (greatest), n_attempts, n_committed,
    first committed attempt ``_first_ok`` and greatest attempt ``_last`` as
    structs (attempt, status, acked_at, n_lines, message), committed sums and
    the acknowledgement time range.
    """
    attempt = F.struct("attempt", "status", "acked_at", "n_lines", "message", "job_name")
    return distinct_acks(acks).groupBy(*BATCH).agg(
        F.max("job_name").alias("job_name"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(committed()).alias("n_committed"),
        F.min(F.when(committed(), attempt)).alias("_first_ok"),
        F.max(attempt).alias("_last"),
        F.sum(F.when(committed(), F.col("n_lines"))).alias("n_lines_committed"),
        F.sum(F.when(committed(), F.col("n_accepted"))).alias("n_accepted"),
        F.sum(F.when(committed(), F.col("n_rejected"))).alias("n_rejected"),
        F.min("acked_at").alias("first_ack_at"),
        F.max("acked_at").alias("last_ack_at"),
    )


def latest_ack_per_batch(acks: DataFrame) -> DataFrame:
    """One final outcome per batch: its first committed attempt, or its
    greatest attempt when none committed."""
    s = settle_batches(acks)
    final = F.coalesce(F.col("_first_ok"), F.col("_last"))
    return s.select(
        *BATCH,
        "n_attempts",
        final["attempt"].alias("final_attempt"),
        final["status"].alias("final_status"),
        final["acked_at"].alias("final_acked_at"),
        final["n_lines"].alias("n_lines"),
    )


def failed_batches(acks: DataFrame) -> DataFrame:
    """Batches with no committed attempt, with their greatest attempt's
    job, line count, status and message."""
    s = settle_batches(acks).filter(F.col("n_committed") == 0)
    last = F.col("_last")
    return s.select(
        *BATCH,
        last["job_name"].alias("job_name"),
        last["n_lines"].alias("n_lines"),
        last["attempt"].alias("last_attempt"),
        last["status"].alias("last_status"),
        last["message"].alias("last_message"),
    )


def reconcile_runs(acks: DataFrame) -> DataFrame:
    """Per delivery run (write_id): batches, committed batches, attempts,
    committed lines, the loader's accepted and rejected counts, ack range."""
    s = settle_batches(acks)
    return s.groupBy("write_id").agg(
        F.max("job_name").alias("job_name"),
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("n_committed") > 0).alias("n_committed_batches"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_lines_committed").alias("n_lines_committed"),
        F.sum("n_accepted").alias("n_accepted"),
        F.sum("n_rejected").alias("n_rejected"),
        F.min("first_ack_at").alias("first_ack_at"),
        F.max("last_ack_at").alias("last_ack_at"),
    )


def reject_rate_by_day(acks: DataFrame) -> DataFrame:
    """Per loading job and calendar day of acknowledgement, over committed
    attempts: n_batches, n_lines, n_accepted, n_rejected and reject_rate."""
    ok = distinct_acks(acks).filter(committed())
    daily = ok.groupBy("job_name", F.to_date("acked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_accepted").alias("n_accepted"),
        F.sum("n_rejected").alias("n_rejected"),
    )
    rate = F.when(F.col("n_lines") != 0, F.col("n_rejected").cast("double") / F.col("n_lines"))
    return daily.withColumn("reject_rate", rate)
