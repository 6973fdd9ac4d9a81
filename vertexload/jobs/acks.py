"""Jobs over the bulk loader's acknowledgements (``load_stats``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vertexload.operators import acks as ack_ops
from vertexload.tables import read_table

__all__ = [
    "FAILED_BATCHES_TO_RETRY_SQL",
    "LATEST_ACK_PER_BATCH_SQL",
    "LOADER_REJECT_RATE_BY_DAY_SQL",
    "RECONCILE_DELIVERIES_SQL",
    "failed_batches_to_retry",
    "latest_ack_per_batch",
    "loader_reject_rate_by_day",
    "reconcile_deliveries",
]


def _acks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_stats")


DISTINCT_ACKS_CTE = "WITH a AS (SELECT DISTINCT * FROM load_stats)\n"


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery run: batches, attempts, committed lines and loader counts."""
    return ack_ops.reconcile_runs(_acks(spark, data_dir))


RECONCILE_DELIVERIES_SQL = DISTINCT_ACKS_CTE + """
SELECT write_id, max(job_name) AS job_name,
       count(DISTINCT (partition_id, seq_no)) AS n_batches,
       count(DISTINCT (partition_id, seq_no)) FILTER (WHERE status = 'committed') AS n_committed_batches,
       count(*) AS n_attempts,
       sum(n_lines) FILTER (WHERE status = 'committed') AS n_lines_committed,
       sum(n_accepted) FILTER (WHERE status = 'committed') AS n_accepted,
       sum(n_rejected) FILTER (WHERE status = 'committed') AS n_rejected,
       min(acked_at) AS first_ack_at, max(acked_at) AS last_ack_at
FROM a GROUP BY write_id
"""


def latest_ack_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final outcome per delivered batch."""
    return ack_ops.latest_ack_per_batch(_acks(spark, data_dir))


LATEST_ACK_PER_BATCH_SQL = DISTINCT_ACKS_CTE + """
, f AS (
  SELECT *, row_number() OVER (PARTITION BY write_id, partition_id, seq_no
      ORDER BY (status = 'committed') DESC,
               CASE WHEN status = 'committed' THEN attempt END ASC,
               attempt DESC) AS rn,
      count(*) OVER (PARTITION BY write_id, partition_id, seq_no) AS n_attempts
  FROM a)
SELECT write_id, partition_id, seq_no, n_attempts, attempt AS final_attempt, status AS final_status,
       acked_at AS final_acked_at, n_lines
FROM f WHERE rn = 1
"""


def failed_batches_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that never committed, with their last error."""
    return ack_ops.failed_batches(_acks(spark, data_dir))


FAILED_BATCHES_TO_RETRY_SQL = DISTINCT_ACKS_CTE + """
, f AS (
  SELECT *, row_number() OVER (PARTITION BY write_id, partition_id, seq_no ORDER BY attempt DESC) AS rn,
         count(*) FILTER (WHERE status = 'committed') OVER (PARTITION BY write_id, partition_id, seq_no) AS n_ok
  FROM a)
SELECT write_id, partition_id, seq_no, job_name, n_lines, attempt AS last_attempt, status AS last_status,
       message AS last_message
FROM f WHERE rn = 1 AND n_ok = 0
"""


def loader_reject_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's reject rate per loading job and day."""
    return ack_ops.reject_rate_by_day(_acks(spark, data_dir))


LOADER_REJECT_RATE_BY_DAY_SQL = DISTINCT_ACKS_CTE + """
SELECT job_name, CAST(acked_at AS DATE) AS day, count(*) AS n_batches, sum(n_lines) AS n_lines,
       sum(n_accepted) AS n_accepted, sum(n_rejected) AS n_rejected,
       CASE WHEN sum(n_lines) <> 0 THEN sum(n_rejected) / sum(n_lines) END AS reject_rate
FROM a WHERE status = 'committed' GROUP BY job_name, CAST(acked_at AS DATE)
"""
