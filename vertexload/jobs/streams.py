"""Streaming jobs: the landed tables read as streams, processed with
Structured Streaming until caught up, and their results read back.

Each run checkpoints into a fresh folder under the session's shared folder;
pointing a job at an existing work folder instead resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vertexload.jobs import loads
from vertexload.session import new_work_dir
from vertexload.streaming import monitors, upserts
from vertexload.tables import read_table, table_path

__all__ = [
    "STREAM_ACK_MONITOR_SQL",
    "STREAM_DEDUP_FEED_SQL",
    "STREAM_FEED_UPSERT_SQL",
    "STREAM_FEED_UPSERT_VERSIONED_SQL",
    "STREAM_FEED_WINDOW_COUNTS_SQL",
    "STREAM_LATE_ROW_MONITOR_SQL",
    "STREAM_LINES_LOAD_SQL",
    "stream_ack_monitor",
    "stream_dedup_feed",
    "stream_feed_upsert",
    "stream_feed_upsert_versioned",
    "stream_feed_window_counts",
    "stream_late_row_monitor",
    "stream_lines_load",
]


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``: the file stream source takes a
    folder or a glob, and a table may be a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as a file stream with its stored schema."""
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(exact_glob(table_path(data_dir, name)))


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert the feed into the stored table; the last arrival
    (landing time, then change time) wins."""
    out = upserts.stream_upsert(
        spark, read_stream(spark, data_dir, "person_feed"), read_table(spark, data_dir, "vertex_person"),
        new_work_dir(spark, "stream_upsert"), rank=["ingested_at", "updated_at"],
    )
    return out


def stream_feed_upsert_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert the feed; a row wins only if it is newer by change
    time (then landing time)."""
    return upserts.stream_upsert(
        spark, read_stream(spark, data_dir, "person_feed"), read_table(spark, data_dir, "vertex_person"),
        new_work_dir(spark, "stream_upsert_versioned"), rank=["updated_at", "ingested_at"],
    )


STREAM_FEED_UPSERT_VERSIONED_SQL = """
WITH winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, name, age FROM winners
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM winners)
"""

STREAM_FEED_UPSERT_SQL = """
WITH winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC NULLS LAST,
        updated_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, name, age FROM winners
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM winners)
"""


def stream_feed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-hour window of landing time: rows, NULL keys, distinct ids."""
    return monitors.window_counts(spark, read_stream(spark, data_dir, "person_feed"),
                                  new_work_dir(spark, "stream_window_counts"))


STREAM_FEED_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ingested_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_rows, count(*) - count(id) AS n_null_id, count(DISTINCT id) AS n_distinct_id
FROM person_feed GROUP BY ALL
"""


def stream_late_row_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, rows landing over a day late, worst lag."""
    return monitors.late_rows_per_day(spark, read_stream(spark, data_dir, "person_feed"),
                                      new_work_dir(spark, "stream_late_rows"))


STREAM_LATE_ROW_MONITOR_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at > updated_at + INTERVAL 24 HOURS) AS n_late,
       max(CAST(floor(date_diff('microsecond', updated_at, ingested_at) / 1000000) AS BIGINT)) AS max_lag_seconds
FROM person_feed GROUP BY ALL
"""


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed row once, however far apart its copies arrive."""
    return monitors.distinct_rows(spark, read_stream(spark, data_dir, "person_feed"),
                                  new_work_dir(spark, "stream_dedup"))


STREAM_DEDUP_FEED_SQL = "SELECT DISTINCT * FROM person_feed"


def stream_ack_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader acknowledgements per 15 minutes and loading job."""
    return monitors.ack_windows(spark, read_stream(spark, data_dir, "load_stats"),
                                new_work_dir(spark, "stream_acks"))


STREAM_ACK_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, acked_at) AS window_start, job_name, count(*) AS n_acks,
       count(*) FILTER (WHERE status = 'committed') AS n_committed,
       count(*) FILTER (WHERE status IN ('failed', 'timeout')) AS n_failed,
       sum(n_lines) FILTER (WHERE status = 'committed') AS n_lines_committed,
       sum(n_rejected) FILTER (WHERE status = 'committed') AS n_rejected
FROM (SELECT DISTINCT ON (write_id, partition_id, seq_no, attempt) * FROM load_stats
      ORDER BY write_id, partition_id, seq_no, attempt)
GROUP BY ALL
"""


def stream_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed delimited files as they arrive, each file once."""
    return upserts.stream_lines_load(
        spark, read_stream(spark, data_dir, "person_lines"), read_table(spark, data_dir, "load_specs"),
        read_table(spark, data_dir, "vertex_person"), new_work_dir(spark, "stream_lines"),
    )


STREAM_LINES_LOAD_SQL = loads.LOAD_DELIMITED_FILES_SQL
