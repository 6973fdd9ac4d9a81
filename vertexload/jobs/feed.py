"""Jobs that inspect the landed person feed before it is loaded.

The feed (``person_feed``) holds id, name, age, updated_at (change time),
batch_id, src_path and ingested_at (landing time). It is dirty: NULL keys,
exact repeats, one very hot key, conflicting versions and late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.functions.text import nfc_lower
from vertexload.operators import feed as feed_ops
from vertexload.operators.dedup import exact_duplicates, latest_per_key
from vertexload.operators.profile import (
    approx_distinct_by,
    approx_quantiles,
    describe_source as describe,
    heavy_hitters,
    preview,
    top_keys,
)
from vertexload.session import new_work_dir
from vertexload.sources.parquet import scan_configured_source as scan_config
from vertexload.sources.parquet import scan_parquet, write_partitioned_by_day
from vertexload.tables import read_table, table_path

__all__ = [
    "DEDUP_FEED_BY_KEY_SQL",
    "DESCRIBE_SOURCE_SQL",
    "DUPLICATE_KEY_VERSIONS_SQL",
    "EXACT_DUPLICATE_ROWS_SQL",
    "HOT_KEYS_TOPK_SQL",
    "LATE_ROWS_REPORT_SQL",
    "PER_BATCH_FEED_METRICS_SQL",
    "PREVIEW_ROWS_SQL",
    "SCAN_CONFIGURED_SOURCE_SQL",
    "SCAN_FEED_PARQUET_SQL",
    "WRITE_FEED_PARTITIONED_SQL",
    "approx_age_quantiles",
    "approx_distinct_ids_per_batch",
    "approx_heavy_hitter_ids",
    "cosmetic_name_changes",
    "dedup_feed_by_key",
    "describe_source",
    "duplicate_key_versions",
    "exact_duplicate_rows",
    "hot_keys_topk",
    "late_rows_report",
    "per_batch_feed_metrics",
    "preview_rows",
    "sample_feed_rows",
    "scan_configured_source",
    "scan_feed_parquet",
    "write_feed_partitioned",
]

FEED = "person_feed"
FEED_COLUMNS = ["id", "name", "age", "updated_at", "batch_id", "src_path", "ingested_at"]
# The full tie rule of a feed key: change time, landing time, then the rest.
FEED_ORDER = ["updated_at", "ingested_at", "name", "age", "batch_id", "src_path"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def scan_feed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed by local path, every row and column as stored."""
    return scan_parquet(spark, table_path(data_dir, FEED))


SCAN_FEED_PARQUET_SQL = "SELECT * FROM person_feed"


def scan_configured_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read through a job configuration naming a local source."""
    conf = {"source_type": "LOCAL", "local_file_path": table_path(data_dir, FEED)}
    return scan_config(spark, conf)


SCAN_CONFIGURED_SOURCE_SQL = SCAN_FEED_PARQUET_SQL


def describe_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: position, name, type, nullability, non-NULL count."""
    return describe(feed(spark, data_dir))


DESCRIBE_SOURCE_SQL = """
SELECT * FROM (VALUES
  (0, 'id', 'bigint', true, (SELECT count(id) FROM person_feed)),
  (1, 'name', 'string', true, (SELECT count(name) FROM person_feed)),
  (2, 'age', 'bigint', true, (SELECT count(age) FROM person_feed)),
  (3, 'updated_at', 'timestamp_ntz', true, (SELECT count(updated_at) FROM person_feed)),
  (4, 'batch_id', 'bigint', true, (SELECT count(batch_id) FROM person_feed)),
  (5, 'src_path', 'string', true, (SELECT count(src_path) FROM person_feed)),
  (6, 'ingested_at', 'timestamp_ntz', true, (SELECT count(ingested_at) FROM person_feed))
) t(ordinal, column_name, data_type, nullable, n_non_null)
"""

PREVIEW_ORDER = ["ingested_at", "updated_at", "id", "name", "age", "batch_id", "src_path"]


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` feed rows in landing order (ties by every other
    column, ascending, NULL first): a top-n, not a sort of the feed."""
    return preview(feed(spark, data_dir), n, PREVIEW_ORDER)


PREVIEW_ROWS_SQL = """
SELECT * FROM person_feed
ORDER BY ingested_at NULLS FIRST, updated_at NULLS FIRST, id NULLS FIRST, name NULLS FIRST,
         age NULLS FIRST, batch_id NULLS FIRST, src_path NULLS FIRST
LIMIT 20
"""


def sample_feed_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20260101) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability
    ``fraction``, by a seeded hash of its place in its file, so the sample
    doesn't depend on how the scan is split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return feed(spark, data_dir).where(F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32)))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feed rows occurring more than once, with their copy count."""
    return exact_duplicates(feed(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT id, name, age, updated_at, batch_id, src_path, ingested_at, count(*) AS n_copies
FROM person_feed GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose rows disagree on name or age."""
    return feed_ops.duplicate_key_versions(feed(spark, data_dir))


DUPLICATE_KEY_VERSIONS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT (name, age)) AS n_versions,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM person_feed WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT (name, age)) >= 2
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing after a newer version of their id had landed."""
    return feed_ops.late_rows(feed(spark, data_dir))


LATE_ROWS_REPORT_SQL = """
SELECT DISTINCT r.*, (
    SELECT max(s.updated_at) FROM person_feed s
    WHERE s.id = r.id AND s.ingested_at < r.ingested_at) AS newer_updated_at
FROM person_feed r
WHERE r.id IS NOT NULL AND EXISTS (
    SELECT 1 FROM person_feed s
    WHERE s.id = r.id AND s.updated_at > r.updated_at AND s.ingested_at < r.ingested_at)
"""


def hot_keys_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most rows and their share of all rows."""
    return top_keys(feed(spark, data_dir), "id", k)


HOT_KEYS_TOPK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, id) AS INTEGER) AS rank, id, n_rows,
       n_rows / (SELECT count(*) FROM person_feed) AS share
FROM (SELECT id, count(*) AS n_rows FROM person_feed WHERE id IS NOT NULL GROUP BY id)
ORDER BY n_rows DESC, id LIMIT 10
"""


def approx_heavy_hitter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids holding more than 0.75% of all feed rows (every id above 1% is
    reported, none at or below 0.5%)."""
    return heavy_hitters(feed(spark, data_dir), "id", 0.0075)


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age quantiles at 1%, 25%, 50%, 75% and 99%."""
    q = approx_quantiles(feed(spark, data_dir), "age", [0.01, 0.25, 0.5, 0.75, 0.99])
    return q.select(F.col("q").cast("double"), F.col("age_q").cast("bigint"))


def approx_distinct_ids_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch, an estimate of its distinct non-NULL ids."""
    return approx_distinct_by(feed(spark, data_dir), "batch_id", "id", "approx_distinct_ids")


def per_batch_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: rows, NULL keys, distinct ids, repeats, late rows
    and the landing time range."""
    return feed_ops.per_batch_metrics(feed(spark, data_dir))


PER_BATCH_FEED_METRICS_SQL = """
SELECT batch_id, count(*) AS n_rows, count(*) - count(id) AS n_null_id,
       count(DISTINCT id) AS n_distinct_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM person_feed d WHERE d.batch_id = f.batch_id)) AS n_repeat_rows,
       count(*) FILTER (WHERE ingested_at > updated_at + INTERVAL 24 HOURS) AS n_late,
       min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at
FROM person_feed f GROUP BY batch_id
"""


def cosmetic_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose names differ only in case, spacing or Unicode form."""
    spellings = feed_ops.name_spellings(feed(spark, data_dir))
    # Each distinct spelling is normalised once, in Arrow batches.
    normalise = F.pandas_udf(nfc_lower, "string")
    variants = feed_ops.cosmetic_variants(spellings.withColumn("_nfc_lower", normalise(F.col("name"))))
    return variants.select("id", "normal_name", "raw_names", "n_rows")


def dedup_feed_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole feed row per id: the latest by change time, fully tie-broken."""
    return latest_per_key(feed(spark, data_dir), "id", FEED_ORDER, keep=FEED_COLUMNS)


DEDUP_FEED_BY_KEY_SQL = """
SELECT id, name, age, updated_at, batch_id, src_path, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
      ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST,
      batch_id DESC NULLS LAST, src_path DESC NULLS LAST) AS rn
  FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1
"""


def write_feed_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as Parquet partitioned by landing day and read it back."""
    target = new_work_dir(spark, "feed_by_day")
    write_partitioned_by_day(feed(spark, data_dir), target, "ingested_at", "ingest_day")
    schema = T.StructType(feed(spark, data_dir).schema.fields + [T.StructField("ingest_day", T.DateType())])
    return spark.read.schema(schema).parquet(target)


WRITE_FEED_PARTITIONED_SQL = "SELECT *, CAST(ingested_at AS DATE) AS ingest_day FROM person_feed"
