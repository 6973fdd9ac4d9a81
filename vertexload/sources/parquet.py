"""Parquet sources and sinks, local or in object storage."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.functions.scalar import derive_cyclic_int, derive_label
from vertexload.specs import SourceSpec

# Defaults of a job configuration: the local sample path used when none is
# given, and the object-store host suffix of a storage account.
DEFAULT_LOCAL_PATH = "data/sample.parquet"
OBJECT_STORE_HOST = "dfs.core.windows.net"


def _has_scheme(path: str) -> bool:
    return "://" in path or path.startswith("file:")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; a relative path resolves against the
    working folder."""
    return spark.read.parquet(path if _has_scheme(path) else os.path.abspath(path))


def object_store_uri(container: str, account: str, path: str) -> str:
    """``abfss://<container>@<account>.dfs.core.windows.net/<path>``."""
    return f"abfss://{container}@{account}.{OBJECT_STORE_HOST}/{path}"


def scan_object_store(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Read Parquet from object storage with the account key passed as a
    reader option (scoped to this read, not the session)."""
    return spark.read.options(**source.reader_options()).parquet(source.uri)


def source_from_config(conf: Mapping[str, str]) -> SourceSpec:
    """Choose the source a job configuration names.

    ``source_type`` equal to ``local`` in any case picks the local path
    (default ``data/sample.parquet``); any other value, or none, picks object
    storage, which needs container, adls_account, file_path and adls_key. A
    missing key is an error raised before any read.
    """
    kind = str(conf.get("source_type", "object_store")).lower()
    if kind == "local":
        return SourceSpec(kind="local", uri=conf.get("local_file_path", DEFAULT_LOCAL_PATH))
    missing = [k for k in ("container", "adls_account", "file_path", "adls_key") if k not in conf]
    if missing:
        raise KeyError(f"object-store source needs {', '.join(missing)}")
    return SourceSpec(
        kind="object_store",
        uri=object_store_uri(conf["container"], conf["adls_account"], conf["file_path"]),
        account=conf["adls_account"],
        account_key=conf["adls_key"],
    )


def scan_configured_source(spark: SparkSession, conf: Mapping[str, str]) -> DataFrame:
    """Read the source that a job configuration names (see
    :func:`source_from_config`)."""
    source = source_from_config(conf)
    if source.kind == "local":
        return scan_parquet(spark, source.uri)
    return scan_object_store(spark, source)


def generate_persons(spark: SparkSession, n: int = 1000, start: int = 1) -> DataFrame:
    """Sample people ``(id, name, age)`` for ids ``start .. start + n - 1``:
    name ``Person_<id>`` and age ``20 + id mod 40``. Generated by the
    executors, not the Spark driver."""
    ids = spark.range(start, start + n).select(F.col("id"))
    return ids.select("id", derive_label("id", "Person_").alias("name"), derive_cyclic_int("id", 20, 40).alias("age"))


def write_parquet_overwrite(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, creating parent folders and
    replacing earlier contents."""
    w = df.write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def write_partitioned_by_day(
    df: DataFrame, path: str, time_column: str, day_column: str, max_records_per_file: int = 5_000_000
) -> None:
    """Write ``df`` under one sub-folder per calendar day of ``time_column``,
    replacing earlier contents of ``path``.

    Rows are brought together by day before the write, so a day has few files;
    adaptive execution splits a day that is too large for one task. Files are
    capped at ``max_records_per_file`` rows. Overwrite is static, so the whole
    target is replaced.
    """
    dated = df.withColumn(day_column, F.to_date(F.col(time_column)))
    (
        dated.hint("rebalance", F.col(day_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(day_column)
        .parquet(path)
    )
