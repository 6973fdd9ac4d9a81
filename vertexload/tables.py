"""Reading the named tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Every job reads its inputs through :func:`read_table`, so
that projection and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system. One without a scheme is on
    the cluster's default file system, which need not be the local disk."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its Hadoop file system (local, HDFS
    or object store alike). Folders that jobs create on first write (progress
    logs, change logs) are checked this way before they are read."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet folder at ``path`` read with ``schema``, or an empty frame
    of that schema when nothing has been written there yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of partition ``column`` written under ``path``, read from
    the folder names (``column=value``) without touching the data."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    prefix = f"{column}="
    return [
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(hadoop_path)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]


def remove_folder_made_by_this_run(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job itself created earlier in
    the same run (never a path taken from an argument or the data)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
