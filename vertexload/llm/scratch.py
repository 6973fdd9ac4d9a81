"""Intermediate tables of one job, in the shared folder, and shares of its work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vertexload.session import new_work_dir

#: Without it, Spark keeps shuffle files until the driver happens to collect garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def owners_for(spark: SparkSession, amount: int, most: int) -> int:
    """Into how many shares to split work of this ``amount``, so that none is
    much over ``most``: at least one for each shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-amount // most))


class Scratch:
    """A new folder for tables that a job writes and reads again.

    A written table cuts the lineage: a lost executor repeats no earlier step.
    Tables that nothing reads any more are dropped, and so are the shuffle files
    of each written table, so a long job needs disk for its current step only.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, new_work_dir(spark, purpose)
        self.names: set[str] = set()

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        conf = self.spark.conf
        before = conf.get(_DROP_SHUFFLES, "false")
        conf.set(_DROP_SHUFFLES, "true")
        try:
            table.write.parquet(f"{self.folder}/{name}")
        finally:
            conf.set(_DROP_SHUFFLES, before)
        self.names.add(name)
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that :meth:`keep` wrote here."""
        for name in self.names.intersection(names):
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
            self.names.discard(name)
