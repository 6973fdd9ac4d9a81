"""Running streams and folding their change output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from vertexload.tables import read_parquet_or_empty

EPOCH = "_epoch"


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (the original is
    left as it is)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


def run_until_caught_up(*streams: tuple[DataStreamWriter, str]) -> None:
    """Process everything available now, side by side, then stop. Each stream
    comes with the folder for its progress and state; running again later
    continues where this run stopped."""
    queries = [writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start() for writer, checkpoint in streams]
    for query in queries:
        query.awaitTermination()


def append_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each micro-batch's output to a
    Parquet folder, one sub-folder per epoch. A replayed epoch appends
    identical rows, which :func:`latest_versions` folds away."""

    def sink(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
            .write.mode("append").partitionBy(EPOCH).parquet(path)
        )

    return sink


def read_changes(spark: SparkSession, path: str, schema) -> DataFrame:
    """The change rows written so far (none yet gives an empty frame)."""
    return read_parquet_or_empty(spark, path, schema)


class ChangeLog:
    """The change rows of one stream with periodic snapshots.

    Change rows sit under ``<path>/changes/_epoch=N``. :meth:`compact` folds
    everything up to the newest epoch into ``<path>/snapshots/upto_epoch=N``
    (a new folder; nothing is deleted), and :meth:`current` reads the newest
    snapshot plus only the epochs after it, so reading the current result
    does not grow with the stream's age.
    """

    def __init__(self, spark: SparkSession, path: str, schema, key: Sequence[str], order: Sequence[str]) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema  # includes EPOCH
        self.key = list(key)
        self.order = list(order)

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def sink(self) -> Callable[[DataFrame, int], None]:
        return append_changes(self.changes_path)

    def _snapshot(self) -> tuple[DataFrame | None, int | None]:
        snaps = read_parquet_or_empty(self.spark, self.snapshots_path, with_field(self.schema, "upto_epoch", T.LongType()))
        # Reads no data columns: upto_epoch is a partition value.
        upto = snaps.select(F.max("upto_epoch")).first()[0]
        if upto is None:
            return None, None
        return snaps.filter(F.col("upto_epoch") == upto).drop("upto_epoch"), upto

    def current(self) -> DataFrame:
        """One row per key: the latest version over snapshot and newer changes."""
        snap, upto = self._snapshot()
        changes = read_changes(self.spark, self.changes_path, self.schema)
        if snap is not None:
            changes = snap.unionByName(changes.filter(F.col(EPOCH) > F.lit(upto)))
        return latest_versions(changes, self.key, self.order)

    def compact(self) -> int | None:
        """Write a snapshot of the current result; returns its epoch."""
        changes = read_changes(self.spark, self.changes_path, self.schema)
        newest = changes.select(F.max(EPOCH)).first()[0]
        _, upto = self._snapshot()
        if newest is None or (upto is not None and newest <= upto):
            return upto
        (
            self.current().select(*self.schema.fieldNames())
            .withColumn("upto_epoch", F.lit(newest).cast("bigint"))
            .write.mode("append").partitionBy("upto_epoch").parquet(self.snapshots_path)
        )
        return newest


def latest_versions(changes: DataFrame, key: Sequence[str], order: Sequence[str] = (EPOCH,)) -> DataFrame:
    """One row per key: the change row with the greatest ``order`` value."""
    rest = [c for c in changes.columns if c not in key and c not in order]
    best = changes.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest])
