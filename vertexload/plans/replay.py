"""Applying a feed to a vertex table batch by batch, surviving stops.

Landing batches are applied in ascending order; within a batch one winner
per key replaces the stored row. Work is done in steps of some batches each. A
step writes only its winners, at most one row a key, and then appends its
batches to a progress log (one Spark write, the commit point). A restart reads
the log and goes on after the last committed batch, so a stop loses one step at
most and no batch is applied twice.

The vertex table itself is written once, after the last step: the latest winner
of each key over all steps, folded into the table as it was before. Ranking by
batch first gives exactly the table that applying the batches one by one would.
The fold is logged too; batches that land later start from its table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vertexload.operators.dedup import latest_per_key
from vertexload.operators.upsert import upsert_vertices
from vertexload.tables import read_parquet_or_empty


#: Landing batches of one step: what a stop can lose.
BATCHES_PER_STEP = 1_000


class BatchReplay:
    """Restartable batch-by-batch upsert of a feed into a table kept under
    ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        key: str = "id",
        attrs: Sequence[str] = ("name", "age"),
        batch: str = "batch_id",
        order_by: Sequence[str] = ("updated_at", "ingested_at"),
    ) -> None:
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.key = key
        self.attrs = list(attrs)
        self.batch = batch
        self.order_by = list(order_by)

    def _log(self, name: str, schema: str, rows: list[tuple] | None = None) -> DataFrame:
        """A log under the state folder, after appending ``rows`` to it."""
        path = f"{self.state_dir}/{name}"
        if rows:
            self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        return read_parquet_or_empty(self.spark, path, self.spark.createDataFrame([], schema).schema)

    def progress(self, rows: list[tuple] | None = None) -> DataFrame:
        """The committed batches: step, batch, winners_path, quarantine_path."""
        return self._log("progress", f"step int, {self.batch} bigint, winners_path string, quarantine_path string", rows)

    def folds(self, rows: list[tuple] | None = None) -> DataFrame:
        """The tables written so far, each with its last step: step, table_path."""
        return self._log("folds", "step int, table_path string", rows)

    def _commit_step(self, feed: DataFrame, step: int, batches: list[int]) -> None:
        tag = f"step-{step:06d}-{uuid.uuid4().hex[:8]}"
        winners_path, quarantine_path = (f"{self.state_dir}/{kind}/{tag}" for kind in ("winners", "quarantine"))
        part = feed.filter(F.col(self.batch).between(batches[0], batches[-1]))
        rejected = part.filter(F.col(self.key).isNull()).withColumn("reason", F.lit("missing_key"))
        rejected.write.parquet(quarantine_path)
        order = [self.batch, *self.order_by, *self.attrs]
        latest_per_key(part, self.key, order, keep=[self.batch, self.key, *self.attrs]).write.parquet(winners_path)
        self.progress([(step, b, winners_path, quarantine_path) for b in batches])

    def current(self, initial: DataFrame) -> DataFrame:
        """The table after the last committed step, computed when it is read."""
        fold = self.folds().orderBy(F.col("step").desc()).first()
        base = self.spark.read.parquet(fold["table_path"]) if fold else initial.select(self.key, *self.attrs)
        later = self.progress().filter(F.col("step") > (fold["step"] if fold else 0))
        paths = [r[0] for r in later.select("winners_path").distinct().collect()]
        if not paths:
            return base
        winners = latest_per_key(self.spark.read.parquet(*paths), self.key, [self.batch], keep=[self.key, *self.attrs])
        return upsert_vertices(base, winners, self.key)

    def run(
        self,
        feed: DataFrame,
        initial: DataFrame,
        batches_per_step: int = BATCHES_PER_STEP,
        max_steps: int | None = None,
    ) -> DataFrame:
        """Apply every batch not yet committed and return the final table.

        ``initial`` (key and attributes) is the table before the first batch;
        give the same one at each restart. ``max_steps`` stops early, as an
        interruption would.
        """
        last = self.progress().agg(F.max("step").alias("step"), F.max(self.batch).alias("batch")).first()
        pending_df = feed.select(self.batch).distinct()
        if last["step"]:
            pending_df = pending_df.filter(F.col(self.batch) > F.lit(last["batch"]))
        # One id per landing batch: metadata, not data.
        pending = [r[0] for r in pending_df.orderBy(self.batch).collect()]
        steps = [pending[i:i + batches_per_step] for i in range(0, len(pending), batches_per_step)]
        first = (last["step"] or 0) + 1
        for step, batches in enumerate(steps[:max_steps], first):
            self._commit_step(feed, step, batches)
        if max_steps is not None and max_steps < len(steps):
            return self.current(initial)
        done = first + len(steps) - 1
        fold = self.folds().filter(F.col("step") == done).first()
        if fold is None:
            table_path = f"{self.state_dir}/tables/step-{done:06d}-{uuid.uuid4().hex[:8]}"
            self.current(initial).write.parquet(table_path)
            fold = self.folds([(done, table_path)]).filter(F.col("step") == done).first()
        return self.spark.read.parquet(fold["table_path"])


def change_log(
    feed: DataFrame,
    stored: DataFrame,
    key: str = "id",
    attrs: Sequence[str] = ("name", "age"),
    batch: str = "batch_id",
    order_by: Sequence[str] = ("updated_at", "ingested_at"),
) -> DataFrame:
    """Per batch and winner: insert, update or unchanged against the row the
    key had just before that batch.

    Equivalent to replaying the batches in order, without a replay: the row a
    key had before batch b is its winner in the latest earlier batch (a
    ``lag`` over that key's per-batch winners, at most one per batch), or the
    stored row when there is none.
    """
    winners = latest_per_key(feed, [key, batch], [*order_by, *attrs], keep=[batch, key, *attrs])
    w = Window.partitionBy(key).orderBy(batch)
    prev = winners.select(
        batch, key, *attrs,
        F.lag(F.lit(True)).over(w).alias("_has_prev"),
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attrs],
    )
    s = stored.select(key, *[F.col(a).alias(f"_st_{a}") for a in attrs], F.lit(True).alias("_stored"))
    j = prev.join(s, key, "left")
    before_exists = F.coalesce(F.col("_has_prev"), F.col("_stored"), F.lit(False))
    changed = F.lit(False)
    for a in attrs:
        before = F.when(F.col("_has_prev"), F.col(f"_prev_{a}")).otherwise(F.col(f"_st_{a}"))
        changed = changed | ~F.col(a).eqNullSafe(before)
    change = F.when(~before_exists, "insert").when(changed, "update").otherwise("unchanged")
    return j.select(batch, key, *attrs, change.alias("change"))
