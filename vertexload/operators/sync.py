"""What an external graph lacks, from the log of what was delivered to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.functions.scalar import latest_first
from vertexload.operators.upsert import differs

BATCH = ["write_id", "partition_id", "seq_no"]


def commit_times(acks: DataFrame) -> DataFrame:
    """When each batch was first committed: the batch and _committed_at."""
    return acks.filter(F.col("status") == "committed").groupBy(*BATCH).agg(F.min("acked_at").alias("_committed_at"))


def outdated_vertices(
    feed: DataFrame, stored: DataFrame, contents: DataFrame, acks: DataFrame,
    order_by: Sequence[str], landed: str = "ingested_at", key: str = "id", attrs: Sequence[str] = ("name", "age"),
) -> DataFrame:
    """The vertices that an external graph lacks or holds in an older state:
    key, attributes as they are now, and change (``insert`` or ``update``).

    ``contents`` lists the keys of each delivered batch, ``acks`` how its
    attempts ended. The graph holds each key as it was at the latest commit of
    a batch that held it: its best feed row of those landed by then, else its
    row in ``stored``. Both states of a key come from one aggregation of the
    feed, combined before the shuffle.
    """
    sent = contents.join(commit_times(acks), BATCH).filter(F.col(key).isNotNull()).groupBy(key).agg(F.max("_committed_at").alias("_sent_at"))
    row = latest_first(*order_by, *attrs)
    by_then = F.col(landed) <= F.col("_sent_at")
    states = feed.filter(F.col(key).isNotNull()).join(sent, key, "left").groupBy(key).agg(F.max(row).alias("_now"), F.max(F.when(by_then, row)).alias("_then"))
    base = stored.select(key, F.struct(*attrs).alias("_base"))
    all_states = states.join(base, key, "full_outer").join(sent, key, "left")
    pick = lambda state: [F.when(F.col(state).isNotNull(), F.col(f"{state}.{a}")).otherwise(F.col(f"_base.{a}")).alias(a) for a in attrs]
    both = all_states.select(
        key, "_sent_at", F.struct(*pick("_now")).alias("now"), F.struct(*pick("_then")).alias("then"),
        (F.col("_then").isNotNull() | F.col("_base").isNotNull()).alias("_known"))
    change = F.when(F.col("_sent_at").isNull(), "insert").when(~F.col("_known") | differs("now", "then", attrs), "update")
    return both.select(key, *[F.col(f"now.{a}").alias(a) for a in attrs], change.alias("change")).filter("change IS NOT NULL")
