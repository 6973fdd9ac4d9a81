"""Versions of keyed records over time.

Rows are dealt out by key once. A key that holds a large share of them is never
gathered in one task: its neighbours are found inside (key, hour) groups, and
across hours from one row per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vertexload.operators.dedup import latest_per_key
from vertexload.operators.profile import heavy_hitters

#: Keys with a larger share of all rows are spread over tasks.
LARGE_SHARE = 0.001


def with_neighbour(rows: DataFrame, key: str, at: str, value: str, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the key's row just before (or after) in
    order of ``at``, NULL if there is none. ``at`` is unique within a key and
    ``value`` is never NULL."""
    # Spark filters the groups that it joins; with the filter on all rows, both sides read one shuffle.
    rows = rows.withColumn("_hour", F.date_trunc("hour", at)).filter(F.col("_hour").isNotNull())
    nearest = F.min_by if after else F.max_by

    def order(c: str):
        return F.col(c).desc() if after else F.col(c).asc()

    groups = rows.groupBy(key, "_hour").agg(nearest(value, at).alias("_nearest"))
    beyond = groups.select(
        key, "_hour", F.lag("_nearest").over(Window.partitionBy(key).orderBy(order("_hour"))).alias("_beyond"))
    within = F.lag(value).over(Window.partitionBy(key, "_hour").orderBy(order(at)))
    return (
        rows.withColumn("_within", within).join(beyond, [key, "_hour"])
        .withColumn(name, F.coalesce("_within", "_beyond")).drop("_hour", "_within", "_beyond")
    )


def _with_neighbour_in_task(rows: DataFrame, key: str, at: str, value: str, name: str, after: bool = False) -> DataFrame:
    """As :func:`with_neighbour`, for keys whose rows fit one task."""
    nearest = F.lead if after else F.lag
    return rows.withColumn(name, nearest(value).over(Window.partitionBy(key).orderBy(at)))


def _versions(feed: DataFrame, key: str, attrs: Sequence[str], changed: str, landed: str, neighbour: Callable[..., DataFrame]) -> DataFrame:
    states = latest_per_key(feed, [key, changed], [landed, *attrs], keep=[key, *attrs, changed])
    states = neighbour(states.withColumn("_state", F.struct(*attrs)), key, changed, "_state", "_before")
    starts = states.filter(F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before")))
    starts = neighbour(starts, key, changed, changed, "valid_to", after=True)
    return starts.select(key, *attrs, F.col(changed).alias("valid_from"), "valid_to")


def versions(
    feed: DataFrame, key: str = "id", attrs: Sequence[str] = ("name", "age"),
    changed: str = "updated_at", landed: str = "ingested_at",
) -> DataFrame:
    """Every version of each key: key, attributes, valid_from and valid_to
    (NULL for the last). Of rows with one change time the last landed counts,
    then the greatest attributes; equal neighbours are one version."""
    large = F.col(key).isin([r[0] for r in heavy_hitters(feed, key, LARGE_SHARE).collect()])
    # Sorted by key and change time within a task, all that follows needs no other shuffle.
    small_keys = _versions(feed.filter(~large).repartition(key), key, attrs, changed, landed, _with_neighbour_in_task)
    return small_keys.unionByName(_versions(feed.filter(large), key, attrs, changed, landed, with_neighbour))
