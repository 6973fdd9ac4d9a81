"""Upserts by primary key and the change classification against a stored table.

A load never deletes a vertex: a batch row replaces the stored row of its
key wholly (NULLs included) or is added; other stored rows stay. Both inputs
are unique by key, so the full outer join is one-to-one and skew-free.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differs(a: str, b: str, cols: Sequence[str]) -> Column:
    """True when any column differs between aliases ``a`` and ``b``; NULL
    equals NULL and differs from any value."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def upsert_vertices(
    stored: DataFrame, batch: DataFrame, key: str, stamps: Mapping[str, Column] | None = None
) -> DataFrame:
    """The stored table with ``batch`` applied.

    ``batch`` must be unique by key and carry the stored attribute columns.
    ``stamps`` are bookkeeping columns of the stored table (for example the
    load time and load id): they are set on rows the batch inserts or
    changes and kept on rows it leaves equal, so replaying a batch changes
    nothing at all.
    """
    stamps = dict(stamps or {})
    cols = stored.columns
    # Stored columns the batch does not carry (and no stamp fills) keep their
    # stored value, NULL on inserted rows.
    attrs = [c for c in cols if c not in stamps and c in batch.columns]
    others = [c for c in attrs if c != key]
    s = stored.select(*cols, F.lit(True).alias("_stored"))
    b = batch.select(*[F.col(c) for c in attrs], F.lit(True).alias("_from_batch"))
    joined = s.alias("s").join(b.alias("b"), on=key, how="full_outer")
    in_batch = F.coalesce(F.col("b._from_batch"), F.lit(False))
    changed = in_batch & (F.col("s._stored").isNull() | differs("b", "s", others))
    out = []
    for c in cols:
        if c == key:
            out.append(F.col(key))
        elif c in stamps:
            out.append(F.when(changed, stamps[c]).otherwise(F.col(f"s.{c}")).alias(c))
        elif c in attrs:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return joined.select(*out)


def newer_rows(batch: DataFrame, stored: DataFrame, key: str, rank: Sequence[str]) -> DataFrame:
    """The rows of ``batch`` whose key isn't stored, or is stored with a lower
    ``rank``. NULL ranks lowest. Both inputs are unique by key."""
    ranked = stored.select(key, F.struct(*rank).alias("_stored_rank"))
    newer = F.col("_stored_rank").isNull() | (F.struct(*rank) > F.col("_stored_rank"))
    return batch.join(ranked, key, "left").filter(newer).select(*batch.columns)


def classify_changes(
    stored: DataFrame, winners: DataFrame, key: str, compare: Sequence[str], name: str = "change"
) -> DataFrame:
    """Label each winner ``insert`` (key not stored), ``update`` (some compared
    column differs) or ``unchanged``. Keeps the winner's columns."""
    s = stored.select(F.col(key), *[F.col(c) for c in compare], F.lit(True).alias("_stored"))
    joined = winners.alias("w").join(s.alias("s"), on=key, how="left")
    change = (
        F.when(F.col("s._stored").isNull(), "insert")
        .when(differs("w", "s", compare), "update")
        .otherwise("unchanged")
    )
    return joined.select(*[F.col(key) if c == key else F.col(f"w.{c}") for c in winners.columns], change.alias(name))
