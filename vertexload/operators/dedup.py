"""One row per key, and exact repeats.

Keeping the latest version per key is an aggregation, not a window: the
maximum of a struct (ranking columns first, then the rest of the row) is
combined map-side, so a key that holds a third of all rows still ships one
row per map task into the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.functions.scalar import latest_first


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by``.

    Ties on ``order_by`` go to the greatest remaining kept columns in their
    order, so the winner never depends on partitioning. NULL ranks lowest and
    strings compare in binary order. Rows whose key is NULL are left out; the
    caller rejects them first. Output columns are ``keep`` (default: all) in
    that order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = list(keep) if keep is not None else list(df.columns)
    rest = [c for c in keep if c not in keys and c not in order_by]
    ranked = list(order_by) + rest
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    winners = df.filter(cond).groupBy(*keys).agg(F.max(latest_first(*ranked)).alias("_winner"))
    picked = {c: F.col(c) for c in keys}
    for c in ranked:
        picked[c] = F.col(f"_winner.{c}").alias(c)
    return winners.select(*[picked[c] for c in keep])


def count_copies(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Every distinct whole row with its number of occurrences; NULL equals NULL."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def exact_duplicates(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Whole rows that occur more than once, with their number of copies."""
    return count_copies(df, name).filter(F.col(name) > 1)


def dedup_by_key(df: DataFrame, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """One whole row per non-NULL key within a batch; see :func:`latest_per_key`."""
    return latest_per_key(df, key, order_by)
