"""Comparing two versions of a keyed table.

Both tables are cut into parts by a hash of the key, and each part is summed up
in one digest. Only parts whose digests differ are compared row by row, so the
cost of finding a few differences is one scan of each table and no shuffle of
the rows that are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.functions.scalar import fingerprint
from vertexload.operators.upsert import differs

#: Parts of a table; their digests are few enough to send to every task.
PARTS = 4_096


def part_digests(table: DataFrame, key: str, attrs: Sequence[str], parts: int = PARTS) -> DataFrame:
    """One row for each part that has rows: _part, and digest of its rows."""
    rows = table.select(_part(key, parts), fingerprint([key, *attrs]).alias("_row"))
    digest = F.struct(F.count(F.lit(1)), F.bit_xor("_row.a"), F.bit_xor("_row.b"))
    return rows.groupBy("_part").agg(digest.alias("digest"))


def _part(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts)).alias("_part")


def compare_tables(left: DataFrame, right: DataFrame, key: str, attrs: Sequence[str], names: tuple[str, str], parts: int = PARTS) -> DataFrame:
    """Every key that only one table has, or whose attributes differ.

    Both tables are unique by ``key``. ``names`` are the tables' names in the
    result: key, difference (``only_<name>`` or ``changed``), and each attribute
    as ``<name>_<attribute>``, NULL where the table lacks the key. NULL equals
    NULL and differs from any value.
    """
    digests = [part_digests(t, key, attrs, parts).alias(side) for t, side in ((left, "l"), (right, "r"))]
    unequal = digests[0].join(digests[1], "_part", "full_outer").filter(~F.col("l.digest").eqNullSafe(F.col("r.digest"))).select("_part")
    # At most one row a part.
    suspects = [
        t.select(key, *attrs, F.lit(True).alias("_there"), _part(key, parts)).join(F.broadcast(unequal), "_part", "left_semi").drop("_part").alias(side)
        for t, side in ((left, "l"), (right, "r"))
    ]
    both = suspects[0].join(suspects[1], key, "full_outer")
    difference = (
        F.when(F.col("r._there").isNull(), f"only_{names[0]}")
        .when(F.col("l._there").isNull(), f"only_{names[1]}")
        .when(differs("l", "r", attrs), "changed")
    )
    values = [F.col(f"{side}.{a}").alias(f"{name}_{a}") for side, name in zip("lr", names) for a in attrs]
    return both.select(key, difference.alias("difference"), *values).filter("difference IS NOT NULL")
