"""Profiles of a source or stored table: one row per column, from one pass."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.functions.scalar import fingerprint

# Sketch size of distinct-count estimates: 2^14 buckets, about 0.8% error.
LG_K = 14


def describe_source(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, column_name, data_type, nullable, n_non_null.

    The schema part comes from the scanned schema; all the non-NULL counts come
    from a single aggregation over the table.
    """
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col(f"c{i}").alias("n_non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def sketchable(c, data_type: T.DataType):
    """A column as a type the HLL sketch accepts: integers and strings as
    they are, anything else through its (injective) string form."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint")
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return c
    return c.cast("string")


def approx_distinct(c, data_type: T.DataType, lg_k: int = LG_K):
    """Estimate of the distinct non-NULL values of a column from a mergeable
    HyperLogLog sketch (2^lg_k buckets; relative error about 1.04 / 2^(lg_k/2))."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(c, data_type), lg_k)), F.lit(0))


def column_profile(df: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One row per column: ordinal, column_name, n_rows, n_null (exact) and
    approx_distinct (HyperLogLog estimate of distinct non-NULL values).

    Everything comes from one aggregation with map-side combining; each
    sketch is a few kilobytes whatever the table size, and sketches merge
    across tasks.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(df.schema.fields):
        col = F.col(f"`{f.name}`")
        aggs.append(F.count(col).alias(f"nn{i}"))
        aggs.append(approx_distinct(col, f.dataType, lg_k).alias(f"d{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(c).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            (F.col("n_rows") - F.col(f"nn{i}")).alias("n_null"),
            F.col(f"d{i}").alias("approx_distinct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return stats.select(F.inline(F.array(*rows)))


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles of a numeric column (NULLs ignored): one row per probability
    ``q`` with ``<column>_q``. Each value is present in the input and its rank is
    within ``1/accuracy`` of ``q * n``."""
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    est = df.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias(f"{column}_q")))
    ).filter(F.col(f"{column}_q").isNotNull())


def approx_distinct_by(df: DataFrame, group: str, column: str, name: str, lg_k: int = LG_K) -> DataFrame:
    """Per group, an estimate of the distinct non-NULL values of ``column``
    (0 when all are NULL)."""
    dt = df.schema[column].dataType
    return df.groupBy(group).agg(approx_distinct(F.col(column), dt, lg_k).alias(name))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key, combined map-side before the shuffle."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows (ties to the smaller key) with rank,
    n_rows and share of all rows, NULL-key rows included in the divisor."""
    total = df.select(F.count(F.lit(1))).scalar()
    top = key_counts(df, key).orderBy(F.col("n_rows").desc(), F.col(key).asc()).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(F.col("n_rows").desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(key),
        F.col("n_rows"),
        (F.col("n_rows") / total).alias("share"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Keys holding more than ``min_share`` of all rows, NULL keys included,
    with an estimate of their rows.

    Each task keeps a sketch of at most ``tracked`` keys and only sketches are
    shuffled. Estimates are off by at most about 3.5 / ``tracked`` of all rows.
    """
    most = 2 * ceil(1 / min_share)
    top = f"approx_top_k(`{key}`, {most}, {tracked}) FILTER (WHERE `{key}` IS NOT NULL)"
    found = df.agg(F.expr(top).alias("_top"), F.count(F.lit(1)).alias("_total"))
    return (
        found.select(F.inline("_top").alias(key, "est_rows"), "_total")
        .filter(F.col("est_rows") > F.col("_total") * F.lit(min_share))
        .select(key, "est_rows")
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` whole rows. Without ``order_by`` any ``n`` rows (the scan
    stops early); with it the first ``n`` in that order, ascending with NULL
    first, as a top-n rather than a full sort."""
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def sample_per_group(df: DataFrame, group: str, k: int, seed: int = 0) -> DataFrame:
    """``k`` distinct whole rows of every group, or all if it has fewer; the
    same ones for the same seed, however the input is ordered or split.

    A row is drawn if its hash is among the ``k`` smallest of its group. Exact
    repeats share a hash and count once. Each task passes on only the rows with
    the ``k`` smallest hashes that it met, so no group is ever shuffled whole.
    """
    hashed = df.withColumn("_hash", fingerprint(df.columns, seed))
    smallest = F.dense_rank().over(Window.partitionBy(group).orderBy("_hash"))
    drawn = hashed.withColumn("_rank", smallest).filter(F.col("_rank") <= k)
    return drawn.dropDuplicates([group, "_rank"]).select(*df.columns)
