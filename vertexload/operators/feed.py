"""Quality reports over a landed feed of keyed rows.

The feed carries a key, attribute columns, a change time, a landing batch
and a landing time. Reports here find repeats, conflicting versions, rows
that land after a newer version, and per-batch health figures. Every report
pre-aggregates before it shuffles, so a key holding a large share of the
rows does not end up as one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vertexload.operators.dedup import count_copies




def late_by(landed: str, changed: str):
    """True when a row landed more than 24 hours after its change."""
    return F.col(landed) > F.col(changed) + F.expr("INTERVAL 24 HOURS")


def per_batch_metrics(
    feed: DataFrame, batch: str = "batch_id", key: str = "id",
    changed: str = "updated_at", landed: str = "ingested_at",
) -> DataFrame:
    """One row per landing batch: n_rows, n_null_id, n_distinct_id,
    n_repeat_rows, n_late, min_ingested_at, max_ingested_at.

    Exact repeats are folded first (one shuffle on the whole row), so the
    per-batch step sees each distinct row once with its copy count.
    """
    rows = count_copies(feed, "_copies")
    c = F.col("_copies")
    return rows.groupBy(batch).agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), c).otherwise(0)).alias("n_null_id"),
        F.count_distinct(F.col(key)).alias("n_distinct_id"),
        (F.sum(c) - F.count(F.lit(1))).alias("n_repeat_rows"),
        F.sum(F.when(late_by(landed, changed), c).otherwise(0)).alias("n_late"),
        F.min(landed).alias(f"min_{landed}"),
        F.max(landed).alias(f"max_{landed}"),
    )


def duplicate_key_versions(
    feed: DataFrame, key: str = "id", attrs: Sequence[str] = ("name", "age"), changed: str = "updated_at"
) -> DataFrame:
    """Keys whose rows disagree on the attributes: id, n_rows, n_versions,
    first_updated_at, last_updated_at. NULL equals NULL.

    Rows are first folded per (key, version), which spreads a hot key over
    its versions, then per key.
    """
    versions = (
        feed.filter(F.col(key).isNotNull())
        .groupBy(key, *attrs)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(changed).alias("_first"), F.max(changed).alias("_last"))
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias(f"first_{changed}"),
            F.max("_last").alias(f"last_{changed}"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def late_rows(
    feed: DataFrame, key: str = "id", changed: str = "updated_at", landed: str = "ingested_at",
    bucket: str = "minute",
) -> DataFrame:
    """Rows that land after a newer version of their key had already landed.

    A row r is late when some row s of its key has s.changed > r.changed and
    s.landed < r.landed. For each distinct late row the output adds
    ``newer_<changed>``: the greatest change time among rows of its key that
    landed strictly earlier.

    The "greatest change time landed before" is a running maximum per key in
    landing order. To keep a hot key from becoming one task it is computed in
    two levels: per (key, landing ``bucket``) a maximum, carried across
    buckets by a window over the few bucket rows of a key; and a running
    maximum inside each (key, bucket). Repeated rows don't change a maximum,
    so they are removed from the late rows only.
    """
    rows = feed.filter(F.col(key).isNotNull())
    bkt = F.date_trunc(bucket, F.col(landed)).alias("_bucket")
    per_instant = rows.groupBy(key, bkt, F.col(landed)).agg(F.max(changed).alias("_m"))
    per_bucket = per_instant.groupBy(key, "_bucket").agg(F.max("_m").alias("_bm"))
    before_bucket = per_bucket.select(
        key, "_bucket",
        F.max("_bm").over(
            Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prev_buckets"),
    )
    within = per_instant.select(
        key, "_bucket", landed,
        F.max("_m").over(
            Window.partitionBy(key, "_bucket").orderBy(landed).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prev_within"),
    )
    prior = within.join(before_bucket, [key, "_bucket"]).select(
        key, landed, F.greatest("_prev_within", "_prev_buckets").alias(f"newer_{changed}")
    )
    return (
        rows.join(prior, [key, landed])
        .filter(F.col(f"newer_{changed}") > F.col(changed))
        .select(*feed.columns, f"newer_{changed}")
        .dropDuplicates()
    )


def normal_name(raw_lower_nfc):
    """White space trimmed at both ends and each run of spaces, tabs and line
    breaks replaced by one space, applied to an NFC, lower-cased name."""
    return F.btrim(F.regexp_replace(raw_lower_nfc, r"[ \t\n\r\f\u000B]+", " "), F.lit(" "))


def name_spellings(feed: DataFrame, key: str = "id", name: str = "name") -> DataFrame:
    """Distinct (key, name) pairs with their row count ``_n``; NULLs left out."""
    return (
        feed.filter(F.col(key).isNotNull() & F.col(name).isNotNull())
        .groupBy(key, name)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def cosmetic_variants(
    spellings: DataFrame, normalised: str = "_nfc_lower", key: str = "id", name: str = "name"
) -> DataFrame:
    """Per (key, normal form of the name) covering at least two distinct raw
    names: normal_name, raw_names (binary order) and n_rows.

    ``spellings`` comes from :func:`name_spellings` plus ``normalised``, the
    name in Unicode NFC and lower case. Each collected list holds distinct
    spellings only, however many rows a hot key has.
    """
    return (
        spellings.withColumn("normal_name", normal_name(F.col(normalised)))
        .groupBy(key, "normal_name")
        .agg(F.array_sort(F.collect_list(name)).alias("raw_names"), F.sum("_n").alias("n_rows"))
        .filter(F.size("raw_names") >= 2)
    )
