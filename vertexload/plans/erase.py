"""Erasing persons from landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.operators.lines import classify


def erase_persons(persons: DataFrame, feed: DataFrame, lines: DataFrame, specs: DataFrame, target: str, key: str = "id") -> DataFrame:
    """Write ``feed`` and ``lines`` anew without the given ``persons`` (unique
    keys), to ``target``/person_feed and ``target``/person_lines.

    A person's lines are the data lines whose key field is theirs, whether a
    load would take them or not. Headers, lines of undeclared jobs, rows without
    a key and exact repeats stay. The old data is not touched: read the new
    folders once this returns, and remove the old ones then.

    Returns per person: the key, n_feed_rows and n_lines (repeats of a line
    count once), zero where there was nothing to erase.
    """
    spark = persons.sparkSession
    own_lines = classify(lines, specs).select("file_name", "line_no", key).join(persons, key, "left_semi")
    # Read three times below, and few.
    own_lines.write.parquet(f"{target}/_erased_lines")
    own_lines = spark.read.parquet(f"{target}/_erased_lines")
    feed.join(persons, key, "left_anti").select(*feed.columns).write.parquet(f"{target}/person_feed")
    lines.join(own_lines, ["file_name", "line_no"], "left_anti").select(*lines.columns).write.parquet(f"{target}/person_lines")
    n_rows = feed.join(persons, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n_feed_rows"))
    n_lines = own_lines.groupBy(key).agg(F.count(F.lit(1)).alias("n_lines"))
    found = persons.join(n_rows, key, "left").join(n_lines, key, "left")
    return found.select(*persons.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_feed_rows", "n_lines")])
