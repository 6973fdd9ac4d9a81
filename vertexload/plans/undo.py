"""Taking faulty landed files back out of a vertex table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexload.operators.compare import compare_tables
from vertexload.operators.dedup import latest_per_key
from vertexload.operators.upsert import upsert_vertices
from vertexload.plans.catalog import GraphCatalog
from vertexload.tables import read_parquet_or_empty

_BARRED = "path_prefix string"


def _under(path: str, prefixes: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(path).startswith(p), F.lit(False)) for p in prefixes], F.lit(False))


def admitted(feed: DataFrame, barred: str, path: str = "src_path") -> DataFrame:
    """The rows of ``feed`` without those of files that were undone earlier.

    ``barred`` is the list that :func:`undo_files` keeps. People add to it, one
    entry per undone folder, so it is short enough for a filter that reaches the
    scan.
    """
    spark = feed.sparkSession
    prefixes = read_parquet_or_empty(spark, barred, spark.createDataFrame([], _BARRED).schema).distinct()
    return feed.filter(~_under(path, [r["path_prefix"] for r in prefixes.collect()]))


def undo_files(
    catalog: GraphCatalog, graph: str, vertex_type: str, feed: DataFrame, prefix: str, before: DataFrame,
    barred: str, changes: str, order_by: Sequence[str], key: str = "id", attrs: Sequence[str] = ("name", "age"), path: str = "src_path",
) -> DataFrame:
    """Undo the load of all feed rows whose file is under ``prefix``.

    A vertex with such rows goes back to the best of its remaining feed rows
    (the greatest by ``order_by``, then the attributes), else to its row in
    ``before``, the table before the feed was loaded, else it disappears. Other
    vertices are not looked up again; they are copied as they are.

    ``prefix`` is first added to the list ``barred``, so that no later load takes
    the files in again (:func:`admitted`) and an undo that stops can simply be
    run once more. The folder ``changes`` gets each vertex that changed or went,
    with its values before and after. The new table is published last, in one
    step. Undoing twice changes nothing.
    """
    spark = catalog.spark
    spark.createDataFrame([(prefix,)], _BARRED).coalesce(1).write.mode("append").parquet(barred)
    touched = feed.filter(_under(path, [prefix]) & F.col(key).isNotNull()).select(key).distinct()
    left = latest_per_key(admitted(feed, barred, path).join(touched, key, "left_semi"), key, [*order_by, *attrs], keep=[key, *attrs])
    older = before.select(key, *attrs).join(touched, key, "left_semi").join(left, key, "left_anti")
    restored = left.unionByName(older)
    current = catalog.read(graph, vertex_type)
    was = current.select(key, *attrs).join(touched, key, "left_semi")
    compare_tables(was, restored, key, attrs, ("before", "after")).write.parquet(changes)
    gone = touched.join(restored, key, "left_anti")
    return catalog.replace(graph, vertex_type, upsert_vertices(current.join(gone, key, "left_anti"), restored, key), key=key)
