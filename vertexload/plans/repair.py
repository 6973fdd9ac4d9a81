"""Loading rejected lines again once a corrected rule accepts them.

A vertex keeps the file and line that it came from, so a line that is repaired
late never beats a vertex from a newer line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vertexload.operators.dedup import latest_per_key
from vertexload.operators.upsert import newer_rows, upsert_vertices
from vertexload.plans.catalog import GraphCatalog

#: What ranks lines: the greatest file name, then the greatest line number.
LINE_RANK = ("file_name", "line_no")


def load_ranked_lines(catalog: GraphCatalog, graph: str, vertex_type: str, lines: DataFrame, quarantine: str, key: str = "id", attrs: Sequence[str] = ("name", "age")) -> DataFrame:
    """Load classified ``lines`` (key, attributes, ``LINE_RANK``, line, reason)
    into a vertex table that keeps the rank of each vertex.

    Lines with a reason go to the new folder ``quarantine``. Of the others, the
    greatest of each key is loaded, unless the stored vertex came from a greater
    line. Vertices of unknown origin are older than any line. Loading the same
    lines again, or parts of them in any order, gives the same table.
    """
    lines.filter(F.col("reason").isNotNull()).select(*LINE_RANK, "line", "reason").write.parquet(quarantine)
    stored = catalog.read(graph, vertex_type)
    for c in LINE_RANK:
        if c not in stored.columns:
            stored = stored.withColumn(c, F.lit(None).cast(lines.schema[c].dataType))
    winners = latest_per_key(lines.filter(F.col("reason").isNull()), key, LINE_RANK, keep=[key, *attrs, *LINE_RANK])
    return catalog.replace(graph, vertex_type, upsert_vertices(stored, newer_rows(winners, stored, key, LINE_RANK), key), key=key)


def reload_rejects(
    catalog: GraphCatalog, graph: str, vertex_type: str, quarantine: str, remaining: str,
    classify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Judge the lines in ``quarantine`` again with the corrected rules of
    ``classify`` and load those that it accepts now. The others go to the new
    folder ``remaining``, with their reason."""
    rejected = catalog.spark.read.parquet(quarantine)
    return load_ranked_lines(catalog, graph, vertex_type, classify(rejected), remaining)
