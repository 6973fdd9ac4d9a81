"""Creating declared graphs and auditing stored vertex tables.

Declared schemas are a small catalog: the Spark driver reads them to issue DDL,
one statement per vertex type. Counting stored rows stays on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.operators.schema import declared_attributes, vertex_types
from vertexload.plans.catalog import JOBS_TABLE, GraphCatalog

COLUMNS_SCHEMA = T.StructType([
    T.StructField("graph_name", T.StringType()),
    T.StructField("vertex_type", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_key", T.BooleanType()),
])


def setup_graphs(catalog: GraphCatalog, schema: DataFrame, specs: DataFrame | None = None) -> DataFrame:
    """Drop and recreate every declared graph: one empty table per vertex
    type, columns in declared order (the key as ``_vid`` when it is not kept
    as an attribute), and the graph's loading jobs registered in a
    ``_loading_jobs`` table. Returns the created columns, read back from the
    catalog."""
    declared = vertex_types(declared_attributes(schema).collect())
    graphs = sorted({g for g, _ in declared})
    for g in graphs:
        catalog.clear_graph(g)
    for g, vt in declared:
        catalog.create_empty(g, vt.name, vt.stored_schema())
    if specs is not None:
        for g in graphs:
            jobs = specs.filter(F.col("graph_name") == g)
            catalog.replace(g, JOBS_TABLE, jobs)
    rows = []
    for g, vt in declared:
        table = catalog.read(g, vt.name)
        for i, f in enumerate(table.schema.fields):
            rows.append((g, vt.name, i, f.name, f.dataType.simpleString(), f.name == vt.stored_key))
    return catalog.spark.createDataFrame(rows, COLUMNS_SCHEMA)


AUDIT_SCHEMA = T.StructType([
    T.StructField("graph_name", T.StringType()),
    T.StructField("vertex_type", T.StringType()),
    T.StructField("table_exists", T.BooleanType()),
    T.StructField("schema_ok", T.BooleanType()),
])


def audit(catalog: GraphCatalog, schema: DataFrame, ignore_columns: Sequence[str] = ()) -> DataFrame:
    """Per declared vertex type: table_exists, schema_ok (stored columns equal
    the declared ones, in order, by name and Spark type), and n_rows, n_keys,
    n_null_keys of the stored table (NULL without a table)."""
    spark = catalog.spark
    checks, counts = [], []
    for g, vt in vertex_types(declared_attributes(schema).collect()):
        if not catalog.exists(g, vt.name):
            checks.append((g, vt.name, False, None))
            continue
        table = catalog.read(g, vt.name)
        stored = [(f.name, f.dataType.simpleString()) for f in table.schema.fields if f.name not in ignore_columns]
        wanted = [(f.name, f.dataType.simpleString()) for f in vt.stored_schema().fields]
        checks.append((g, vt.name, True, stored == wanted))
        key = vt.stored_key if vt.stored_key in table.columns else None
        k = F.col(f"`{key}`") if key else F.lit(None)
        counts.append(table.agg(
            F.lit(g).alias("graph_name"), F.lit(vt.name).alias("vertex_type"),
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(k).alias("n_keys"),
            F.count_if(k.isNull()).alias("n_null_keys"),
        ))
    result = spark.createDataFrame(checks, AUDIT_SCHEMA)
    if counts:
        result = result.join(reduce(DataFrame.unionByName, counts), ["graph_name", "vertex_type"], "left")
    else:
        result = result.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("n_rows", "n_keys", "n_null_keys")])
    return result
