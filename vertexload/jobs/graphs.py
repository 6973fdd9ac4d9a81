"""Jobs over whole graphs: edges between vertices, copies of vertices under
other schemas, their history, and what the external graph still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.jobs.loads import GRAPH, VERTEX_COLUMNS, new_catalog, stored
from vertexload.operators.history import versions
from vertexload.plans import configured
from vertexload.specs import PERSON
from vertexload.tables import read_table

__all__ = [
    "LOAD_PURCHASE_EDGES_SQL",
    "MIGRATE_VERTICES_SQL",
    "PERSON_HISTORY_SQL",
    "UNDELIVERED_VERTICES_SQL",
    "load_purchase_edges",
    "migrate_vertices",
    "person_history",
    "undelivered_vertices",
]

BATCH = ["write_id", "partition_id", "seq_no"]


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every person in the feed, with the time it was valid."""
    return versions(read_table(spark, data_dir, "person_feed"))


PERSON_HISTORY_SQL = """
WITH s AS (
  SELECT id, name, age, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY ingested_at DESC NULLS LAST,
        name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1),
p AS (
  SELECT *, lag(updated_at) OVER w AS pu, lag(name) OVER w AS pn, lag(age) OVER w AS pa
  FROM s WINDOW w AS (PARTITION BY id ORDER BY updated_at)),
v AS (SELECT * FROM p WHERE pu IS NULL OR name IS DISTINCT FROM pn OR age IS DISTINCT FROM pa)
SELECT id, name, age, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM v
"""


def undelivered_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vertices that no committed batch held, and the number of batches
    that held them."""
    committed = (
        read_table(spark, data_dir, "load_stats").filter(F.col("status") == "committed")
        .select(*BATCH, F.lit(True).alias("_committed")).distinct()
    )
    sent = read_table(spark, data_dir, "delivered_ids").select(*BATCH, "id").distinct().join(committed, BATCH, "left")
    by_id = sent.groupBy("id").agg(F.count(F.lit(1)).alias("n_batches"), F.max("_committed").alias("_committed"))
    return (
        stored(spark, data_dir).select(*VERTEX_COLUMNS).join(by_id, "id", "left")
        .filter(F.col("_committed").isNull())
        .select(*VERTEX_COLUMNS, F.coalesce("n_batches", F.lit(0)).alias("n_batches"))
    )


UNDELIVERED_VERTICES_SQL = """
WITH sent AS (
  SELECT d.id, count(*) AS n_batches, bool_or(c.write_id IS NOT NULL) AS committed
  FROM (SELECT DISTINCT write_id, partition_id, seq_no, id FROM delivered_ids) d
  LEFT JOIN (SELECT DISTINCT write_id, partition_id, seq_no FROM load_stats WHERE status = 'committed') c
    USING (write_id, partition_id, seq_no)
  GROUP BY d.id)
SELECT v.id, v.name, v.age, coalesce(s.n_batches, 0) AS n_batches
FROM vertex_person v LEFT JOIN sent s USING (id) WHERE s.committed IS NOT TRUE
"""


def load_purchase_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store who bought what as edges from customers to parts; line items
    without their order, customer or part go to a quarantine folder."""
    catalog, work = new_catalog(spark, "purchases")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("from_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("ordered_at"), F.lit(True).alias("_order")).distinct()
    customers = read_table(spark, data_dir, "customer").select(F.col("c_custkey").alias("from_id"), F.lit(True).alias("_from"))
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("to_id"), F.lit(True).alias("_to"))
    items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("to_id"), F.col("l_linenumber").alias("line_number"))
    missing = (
        F.when(F.col("_order").isNull(), "order").when(F.col("_from").isNull(), "customer").when(F.col("_to").isNull(), "part")
    )
    # Joined once; the edges and the quarantine both read the result.
    (
        items.join(orders, "order_id", "left").join(customers.distinct(), "from_id", "left")
        .join(parts.distinct(), "to_id", "left").withColumn("missing", missing).drop("_order", "_from", "_to")
        .write.parquet(f"{work}/links")
    )
    links = spark.read.parquet(f"{work}/links")
    links.filter(F.col("missing").isNotNull()).write.parquet(f"{work}/quarantine")
    # By order first, so that a pair with very many line items is spread.
    by_order = links.filter(F.col("missing").isNull()).groupBy("from_id", "to_id", "order_id").agg(
        F.min("ordered_at").alias("_first"), F.max("ordered_at").alias("_last"))
    edges = by_order.groupBy("from_id", "to_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("_first").alias("first_order_at"), F.max("_last").alias("last_order_at"))
    return catalog.replace("purchases", "bought", edges)


LOAD_PURCHASE_EDGES_SQL = """
SELECT o_custkey AS from_id, l_partkey AS to_id, count(DISTINCT l_orderkey) AS n_orders,
       min(CAST(o_orderdate AS TIMESTAMP)) AS first_order_at, max(CAST(o_orderdate AS TIMESTAMP)) AS last_order_at
FROM lineitem JOIN orders ON o_orderkey = l_orderkey
WHERE o_custkey IN (SELECT c_custkey FROM customer) AND l_partkey IN (SELECT p_partkey FROM part)
GROUP BY o_custkey, l_partkey
"""


def migrate_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored people into every other graph that declares Person,
    each under its own schema; list the copies with their values as text."""
    catalog, work = new_catalog(spark, "migrate")
    people = stored(spark, data_dir).select(*VERTEX_COLUMNS)
    targets = configured.migrate_vertices(
        catalog, people, read_table(spark, data_dir, "vertex_schema"), GRAPH, PERSON.name, f"{work}/quarantine")
    copies = configured.vertices_as_text(catalog, targets)
    return copies.select("graph_name", F.col("vertex_id").cast("bigint").alias("id"), "attributes")


MIGRATE_VERTICES_SQL = """
WITH a AS (
  SELECT DISTINCT graph_name, ordinal, attribute, attr_type FROM vertex_schema
  WHERE vertex_type = 'Person' AND graph_name <> 'people_graph')
SELECT a.graph_name, v.id,
       list(CASE a.attribute WHEN 'id' THEN CAST(v.id AS VARCHAR) WHEN 'name' THEN v.name
                             WHEN 'age' THEN CAST(v.age AS VARCHAR) END ORDER BY a.ordinal) AS attributes
FROM vertex_person v CROSS JOIN a GROUP BY a.graph_name, v.id
HAVING NOT bool_or(a.attr_type = 'UINT'
                   AND coalesce(CASE a.attribute WHEN 'id' THEN v.id < 0 WHEN 'age' THEN v.age < 0 END, false))
"""
