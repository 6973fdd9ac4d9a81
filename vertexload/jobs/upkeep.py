"""Jobs that keep the landed data, the vertex table and the external graph in
step: undoing a faulty day, erasing removed persons, sending what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.jobs.loads import FEED_ORDER, FEED_SPEC, GRAPH, VERTEX_COLUMNS, new_catalog, stored
from vertexload.operators.sync import BATCH, commit_times, outdated_vertices
from vertexload.plans.delivery import deliver_batches, delivered_contents
from vertexload.plans.erase import erase_persons
from vertexload.plans.load import load_vertices
from vertexload.plans.undo import undo_files
from vertexload.session import new_work_dir
from vertexload.specs import PERSON
from vertexload.tables import read_table, table_path

__all__ = [
    "ERASE_REMOVED_PERSONS_SQL",
    "SYNC_EXTERNAL_GRAPH_SQL",
    "UNDO_LANDED_DAY_SQL",
    "erase_removed_persons",
    "sync_external_graph",
    "undo_landed_day",
]

FAULTY_FILES = "landing/persons/dt=2026-06-15/"


def undo_landed_day(spark: SparkSession, data_dir: str, faulty: str = FAULTY_FILES) -> DataFrame:
    """Load the feed, then take the rows of one day's faulty files back out, as
    if they had never arrived."""
    catalog, work = new_catalog(spark, "undo")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    feed = read_table(spark, data_dir, "person_feed")
    load_vertices(catalog, feed, FEED_SPEC)
    table = undo_files(catalog, GRAPH, PERSON.name, feed, faulty, stored(spark, data_dir), f"{work}/barred", f"{work}/changes", FEED_ORDER)
    return table.select(*VERTEX_COLUMNS)


UNDO_LANDED_DAY_SQL = f"""
WITH w AS (
  SELECT id, name, age FROM person_feed WHERE id IS NOT NULL AND NOT starts_with(src_path, '{FAULTY_FILES}')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
      name DESC NULLS LAST, age DESC NULLS LAST) = 1)
SELECT id, name, age FROM w
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM w)
"""


def erase_removed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase everyone who was delivered once but is no longer stored from the
    feed and the delimited files; list them, and which of them the external
    graph must delete too."""
    work = new_work_dir(spark, "erase")
    contents = read_table(spark, data_dir, "delivered_ids").filter("id IS NOT NULL")
    committed = commit_times(read_table(spark, data_dir, "load_stats"))
    gone = contents.join(stored(spark, data_dir), "id", "left_anti").join(committed, BATCH, "left")
    gone.groupBy("id").agg(F.bool_or(F.col("_committed_at").isNotNull()).alias("in_graph")).write.parquet(f"{work}/persons")
    persons = spark.read.parquet(f"{work}/persons")
    persons.filter("in_graph").select("id").write.parquet(f"{work}/delete_in_graph")
    feed, lines, specs = (read_table(spark, data_dir, t) for t in ("person_feed", "person_lines", "load_specs"))
    return erase_persons(persons, feed, lines, specs, f"{work}/landed").select("id", "n_feed_rows", "n_lines", "in_graph")


ERASE_REMOVED_PERSONS_SQL = """
WITH gone AS (
  SELECT d.id, coalesce(bool_or(s.status = 'committed'), false) AS in_graph
  FROM delivered_ids d LEFT JOIN load_stats s USING (write_id, partition_id, seq_no)
  WHERE d.id IS NOT NULL AND d.id NOT IN (SELECT id FROM vertex_person) GROUP BY d.id),
k AS (
  SELECT DISTINCT file_name, line_no, trim(string_split(line, separator)[positions[1] + 1], E' \\t\\r') AS key
  FROM person_lines JOIN load_specs ON job_name = regexp_extract(file_name, 'inbound/([^/]+)/', 1)
  WHERE NOT (header AND line_no = 1)),
l AS (SELECT TRY_CAST(key AS BIGINT) AS id, count(*) AS n FROM k WHERE regexp_full_match(key, '[+-]?[0-9]+') GROUP BY 1),
f AS (SELECT id, count(*) AS n FROM person_feed GROUP BY id)
SELECT gone.id, coalesce(f.n, 0) AS n_feed_rows, coalesce(l.n, 0) AS n_lines, in_graph
FROM gone LEFT JOIN f ON f.id = gone.id LEFT JOIN l ON l.id = gone.id
"""


def sync_external_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the vertices that the external graph lacks or holds in an older
    state, and log which ids each batch held."""
    work = new_work_dir(spark, "sync")
    tables = [read_table(spark, data_dir, t) for t in ("person_feed", "vertex_person", "delivered_ids", "load_stats")]
    outdated_vertices(*tables, FEED_ORDER).write.parquet(f"{work}/outdated")
    outdated = spark.read.parquet(f"{work}/outdated")
    write_id = deliver_batches(spark, outdated.select(*VERTEX_COLUMNS), f"{work}/loader", rejects=f"{work}/not_carried")
    if not outdated.isEmpty():
        delivered_contents(spark, f"{work}/loader", write_id).write.parquet(f"{work}/delivered_ids")
    return outdated


SYNC_EXTERNAL_GRAPH_SQL = """
WITH c AS (SELECT write_id, partition_id, seq_no, min(acked_at) AS committed_at FROM load_stats WHERE status = 'committed' GROUP BY ALL),
sent AS (SELECT id, max(committed_at) AS sent_at FROM delivered_ids JOIN c USING (write_id, partition_id, seq_no) WHERE id IS NOT NULL GROUP BY id),
f AS (
  SELECT person_feed.*, sent.sent_at, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
      ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM person_feed LEFT JOIN sent USING (id) WHERE id IS NOT NULL),
present AS (
  SELECT id, name, age FROM f WHERE rn = 1
  UNION ALL SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM f)),
landed AS (SELECT id, name, age FROM f WHERE ingested_at <= sent_at QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
held AS (SELECT id, name, age FROM landed UNION ALL SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM landed))
SELECT p.id, p.name, p.age, CASE WHEN sent.id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM present p LEFT JOIN sent ON sent.id = p.id LEFT JOIN held h ON h.id = p.id
WHERE sent.id IS NULL OR h.id IS NULL OR h.name IS DISTINCT FROM p.name OR h.age IS DISTINCT FROM p.age
"""
