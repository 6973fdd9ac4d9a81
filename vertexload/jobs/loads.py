"""Jobs that load sources into the stored Person vertex table and report on
what a load does.

The stored table (``vertex_person``: id, name, age, loaded_at, load_id) is
the Person vertex type of graph ``people_graph`` before the next load. Jobs
that write register it in a fresh graph catalog, so the given table itself
is never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.operators import lines as line_ops
from vertexload.operators.dedup import latest_per_key
from vertexload.operators.upsert import classify_changes, upsert_vertices
from vertexload.plans.catalog import GraphCatalog
from vertexload.plans.configured import configured_job
from vertexload.plans.load import load_vertices, prepare_batch, rebuild_graph
from vertexload.plans.replay import BATCHES_PER_STEP, BatchReplay, change_log
from vertexload.session import new_work_dir
from vertexload.sources.parquet import scan_configured_source
from vertexload.specs import PERSON, LoadSpec
from vertexload.tables import read_table, table_path

__all__ = [
    "CHANGED_ROWS_ONLY_SQL",
    "DEDUP_EVENTS_BY_USER_SQL",
    "INGEST_FEED_BUCKETED_SQL",
    "INGEST_FEED_SHARDED_SQL",
    "INGEST_FEED_TO_VERTICES_SQL",
    "LOAD_CUSTOMERS_AS_PERSONS_SQL",
    "LOAD_DELIMITED_FILES_SQL",
    "LOAD_RESULT_COUNTS_SQL",
    "REBUILD_GRAPH_FROM_FEED_SQL",
    "RESUME_INTERRUPTED_LOAD_SQL",
    "SOURCE_DISAGREEMENTS_SQL",
    "STALE_VERTICES_SQL",
    "UPSERT_FEED_BATCH_SQL",
    "VERTEX_CHANGE_LOG_SQL",
    "VERTEX_COUNTS_BY_AGE_SQL",
    "changed_rows_only",
    "dedup_events_by_user",
    "ingest_feed_bucketed",
    "ingest_feed_sharded",
    "ingest_feed_to_vertices",
    "load_customers_as_persons",
    "load_delimited_files",
    "load_result_counts",
    "rebuild_graph_from_feed",
    "resume_interrupted_load",
    "source_disagreements",
    "stale_vertices",
    "upsert_feed_batch",
    "vertex_change_log",
    "vertex_counts_by_age",
]

GRAPH = "people_graph"
LOAD_JOB = "load_person"
# Competing feed rows of one id: latest change, then latest landing, then
# the greatest attributes.
FEED_ORDER = ("updated_at", "ingested_at")
FEED_SPEC = LoadSpec(name=LOAD_JOB, graph=GRAPH, vertex_type=PERSON, positions=(0, 1, 2), order_by=FEED_ORDER)
VERTEX_COLUMNS = ["id", "name", "age"]


def new_catalog(spark: SparkSession, purpose: str) -> tuple[GraphCatalog, str]:
    """A graph catalog in a fresh work folder, with namespaces of its own."""
    work = new_work_dir(spark, purpose)
    return GraphCatalog(spark, f"{work}/warehouse", prefix=f"g{uuid.uuid4().hex[:8]}_"), work


def load_stamps(load_id: int | None = None) -> dict:
    """Bookkeeping written on each row a load inserts or changes."""
    return {
        "loaded_at": F.localtimestamp(),
        "load_id": F.lit(load_id if load_id is not None else int(uuid.uuid4().int % 10**12)).cast("bigint"),
    }


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_person")


def feed_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-NULL feed id: the winning (id, name, age)."""
    return prepare_batch(read_table(spark, data_dir, "person_feed"), FEED_SPEC).winners


def ingest_feed_to_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed feed into the stored Person table of people_graph.

    The source and the loading job are those that a job configuration names; the source's schema and a 20-row
    preview are printed before loading; rejects go to a quarantine folder;
    the stored table is replaced only once the new one is complete.
    """
    catalog, work = new_catalog(spark, "ingest")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    conf = {"source_type": "local", "local_file_path": table_path(data_dir, "person_feed"),
            "tg_graph": GRAPH, "tg_load_job": LOAD_JOB}
    source = scan_configured_source(spark, conf)
    source.printSchema()
    source.show(20, truncate=False)
    spec = configured_job(conf, read_table(spark, data_dir, "load_specs"), read_table(spark, data_dir, "vertex_schema"), FEED_ORDER)
    table = load_vertices(catalog, source, spec, quarantine=f"{work}/quarantine", stamps=load_stamps()).table
    return table.select(*VERTEX_COLUMNS)


INGEST_FEED_TO_VERTICES_SQL = """
WITH winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, name, age FROM winners
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM winners)
"""


def vertex_counts_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a feed load, vertices per age, by plain SQL on the loaded table."""
    catalog, work = new_catalog(spark, "counts_by_age")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    load_vertices(catalog, read_table(spark, data_dir, "person_feed"), FEED_SPEC, stamps=load_stamps())
    return spark.sql(
        f"SELECT age, count(*) AS n_vertices FROM {catalog.table(GRAPH, PERSON.name)} GROUP BY age"
    )


VERTEX_COUNTS_BY_AGE_SQL = f"""
SELECT age, count(*) AS n_vertices FROM ({INGEST_FEED_TO_VERTICES_SQL}) GROUP BY age
"""


def changed_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimal upsert delta: feed winners that are new or differ."""
    cls = classify_changes(stored(spark, data_dir), feed_winners(spark, data_dir), "id", ["name", "age"])
    return cls.filter(F.col("change") != "unchanged")


CHANGED_ROWS_ONLY_SQL = """
WITH winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT w.id, w.name, w.age, CASE WHEN v.id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM winners w LEFT JOIN vertex_person v ON v.id = w.id
WHERE v.id IS NULL OR w.name IS DISTINCT FROM v.name OR w.age IS DISTINCT FROM v.age
"""


def load_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row of one load as rejected, superseded, inserted, updated
    or unchanged."""
    feed = read_table(spark, data_dir, "person_feed")
    # Rows are counted while the winners are picked; rows without an id are one group.
    picked = feed.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*FEED_ORDER, "name", "age")).alias("_w"))
    cls = classify_changes(stored(spark, data_dir), picked.select("id", "_n", "_w.name", "_w.age"), "id", ["name", "age"])
    keyed = F.col("id").isNotNull()

    def total(n) -> Column:
        return F.coalesce(F.sum(n), F.lit(0))

    return cls.agg(
        total(F.col("_n")).alias("n_input"),
        total(F.when(~keyed, F.col("_n"))).alias("n_rejected"),
        total(F.when(keyed, F.col("_n") - 1)).alias("n_superseded"),
        F.count_if(keyed & (F.col("change") == "insert")).alias("n_inserted"),
        F.count_if(keyed & (F.col("change") == "update")).alias("n_updated"),
        F.count_if(keyed & (F.col("change") == "unchanged")).alias("n_unchanged"),
    )


LOAD_RESULT_COUNTS_SQL = """
WITH winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1),
cls AS (
  SELECT CASE WHEN v.id IS NULL THEN 'insert'
              WHEN w.name IS DISTINCT FROM v.name OR w.age IS DISTINCT FROM v.age THEN 'update'
              ELSE 'unchanged' END AS change
  FROM winners w LEFT JOIN vertex_person v ON v.id = w.id)
SELECT (SELECT count(*) FROM person_feed) AS n_input,
       (SELECT count(*) FROM person_feed WHERE id IS NULL) AS n_rejected,
       (SELECT count(*) FROM person_feed WHERE id IS NOT NULL) - (SELECT count(*) FROM winners) AS n_superseded,
       (SELECT count(*) FROM cls WHERE change = 'insert') AS n_inserted,
       (SELECT count(*) FROM cls WHERE change = 'update') AS n_updated,
       (SELECT count(*) FROM cls WHERE change = 'unchanged') AS n_unchanged
"""


def upsert_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with the newest landing batch upserted."""
    feed = read_table(spark, data_dir, "person_feed")
    newest = feed.select(F.max("batch_id")).scalar()
    batch = prepare_batch(feed.filter(F.col("batch_id") == newest), FEED_SPEC).winners
    return upsert_vertices(stored(spark, data_dir).select(*VERTEX_COLUMNS), batch, "id")


UPSERT_FEED_BATCH_SQL = """
WITH batch AS (SELECT * FROM person_feed WHERE batch_id = (SELECT max(batch_id) FROM person_feed)),
winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM batch WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, name, age FROM winners
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM winners)
"""


def rebuild_graph_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of people_graph from the feed alone."""
    catalog, work = new_catalog(spark, "rebuild")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    rebuild_graph(catalog, GRAPH, {PERSON.name: (read_table(spark, data_dir, "person_feed"), FEED_SPEC)},
                  quarantine=f"{work}/quarantine")
    return catalog.read(GRAPH, PERSON.name).select(*VERTEX_COLUMNS)


REBUILD_GRAPH_FROM_FEED_SQL = """
SELECT id, name, age FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
      ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
  FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1
"""


def resume_interrupted_load(spark: SparkSession, data_dir: str, batches_per_step: int = BATCHES_PER_STEP) -> DataFrame:
    """Apply the feed batch by batch in landing order with durable progress;
    a rerun resumes after the last committed batch. ``batches_per_step`` bounds
    the work that a stop can lose."""
    replay = BatchReplay(spark, new_work_dir(spark, "replay"))
    return replay.run(read_table(spark, data_dir, "person_feed"), stored(spark, data_dir), batches_per_step)


RESUME_INTERRUPTED_LOAD_SQL = """
WITH winners AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, name, age FROM winners
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM winners)
"""


def vertex_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and id: whether the batch inserted, updated or left the
    vertex unchanged, replaying batches in ascending order."""
    return change_log(read_table(spark, data_dir, "person_feed"), stored(spark, data_dir))


VERTEX_CHANGE_LOG_SQL = """
WITH w AS (
  SELECT batch_id, id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1),
p AS (
  SELECT *, lag(name) OVER (PARTITION BY id ORDER BY batch_id) AS pn,
            lag(age) OVER (PARTITION BY id ORDER BY batch_id) AS pa,
            lag(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS pb
  FROM w)
SELECT p.batch_id, p.id, p.name, p.age,
  CASE WHEN p.pb IS NULL AND v.id IS NULL THEN 'insert'
       WHEN p.pb IS NOT NULL AND (p.name IS DISTINCT FROM p.pn OR p.age IS DISTINCT FROM p.pa) THEN 'update'
       WHEN p.pb IS NULL AND (p.name IS DISTINCT FROM v.name OR p.age IS DISTINCT FROM v.age) THEN 'update'
       ELSE 'unchanged' END AS change
FROM p LEFT JOIN vertex_person v ON v.id = p.id
"""


def load_customers_as_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers as stand-in people into a new, empty Person table."""
    catalog, _ = new_catalog(spark, "customers")
    customers = read_table(spark, data_dir, "customer")
    people = customers.select(
        F.col("c_custkey"), F.col("c_name"), (F.lit(20) + F.pmod(F.col("c_custkey"), F.lit(40))).alias("age")
    )
    spec = LoadSpec(name="load_customers", graph=GRAPH, vertex_type=PERSON, positions=(0, 1, 2))
    return load_vertices(catalog, people, spec).table.select(*VERTEX_COLUMNS)


LOAD_CUSTOMERS_AS_PERSONS_SQL = """
SELECT DISTINCT c_custkey AS id, c_name AS name, 20 + ((c_custkey % 40) + 40) % 40 AS age
FROM customer WHERE c_custkey IS NOT NULL
"""


def dedup_events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest event (by time, then event id, then type)."""
    events = read_table(spark, data_dir, "events")
    return latest_per_key(events, "user_id", ["ts", "event_id", "event_type"],
                          keep=["user_id", "event_id", "event_type"])


DEDUP_EVENTS_BY_USER_SQL = """
SELECT user_id, event_id, event_type FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
      event_id DESC NULLS LAST, event_type DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1
"""


def line_winners(spark: SparkSession, data_dir: str, classified: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid delimited lines reduced to one (id, name, age) per id (the
    greatest file, then line), and the rejected lines."""
    if classified is None:
        classified = classify_lines(spark, data_dir)
    valid = classified.filter(F.col("reason").isNull())
    winners = latest_per_key(valid, "id", ["file_name", "line_no"], keep=VERTEX_COLUMNS)
    rejected = classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return winners, rejected


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_ops.classify(read_table(spark, data_dir, "person_lines"), read_table(spark, data_dir, "load_specs"))


def load_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared loading jobs on the landed delimited files and upsert
    the resulting vertices into the stored table."""
    catalog, work = new_catalog(spark, "delimited")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    # Classified once, used by the quarantine write and the load. Only rejected lines keep their text.
    text = F.when(F.col("reason").isNotNull(), F.col("line"))
    classify_lines(spark, data_dir).withColumn("line", text).drop("id_text").write.parquet(f"{work}/classified")
    winners, rejected = line_winners(spark, data_dir, spark.read.parquet(f"{work}/classified"))
    rejected.write.mode("append").parquet(f"{work}/quarantine")
    new = upsert_vertices(catalog.read(GRAPH, PERSON.name), winners, "id", load_stamps())
    table = catalog.replace(GRAPH, PERSON.name, new, key="id")
    return table.select(*VERTEX_COLUMNS)


def stale_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vertices that neither the feed nor the delimited files mention."""
    feed_ids = read_table(spark, data_dir, "person_feed").select("id")
    line_ids = classify_lines(spark, data_dir).filter(F.col("reason").isNull())
    # Distinct first: a hot id is folded map-side instead of being shuffled
    # once per feed row into one task.
    mentioned = feed_ids.unionByName(line_ids.select("id")).filter(F.col("id").isNotNull()).distinct()
    return stored(spark, data_dir).join(mentioned, "id", "left_anti").select("id", "name", "age", "loaded_at")


STALE_VERTICES_SQL = """
WITH dl AS (
  SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line, s.separator, s.header, s.positions
  FROM person_lines l JOIN load_specs s ON s.job_name = regexp_extract(l.file_name, 'inbound/([^/]+)/', 1)
  ORDER BY l.file_name, l.line_no),
d AS (SELECT *, string_split(line, separator) AS pieces FROM dl WHERE NOT (header AND line_no = 1)),
m AS (SELECT len(pieces) AS n_fields, list_max(positions) + 1 AS n_needed,
             trim(pieces[positions[1] + 1], E' \\t\\r') AS k, trim(pieces[positions[3] + 1], E' \\t\\r') AS a FROM d),
ok AS (SELECT TRY_CAST(k AS BIGINT) AS id FROM m
       WHERE n_fields >= n_needed AND regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL
         AND (coalesce(a, '') = '' OR (regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL)))
SELECT id, name, age, loaded_at FROM vertex_person
WHERE id NOT IN (SELECT id FROM person_feed WHERE id IS NOT NULL) AND id NOT IN (SELECT id FROM ok)
"""


# Winning (id, name, age) per id of the valid delimited data lines, as w.
LINE_WINNERS_CTE = """
WITH dl AS (
  SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line, s.separator, s.header, s.positions
  FROM person_lines l JOIN load_specs s ON s.job_name = regexp_extract(l.file_name, 'inbound/([^/]+)/', 1)
  ORDER BY l.file_name, l.line_no),
d AS (SELECT *, string_split(line, separator) AS pieces FROM dl WHERE NOT (header AND line_no = 1)),
m AS (SELECT file_name, line_no, len(pieces) AS n_fields, list_max(positions) + 1 AS n_needed,
             trim(pieces[positions[1] + 1], E' \\t\\r') AS k, pieces[positions[2] + 1] AS name,
             trim(pieces[positions[3] + 1], E' \\t\\r') AS a FROM d),
ok AS (SELECT file_name, line_no, TRY_CAST(k AS BIGINT) AS id, name,
              CASE WHEN coalesce(a, '') = '' THEN NULL ELSE TRY_CAST(a AS BIGINT) END AS age FROM m
       WHERE n_fields >= n_needed AND regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL
         AND (coalesce(a, '') = '' OR (regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL))),
w AS (SELECT id, name, age FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn FROM ok)
      WHERE rn = 1)
"""

LOAD_DELIMITED_FILES_SQL = LINE_WINNERS_CTE + """
SELECT id, name, age FROM w
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM w)
"""


def ingest_feed_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The feed load of `ingest_feed_to_vertices` into a vertex table
    kept bucketed by id.

    The stored table is first rewritten bucketed (a one-time migration);
    from then on every load reads the stored side already partitioned by id,
    so only the feed's winners are shuffled. ``buckets`` defaults to the
    session's shuffle partition count.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = new_work_dir(spark, "ingest_bucketed")
    catalog = GraphCatalog(spark, f"{work}/warehouse", prefix=f"g{uuid.uuid4().hex[:8]}_", buckets=n)
    catalog.replace(GRAPH, PERSON.name, stored(spark, data_dir), key="id")
    result = load_vertices(catalog, read_table(spark, data_dir, "person_feed"), FEED_SPEC,
                           quarantine=f"{work}/quarantine", stamps=load_stamps())
    return result.table.select(*VERTEX_COLUMNS)


INGEST_FEED_BUCKETED_SQL = INGEST_FEED_TO_VERTICES_SQL


def ingest_feed_sharded(spark: SparkSession, data_dir: str, shards: int | None = None) -> DataFrame:
    """The feed load of `ingest_feed_to_vertices` into a vertex table kept
    in hash shards of id.

    The stored table is first rewritten sharded (a one-time migration); the
    load then rewrites only the shards that hold an id of the feed and
    repoints those partitions, so the cost of a load follows the shards it
    touches rather than the size of the table. ``shards`` defaults to the
    session's shuffle partition count.
    """
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = new_work_dir(spark, "ingest_sharded")
    catalog = GraphCatalog(spark, f"{work}/warehouse", prefix=f"g{uuid.uuid4().hex[:8]}_", shards=n)
    catalog.replace(GRAPH, PERSON.name, stored(spark, data_dir), key="id")
    result = load_vertices(catalog, read_table(spark, data_dir, "person_feed"), FEED_SPEC,
                           quarantine=f"{work}/quarantine", stamps=load_stamps())
    return result.table.select(*VERTEX_COLUMNS)


INGEST_FEED_SHARDED_SQL = INGEST_FEED_TO_VERTICES_SQL


def source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that both the feed and the delimited files deliver, with different
    names or ages: which source is loaded last decides the stored vertex."""
    from_feed = feed_winners(spark, data_dir).select(
        "id", F.col("name").alias("feed_name"), F.col("age").alias("feed_age"))
    from_lines, _ = line_winners(spark, data_dir)
    from_lines = from_lines.select("id", F.col("name").alias("lines_name"), F.col("age").alias("lines_age"))
    both = from_feed.join(from_lines, "id")
    differs = ~F.col("feed_name").eqNullSafe(F.col("lines_name")) | ~F.col("feed_age").eqNullSafe(F.col("lines_age"))
    return both.filter(differs)


SOURCE_DISAGREEMENTS_SQL = LINE_WINNERS_CTE.rstrip() + """,
fw AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT fw.id, fw.name AS feed_name, fw.age AS feed_age, w.name AS lines_name, w.age AS lines_age
FROM fw JOIN w ON w.id = fw.id
WHERE fw.name IS DISTINCT FROM w.name OR fw.age IS DISTINCT FROM w.age
"""
