"""Jobs that find differences, keys and single rows, and mend rejected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.jobs.loads import FEED_SPEC, GRAPH, VERTEX_COLUMNS, classify_lines, new_catalog, stored
from vertexload.operators import lines as line_ops
from vertexload.operators.compare import compare_tables
from vertexload.operators.keys import possible_keys, rows_with_keys
from vertexload.operators.profile import sample_per_group
from vertexload.plans.load import rebuild_graph
from vertexload.plans.repair import load_ranked_lines, reload_rejects
from vertexload.specs import PERSON
from vertexload.tables import read_table, table_path

__all__ = [
    "COMPARE_VERTEX_TABLES_SQL",
    "FIND_POSSIBLE_KEYS_SQL",
    "LOOKUP_VERTICES_SQL",
    "RELOAD_REJECTED_LINES_SQL",
    "compare_vertex_tables",
    "find_possible_keys",
    "lookup_vertices",
    "reload_rejected_lines",
    "sample_rows_per_batch",
]


def compare_vertex_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex that differs between the stored table and one rebuilt from
    the feed: drift and lost updates."""
    catalog, _ = new_catalog(spark, "compare")
    rebuild_graph(catalog, GRAPH, {PERSON.name: (read_table(spark, data_dir, "person_feed"), FEED_SPEC)})
    return compare_tables(stored(spark, data_dir), catalog.read(GRAPH, PERSON.name), "id", ["name", "age"], ("stored", "rebuilt"))


COMPARE_VERTEX_TABLES_SQL = """
WITH rebuilt AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
        ingested_at DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM person_feed WHERE id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(s.id, r.id) AS id,
  CASE WHEN r.id IS NULL THEN 'only_stored' WHEN s.id IS NULL THEN 'only_rebuilt' ELSE 'changed' END AS difference,
  s.name AS stored_name, s.age AS stored_age, r.name AS rebuilt_name, r.age AS rebuilt_age
FROM vertex_person s FULL JOIN rebuilt r ON r.id = s.id
WHERE r.id IS NULL OR s.id IS NULL OR s.name IS DISTINCT FROM r.name OR s.age IS DISTINCT FROM r.age
"""


def find_possible_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of feed columns that identify a row, to choose a
    primary id from."""
    return possible_keys(read_table(spark, data_dir, "person_feed"))


FEED_COLUMNS = ("id", "name", "age", "updated_at", "batch_id", "src_path", "ingested_at")

# Every set of columns is a number whose bits say which columns it has.
FIND_POSSIBLE_KEYS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM person_feed),
n AS (SELECT count(*) AS n_rows, {", ".join(f"count(*) - count({c}) AS no_{c}" for c in FEED_COLUMNS)} FROM d),
s AS (SELECT range AS bits FROM range(1, {2 ** len(FEED_COLUMNS)})),
u AS (SELECT bits FROM s, d GROUP BY bits HAVING count(DISTINCT row({
    ", ".join(f"CASE WHEN bits & {2 ** i} > 0 THEN {c} END" for i, c in enumerate(FEED_COLUMNS))})) = count(*))
SELECT concat_ws(',', {", ".join(f"CASE WHEN bits & {2 ** i} > 0 THEN '{c}' END" for i, c in enumerate(FEED_COLUMNS))}) AS key_columns,
  bit_count(bits)::INT AS n_columns,
  {" OR ".join(f"(bits & {2 ** i} > 0 AND no_{c} > 0)" for i, c in enumerate(FEED_COLUMNS))} AS has_null
FROM u, n WHERE NOT EXISTS (SELECT 1 FROM u AS v WHERE v.bits <> u.bits AND v.bits & u.bits = v.bits)
"""


def lookup_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vertices of the persons in the newest delimited file: what
    loading it would replace."""
    lines = read_table(spark, data_dir, "person_lines")
    newest = lines.filter(F.col("file_name") == lines.select(F.max("file_name")).scalar())
    ids = line_ops.classify(newest, read_table(spark, data_dir, "load_specs")).select("id").filter("id IS NOT NULL").distinct()
    found = rows_with_keys(stored(spark, data_dir), ids, "id").withColumn("is_stored", F.lit(True))
    return ids.join(found, "id", "left").select("id", F.coalesce("is_stored", F.lit(False)).alias("is_stored"), "name", "age", "loaded_at")


LOOKUP_VERTICES_SQL = """
WITH newest AS (SELECT DISTINCT * FROM person_lines WHERE file_name = (SELECT max(file_name) FROM person_lines)),
k AS (
  SELECT trim(string_split(line, separator)[positions[1] + 1], E' \\t\\r') AS key
  FROM newest JOIN load_specs ON job_name = regexp_extract(file_name, 'inbound/([^/]+)/', 1)
  WHERE NOT (header AND line_no = 1)),
ids AS (SELECT DISTINCT TRY_CAST(key AS BIGINT) AS id FROM k
        WHERE regexp_full_match(key, '[+-]?[0-9]+') AND TRY_CAST(key AS BIGINT) IS NOT NULL)
SELECT ids.id, v.id IS NOT NULL AS is_stored, name, age, loaded_at FROM ids LEFT JOIN vertex_person v ON v.id = ids.id
"""


def sample_rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of every landing batch, drawn at random but repeatably."""
    return sample_per_group(read_table(spark, data_dir, "person_feed"), "batch_id", k=5, seed=20260115)


def reload_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delimited files, then load the lines that were rejected for
    their age once more, with ages that aren't integers taken as unknown."""
    catalog, work = new_catalog(spark, "repair")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    classify_lines(spark, data_dir).write.parquet(f"{work}/classified")
    load_ranked_lines(catalog, GRAPH, PERSON.name, spark.read.parquet(f"{work}/classified"), f"{work}/quarantine")

    def corrected(lines: DataFrame) -> DataFrame:
        judged = line_ops.classify(lines, read_table(spark, data_dir, "load_specs"))
        return judged.withColumn("reason", F.when(F.col("reason") != "bad_attribute", F.col("reason")))

    return reload_rejects(catalog, GRAPH, PERSON.name, f"{work}/quarantine", f"{work}/still_rejected", corrected).select(*VERTEX_COLUMNS)


RELOAD_REJECTED_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT file_name, line_no, string_split(line, separator) AS pieces, positions
  FROM person_lines JOIN load_specs ON job_name = regexp_extract(file_name, 'inbound/([^/]+)/', 1)
  WHERE NOT (header AND line_no = 1)),
m AS (SELECT *, trim(pieces[positions[1] + 1], E' \\t\\r') AS k, trim(pieces[positions[3] + 1], E' \\t\\r') AS a FROM l
      WHERE len(pieces) > list_max(positions)),
ok AS (SELECT file_name, line_no, TRY_CAST(k AS BIGINT) AS id, pieces[positions[2] + 1] AS name,
              CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS age
       FROM m WHERE regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL),
w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT id, name, age FROM w
UNION ALL
SELECT id, name, age FROM vertex_person WHERE id NOT IN (SELECT id FROM w)
"""
