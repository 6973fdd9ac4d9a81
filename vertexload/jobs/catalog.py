"""Jobs over the declared graph schemas (``vertex_schema``), loading jobs
(``load_specs``) and submitted job configurations (``load_configs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vertexload.jobs.loads import GRAPH, new_catalog
from vertexload.operators import schema as schema_ops
from vertexload.plans.setup import audit, setup_graphs
from vertexload.sources import configs as config_ops
from vertexload.specs import PERSON
from vertexload.tables import read_table, table_path

__all__ = [
    "LIST_GRAPH_CATALOG_SQL",
    "RESOLVE_SOURCE_CONFIGS_SQL",
    "SCHEMA_DRIFT_REPORT_SQL",
    "SETUP_GRAPH_SCHEMA_SQL",
    "VALIDATE_LOAD_SPECS_SQL",
    "audit_graph",
    "list_graph_catalog",
    "redact_configs",
    "resolve_source_configs",
    "schema_drift_report",
    "setup_graph_schema",
    "validate_feed_schema",
    "validate_load_specs",
]


def _schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_schema")


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_specs")


def setup_graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate every declared graph as empty vertex tables, register
    the loading jobs, and list the created columns."""
    catalog, _ = new_catalog(spark, "setup")
    return setup_graphs(catalog, _schema(spark, data_dir), _specs(spark, data_dir))


SETUP_GRAPH_SCHEMA_SQL = """
SELECT DISTINCT graph_name, vertex_type, ordinal,
       CASE WHEN is_primary_id AND NOT primary_id_as_attribute THEN '_vid' ELSE attribute END AS column_name,
       CASE upper(attr_type) WHEN 'INT' THEN 'bigint' WHEN 'UINT' THEN 'decimal(20,0)' WHEN 'STRING' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'BOOL' THEN 'boolean' WHEN 'DATETIME' THEN 'timestamp_ntz' END AS data_type,
       is_primary_id AS is_key
FROM vertex_schema
"""


def audit_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared vertex type: stored table present, schema match, counts."""
    catalog, _ = new_catalog(spark, "audit")
    catalog.register_external(GRAPH, PERSON.name, table_path(data_dir, "vertex_person"))
    return audit(catalog, _schema(spark, data_dir), ignore_columns=("loaded_at", "load_id"))


def validate_load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every loading job against the declared vertex types."""
    return schema_ops.validate_specs(_specs(spark, data_dir), _schema(spark, data_dir))


VALIDATE_LOAD_SPECS_SQL = """
WITH t AS (SELECT graph_name, vertex_type, count(DISTINCT ordinal) AS n FROM vertex_schema GROUP BY ALL),
p AS (
  SELECT s.job_name,
    CASE WHEN t.n IS NULL THEN 'unknown_vertex_type'
         WHEN len(s.positions) <> t.n THEN 'position_count'
         WHEN list_min(s.positions) < 0 THEN 'bad_position'
         WHEN s.separator = '' THEN 'empty_separator' END AS problem
  FROM load_specs s LEFT JOIN t USING (graph_name, vertex_type))
SELECT job_name, problem IS NULL AS ok, problem FROM p
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between each graph's Person attributes and people_graph's."""
    return schema_ops.schema_drift(_schema(spark, data_dir), GRAPH, PERSON.name)


SCHEMA_DRIFT_REPORT_SQL = """
WITH a AS (SELECT DISTINCT graph_name, attribute, attr_type, is_primary_id, ordinal FROM vertex_schema
           WHERE vertex_type = 'Person'),
r AS (SELECT * FROM a WHERE graph_name = 'people_graph'),
g AS (SELECT DISTINCT graph_name FROM a WHERE graph_name <> 'people_graph'),
o AS (SELECT * FROM a WHERE graph_name <> 'people_graph'),
names AS (SELECT graph_name, attribute FROM o UNION SELECT g.graph_name, r.attribute FROM g, r),
c AS (
  SELECT n.graph_name, n.attribute,
    CASE WHEN r.attribute IS NULL THEN 'added'
         WHEN o.attribute IS NULL THEN 'removed'
         WHEN o.attr_type <> r.attr_type THEN 'type_changed'
         WHEN o.is_primary_id <> r.is_primary_id THEN 'key_changed'
         WHEN o.ordinal <> r.ordinal THEN 'moved' END AS change
  FROM names n LEFT JOIN o USING (graph_name, attribute) LEFT JOIN r ON r.attribute = n.attribute)
SELECT * FROM c WHERE change IS NOT NULL
"""


def list_graph_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared graph with its vertex types, attributes and loading jobs."""
    return schema_ops.catalog_listing(_schema(spark, data_dir), _specs(spark, data_dir))


LIST_GRAPH_CATALOG_SQL = """
WITH a AS (SELECT DISTINCT * FROM vertex_schema),
t AS (
  SELECT graph_name, vertex_type,
         list(attribute || ' ' || attr_type || CASE WHEN is_primary_id THEN ' PRIMARY_ID' ELSE '' END
              ORDER BY ordinal) AS attributes,
         max(CASE WHEN is_primary_id THEN primary_id_as_attribute END) AS key_as_attribute
  FROM a GROUP BY graph_name, vertex_type),
j AS (SELECT graph_name, vertex_type, list_sort(list(job_name)) AS jobs FROM load_specs GROUP BY ALL)
SELECT t.graph_name, t.vertex_type, t.attributes, t.key_as_attribute,
       coalesce(j.jobs, CAST([] AS VARCHAR[])) AS jobs
FROM t LEFT JOIN j USING (graph_name, vertex_type)
"""


def validate_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feed columns at load_person's positions can load into the
    Person attributes of people_graph."""
    source = read_table(spark, data_dir, "person_feed")
    columns = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(source.schema.fields)],
        T.StructType([
            T.StructField("position", T.IntegerType()),
            T.StructField("source_column", T.StringType()),
            T.StructField("source_type", T.StringType()),
        ]),
    )
    return schema_ops.feed_compatibility(
        _schema(spark, data_dir), _specs(spark, data_dir), "load_person", GRAPH, PERSON.name, columns
    )


def resolve_source_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each submitted configuration's source lives and what it targets."""
    return config_ops.resolve_sources(read_table(spark, data_dir, "load_configs"))


RESOLVE_SOURCE_CONFIGS_SQL = """
WITH c AS (
  SELECT config_id, config_json,
         CASE WHEN json_valid(config_json) THEN json_type(config_json) = 'OBJECT' ELSE false END AS ok
  FROM load_configs),
k AS (
  SELECT config_id, ok,
    CASE WHEN ok THEN json_extract_string(config_json, '$.source_type') END AS source_type,
    CASE WHEN ok THEN json_extract_string(config_json, '$.local_file_path') END AS local_file_path,
    CASE WHEN ok THEN json_extract_string(config_json, '$.container') END AS container,
    CASE WHEN ok THEN json_extract_string(config_json, '$.adls_account') END AS adls_account,
    CASE WHEN ok THEN json_extract_string(config_json, '$.file_path') END AS file_path,
    CASE WHEN ok THEN json_extract_string(config_json, '$.tg_graph') END AS tg_graph,
    CASE WHEN ok THEN json_extract_string(config_json, '$.tg_load_job') END AS tg_load_job,
    CASE WHEN ok THEN json_keys(config_json) END AS keys
  FROM c)
SELECT config_id, ok AS parse_ok,
  CASE WHEN ok THEN CASE WHEN lower(source_type) = 'local' THEN 'local' ELSE 'object_store' END END AS source_kind,
  CASE WHEN ok THEN CASE WHEN lower(source_type) = 'local' THEN coalesce(local_file_path, 'data/sample.parquet')
       ELSE 'abfss://' || container || '@' || adls_account || '.dfs.core.windows.net/' || file_path END END AS source_uri,
  tg_graph AS graph_name, tg_load_job AS job_name,
  CASE WHEN ok THEN list_sort(list_filter(
     CASE WHEN lower(source_type) = 'local' THEN ['tg_graph', 'tg_load_job', 'tg_ip', 'tg_user', 'tg_pass']
          ELSE ['tg_graph', 'tg_load_job', 'tg_ip', 'tg_user', 'tg_pass', 'adls_account', 'adls_key',
                'container', 'file_path'] END,
     lambda x: NOT list_contains(keys, x))) END AS missing_keys
FROM k
"""


def redact_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations with their secrets masked, safe to log or show."""
    return config_ops.redact(read_table(spark, data_dir, "load_configs"))
