"""Jobs over the landed delimited files (``person_lines``) and the loading
jobs that read them (``load_specs``).

Lines of a file belong to the loading job named by the folder after
``inbound/``. Copies of a (file_name, line_no) count once; the separator is
literal; line 1 is a header when the job declares one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexload.operators import lines as line_ops
from vertexload.session import new_work_dir
from vertexload.tables import read_table

__all__ = [
    "COERCE_LINE_FIELDS_SQL",
    "EOL_MISMATCH_FILES_SQL",
    "INFER_LINE_FIELD_TYPES_SQL",
    "KEY_COLLISIONS_AFTER_CAST_SQL",
    "MAP_POSITIONAL_LINES_SQL",
    "REJECT_COUNTS_BY_FILE_SQL",
    "REJECT_INVALID_LINES_SQL",
    "REJECT_SUMMARY_SQL",
    "SKIP_HEADER_LINES_SQL",
    "coerce_line_fields",
    "eol_mismatch_files",
    "infer_line_field_types",
    "key_collisions_after_cast",
    "map_positional_lines",
    "reject_counts_by_file",
    "reject_invalid_lines",
    "reject_summary",
    "skip_header_lines",
]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "person_lines"), read_table(spark, data_dir, "load_specs")


# Data lines of the delimited files with their job's separator and positions,
# as a view shared by the SQL statements below.
DATA_LINES_CTE = """
WITH dl AS (
  SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line, s.job_name, s.separator,
         s.header, s.positions
  FROM person_lines l JOIN load_specs s ON s.job_name = regexp_extract(l.file_name, 'inbound/([^/]+)/', 1)
  ORDER BY l.file_name, l.line_no),
d AS (
  SELECT *, string_split(line, separator) AS pieces FROM dl WHERE NOT (header AND line_no = 1)),
m AS (
  SELECT file_name, line_no, line, job_name, pieces, CAST(len(pieces) AS INTEGER) AS n_fields,
         list_max(positions) + 1 AS n_needed,
         pieces[positions[1] + 1] AS id_text, pieces[positions[2] + 1] AS name, pieces[positions[3] + 1] AS age_text
  FROM d),
c AS (
  SELECT *, trim(id_text, E' \\t\\r') AS id_t, trim(age_text, E' \\t\\r') AS age_t FROM m),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(age_t, '[+-]?[0-9]+') THEN TRY_CAST(age_t AS BIGINT) END AS age
  FROM c),
r AS (
  SELECT *, CASE WHEN n_fields < n_needed THEN 'too_few_fields'
                 WHEN coalesce(id_t, '') = '' THEN 'missing_key'
                 WHEN id IS NULL THEN 'bad_key'
                 WHEN coalesce(age_t, '') <> '' AND age IS NULL THEN 'bad_attribute' END AS reason
  FROM v)
"""


def map_positional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line split and bound to id_text, name and age_text."""
    mapped = line_ops.map_fields(line_ops.data_lines(*_inputs(spark, data_dir)))
    return mapped.select("file_name", "line_no", "n_fields", "id_text", "name", "age_text")


MAP_POSITIONAL_LINES_SQL = DATA_LINES_CTE + "SELECT file_name, line_no, n_fields, id_text, name, age_text FROM m"


def coerce_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line's fields cast to the Person attribute types."""
    return line_ops.classify(*_inputs(spark, data_dir)).select("file_name", "line_no", "id", "name", "age")


COERCE_LINE_FIELDS_SQL = DATA_LINES_CTE + "SELECT file_name, line_no, id, name, age FROM v"


def reject_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot become a vertex, with the first reason; the
    rejects are also written to a quarantine folder."""
    rejected = (
        line_ops.classify(*_inputs(spark, data_dir))
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )
    quarantine = new_work_dir(spark, "line_rejects")
    rejected.write.parquet(quarantine)
    return spark.read.parquet(quarantine)


REJECT_INVALID_LINES_SQL = DATA_LINES_CTE + "SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL"


def skip_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line but the header line of files whose job declares one."""
    bound = line_ops.bind_jobs(*_inputs(spark, data_dir))
    return bound.filter(~line_ops.is_header()).select("file_name", "line_no", "line")


SKIP_HEADER_LINES_SQL = DATA_LINES_CTE + "SELECT file_name, line_no, line FROM dl WHERE NOT (header AND line_no = 1)"


def key_collisions_after_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer keys written in two or more different ways in the files."""
    c = line_ops.classify(*_inputs(spark, data_dir)).filter(F.col("id").isNotNull())
    texts = c.groupBy("id", "id_text").agg(F.count(F.lit(1)).alias("_n"))
    return (
        texts.groupBy("id")
        .agg(F.array_sort(F.collect_list("id_text")).alias("key_texts"), F.sum("_n").alias("n_lines"))
        .filter(F.size("key_texts") >= 2)
    )


KEY_COLLISIONS_AFTER_CAST_SQL = DATA_LINES_CTE + """
SELECT id, list_sort(list(DISTINCT id_text)) AS key_texts, count(*) AS n_lines
FROM v WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT id_text) >= 2
"""


def reject_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, header, valid lines and rejects by reason."""
    mapped = line_ops.map_fields(line_ops.all_lines(*_inputs(spark, data_dir)))
    kind = F.when(line_ops.is_header(), "header").otherwise(F.coalesce(line_ops.reason(), F.lit("valid")))
    kinds = ["header", "valid", "too_few_fields", "missing_key", "bad_key", "bad_attribute"]
    return mapped.select("file_name", kind.alias("reason")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("reason") == k).alias(f"n_{k}") for k in kinds],
    )


REJECT_COUNTS_BY_FILE_SQL = DATA_LINES_CTE + """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE header AND line_no = 1) AS n_header,
       count(*) FILTER (WHERE NOT (header AND line_no = 1) AND reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'missing_key') AS n_missing_key,
       count(*) FILTER (WHERE reason = 'bad_key') AS n_bad_key,
       count(*) FILTER (WHERE reason = 'bad_attribute') AS n_bad_attribute
FROM dl LEFT JOIN r USING (file_name, line_no) GROUP BY file_name
"""


def infer_line_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and field position, whether all values would load as integers."""
    return line_ops.field_types(*_inputs(spark, data_dir))


INFER_LINE_FIELD_TYPES_SQL = DATA_LINES_CTE + """
, p AS (SELECT job_name, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position, unnest(pieces) AS piece FROM d)
SELECT job_name, position, count(*) AS n_present,
       count(*) FILTER (WHERE trim(piece, E' \\t\\r') = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(trim(piece, E' \\t\\r'), '[+-]?[0-9]+')
                        AND TRY_CAST(trim(piece, E' \\t\\r') AS BIGINT) IS NOT NULL) AS n_int,
       CASE WHEN count(*) FILTER (WHERE regexp_full_match(trim(piece, E' \\t\\r'), '[+-]?[0-9]+')
                                  AND TRY_CAST(trim(piece, E' \\t\\r') AS BIGINT) IS NOT NULL) > 0
             AND count(*) FILTER (WHERE regexp_full_match(trim(piece, E' \\t\\r'), '[+-]?[0-9]+')
                                  AND TRY_CAST(trim(piece, E' \\t\\r') AS BIGINT) IS NOT NULL)
                 = count(*) - count(*) FILTER (WHERE trim(piece, E' \\t\\r') = '')
            THEN 'INT' ELSE 'STRING' END AS inferred_type
FROM p GROUP BY job_name, position
"""


def eol_mismatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with lines ending in a carriage return."""
    lines = line_ops.distinct_lines(read_table(spark, data_dir, "person_lines"))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("line").endswith("\r")).alias("n_cr_lines")
    )
    return per_file.filter(F.col("n_cr_lines") > 0)


EOL_MISMATCH_FILES_SQL = """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE suffix(line, E'\\r')) AS n_cr_lines
FROM (SELECT DISTINCT file_name, line_no, line FROM person_lines)
GROUP BY file_name HAVING count(*) FILTER (WHERE suffix(line, E'\\r')) > 0
"""


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records of both landed sources by reason: source, reason,
    n_rows (the feed's NULL keys; the delimited files' data lines by their
    first reason)."""
    feed_rejects = read_table(spark, data_dir, "person_feed").filter(F.col("id").isNull()).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select(F.lit("person_feed").alias("source"), F.lit("missing_key").alias("reason"), "n_rows")
    line_rejects = (
        line_ops.classify(*_inputs(spark, data_dir)).filter(F.col("reason").isNotNull())
        .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("person_lines").alias("source"), "reason", "n_rows")
    )
    return feed_rejects.filter(F.col("n_rows") > 0).unionByName(line_rejects)


REJECT_SUMMARY_SQL = DATA_LINES_CTE + """
SELECT 'person_feed' AS source, 'missing_key' AS reason, count(*) AS n_rows FROM person_feed
WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'person_lines', reason, count(*) FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
