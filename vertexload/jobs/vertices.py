"""Jobs over the stored Person vertex table (``vertex_person``): derived
columns, text encodings, exports, profiles and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.functions.scalar import derive_cyclic_int, derive_label as label_of
from vertexload.operators.mapping import key_as_attribute
from vertexload.operators.profile import column_profile
from vertexload.operators.schema import vertex_types
from vertexload.operators.acks import failed_batches
from vertexload.plans.delivery import deliver_batches, read_delivered, redeliver_failed
from vertexload.session import new_work_dir
from vertexload.sources.delimited import QUOTED, RAW, encode_delimited, raw_conflict, read_quoted, write_headed_csv, write_records
from vertexload.specs import PERSON
from vertexload.tables import read_table

__all__ = [
    "DELIVER_VERTEX_BATCHES_SQL",
    "DERIVE_CYCLIC_AGE_SQL",
    "DERIVE_LABEL_SQL",
    "ENCODE_DELIMITED_QUOTED_SQL",
    "EXPORT_VERTEX_CSV_SQL",
    "KEY_AS_ATTRIBUTE_VIEW_SQL",
    "RAW_DIALECT_CONFLICTS_SQL",
    "ROUNDTRIP_DOCUMENTS_QUOTED_SQL",
    "approx_column_profile",
    "deliver_vertex_batches",
    "derive_cyclic_age",
    "derive_label",
    "encode_delimited_quoted",
    "export_vertex_csv",
    "key_as_attribute_view",
    "raw_dialect_conflicts",
    "retry_failed_deliveries",
    "roundtrip_documents_quoted",
]

VERTEX_COLUMNS = ["id", "name", "age"]


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_person")


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Person_' followed by the unpadded id, for every stored vertex."""
    return _stored(spark, data_dir).select("id", label_of("id", "Person_").alias("label"))


DERIVE_LABEL_SQL = "SELECT id, 'Person_' || CAST(id AS VARCHAR) AS label FROM vertex_person"


def derive_cyclic_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 plus id modulo 40 (non-negative remainder) for every stored vertex."""
    return _stored(spark, data_dir).select("id", derive_cyclic_int("id", 20, 40).alias("derived"))


DERIVE_CYCLIC_AGE_SQL = "SELECT id, 20 + ((id % 40) + 40) % 40 AS derived FROM vertex_person"


def raw_dialect_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vertices whose name the unquoted comma format cannot carry."""
    s = _stored(spark, data_dir)
    return s.select("id", "name", raw_conflict("name", RAW).alias("conflict")).filter(F.col("conflict").isNotNull())


RAW_DIALECT_CONFLICTS_SQL = """
SELECT id, name, CASE WHEN contains(name, ',') AND contains(name, chr(10)) THEN 'both'
                      WHEN contains(name, ',') THEN 'separator' ELSE 'terminator' END AS conflict
FROM vertex_person WHERE contains(name, ',') OR contains(name, chr(10))
"""


def encode_delimited_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored vertex as one quoted comma-separated record."""
    s = _stored(spark, data_dir)
    return s.select("id", encode_delimited(s, QUOTED, VERTEX_COLUMNS))


ENCODE_DELIMITED_QUOTED_SQL = """
SELECT id, CAST(id AS VARCHAR) || ',' ||
  CASE WHEN name IS NULL THEN '\\N'
       WHEN name = '' OR contains(name, ',') OR contains(name, '"') OR contains(name, chr(13)) OR contains(name, chr(10))
       THEN '"' || replace(name, '"', '""') || '"' ELSE name END || ',' ||
  coalesce(CAST(age AS VARCHAR), '\\N') AS line
FROM vertex_person
"""

VERTEX_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("age", T.LongType()),
])


def export_vertex_csv(spark: SparkSession, data_dir: str, n_files: int = 4) -> DataFrame:
    """Export stored vertices as ``n_files`` headed CSV files and read them
    back, dropping only each file's header line."""
    target = new_work_dir(spark, "vertex_csv")
    write_headed_csv(_stored(spark, data_dir).select(*VERTEX_COLUMNS), target, n_files)
    return read_quoted(spark, target, VERTEX_SCHEMA, header=True)


EXPORT_VERTEX_CSV_SQL = "SELECT id, name, age FROM vertex_person"


def key_as_attribute_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored Person table with its identity _vid, the key kept as an
    attribute as people_graph declares it."""
    declared = read_table(spark, data_dir, "vertex_schema").filter(
        (F.col("graph_name") == "people_graph") & (F.col("vertex_type") == PERSON.name)
    )
    types = vertex_types(declared.collect())
    vt = types[0][1] if types else PERSON
    return key_as_attribute(_stored(spark, data_dir).select(*VERTEX_COLUMNS), vt)


KEY_AS_ATTRIBUTE_VIEW_SQL = "SELECT id AS _vid, id, name, age FROM vertex_person"


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored column: rows, exact NULLs and approximate distinct values."""
    return column_profile(_stored(spark, data_dir))


def deliver_vertex_batches(spark: SparkSession, data_dir: str, batch_rows: int = 10_000) -> DataFrame:
    """Deliver stored vertices as raw comma-separated lines in batches of at
    most ``batch_rows``; return the delivered lines read back with their id."""
    work = new_work_dir(spark, "delivery")
    vertices = _stored(spark, data_dir).select(*VERTEX_COLUMNS)
    write_id = deliver_batches(spark, vertices, f"{work}/loader", batch_rows=batch_rows, rejects=f"{work}/rejects")
    lines = read_delivered(spark, f"{work}/loader", write_id)
    return lines.select(F.split_part("line", F.lit(","), F.lit(1)).cast("bigint").alias("id"), "line")


DELIVER_VERTEX_BATCHES_SQL = """
SELECT id, CAST(id AS VARCHAR) || ',' || coalesce(name, '') || ',' || coalesce(CAST(age AS VARCHAR), '') AS line
FROM vertex_person WHERE name IS NULL OR NOT (contains(name, ',') OR contains(name, chr(10)))
"""

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType()),
])


def roundtrip_documents_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as quoted records, write them as text files and read
    them back as records."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    target = new_work_dir(spark, "documents_quoted")
    write_records(docs.select(encode_delimited(docs, QUOTED)), target)
    return read_quoted(spark, target, DOCUMENT_SCHEMA)


ROUNDTRIP_DOCUMENTS_QUOTED_SQL = "SELECT doc_id, text, n_chars FROM documents"


def retry_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver again every acknowledged batch that never committed, with the
    vertices that the sender logged for it, as they are stored now."""
    failed = failed_batches(read_table(spark, data_dir, "load_stats"))
    target = f"{new_work_dir(spark, 'redelivery')}/loader"
    return redeliver_failed(spark, _stored(spark, data_dir).select(*VERTEX_COLUMNS), read_table(spark, data_dir, "delivered_ids"), failed, target)
