"""Delimited text lines as a loader receives them.

Input is one row per physical line: ``file_name``, ``line_no`` (1-based) and
``line`` (without its line feed). A file's loading job is the folder after
``inbound/``; the job declares the separator (taken literally, no quoting),
whether line 1 is a header, and the input field of each attribute. Rows that
repeat a (file_name, line_no) are copies and count once.

Jobs are a small catalog; Spark broadcasts it to the lines if its size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexload.functions.scalar import is_int64_text, parse_int64, trim_blanks

JOB_FOLDER = r"inbound/([^/]+)/"


def job_of(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, JOB_FOLDER, 1)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Fold copies: one row per (file_name, line_no)."""
    return lines.dropDuplicates(["file_name", "line_no"])


def bind_jobs(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach each line's loading job (separator, header, positions).

    Lines of files whose folder names no declared job are left out.
    """
    jobs = specs.select(
        F.col("job_name").alias("_job"),
        F.col("separator").alias("_sep"),
        F.col("header").alias("_header"),
        F.col("positions").alias("_positions"),
    )
    with_job = distinct_lines(lines).withColumn("_job", job_of("file_name"))
    return with_job.join(jobs, "_job")


def is_header(c_line_no: str = "line_no") -> Column:
    return F.col("_header") & (F.col(c_line_no) == 1)


def split_fields(lines_with_jobs: DataFrame) -> DataFrame:
    """Add ``_pieces``: the line split on the job's literal separator, empty
    pieces kept (a blank line is one empty piece)."""
    pattern = F.concat(F.lit(r"\Q"), F.col("_sep"), F.lit(r"\E"))
    return lines_with_jobs.withColumn("_pieces", F.split(F.col("line"), pattern, -1))


def all_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Every line, headers too, with its job, pieces and field count."""
    return split_fields(bind_jobs(lines, specs)).withColumn("n_fields", F.size("_pieces").cast("int"))


def data_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Data lines (headers out) with their job, pieces and field count."""
    return all_lines(lines, specs).filter(~is_header())


def _field(attr_index: int) -> Column:
    """The piece bound to attribute ``attr_index`` (NULL when missing)."""
    pos = F.get(F.col("_positions"), F.lit(attr_index))
    return F.get(F.col("_pieces"), pos)


def map_fields(data: DataFrame) -> DataFrame:
    """Bind pieces to the Person-shaped attributes id, name and age by the
    job's positions: id_text, name, age_text (untrimmed, NULL when missing)."""
    return data.withColumn("id_text", _field(0)).withColumn("name", _field(1)).withColumn("age_text", _field(2))


def n_needed() -> Column:
    """Fields a line needs: the job's highest position plus one."""
    return F.array_max(F.col("_positions")) + 1


def reason() -> Column:
    """First reject reason of a mapped line, NULL when the line is valid."""
    key = trim_blanks("id_text")
    age = trim_blanks("age_text")
    return (
        F.when(F.col("n_fields") < n_needed(), "too_few_fields")
        .when(F.coalesce(key, F.lit("")) == "", "missing_key")
        .when(~is_int64_text("id_text"), "bad_key")
        .when((F.coalesce(age, F.lit("")) != "") & ~is_int64_text("age_text"), "bad_attribute")
    )


def classify(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Every data line mapped, cast and labelled with its reject ``reason``
    (NULL when valid): file_name, line_no, line, id_text, id, name, age, reason."""
    mapped = map_fields(data_lines(lines, specs))
    return mapped.select(
        "file_name", "line_no", "line", "n_fields", "_job", "id_text",
        parse_int64("id_text").alias("id"),
        "name",
        parse_int64("age_text").alias("age"),
        reason().alias("reason"),
    )


def field_types(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Per job and field position, whether every non-empty value is a 64-bit
    integer: job_name, position, n_present, n_empty, n_int, inferred_type."""
    pieces = data_lines(lines, specs).select("_job", F.posexplode("_pieces").alias("position", "piece"))
    t = trim_blanks("piece")
    stats = pieces.groupBy("_job", "position").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(t == "").alias("n_empty"),
        F.count_if(is_int64_text("piece")).alias("n_int"),
    )
    inferred = F.when(
        (F.col("n_int") > 0) & (F.col("n_int") == F.col("n_present") - F.col("n_empty")), "INT"
    ).otherwise("STRING")
    return stats.select(
        F.col("_job").alias("job_name"), F.col("position").cast("int"),
        "n_present", "n_empty", "n_int", inferred.alias("inferred_type"),
    )
