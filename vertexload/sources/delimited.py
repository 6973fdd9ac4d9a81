"""Delimited text in two dialects.

* raw: what a loading job declares. Fields joined by the separator, no
  quoting, NULL written as empty. A value holding the separator or the
  terminator cannot be carried.
* quoted: carries any text. Fields holding the separator, a double quote, CR
  or LF, and the empty string, are quoted with inner quotes doubled; NULL is
  a marker (``\\N`` by default). The one value that does not round-trip is a
  string equal to the marker, which comes back NULL.

Encoding is a column expression; decoding uses Spark's CSV reader with
options that match the quoted dialect exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.functions.scalar import encode_fields
from vertexload.specs import TextFormat

QUOTED = TextFormat(separator=",", terminator="\n", quoted=True)
RAW = TextFormat(separator=",", terminator="\n", quoted=False)


def encode_delimited(df: DataFrame, fmt: TextFormat, columns: Sequence[str] | None = None, name: str = "line") -> Column:
    """The record of each row (without terminator) as a column."""
    cols = list(columns) if columns is not None else df.columns
    return encode_fields([F.col(c) for c in cols], fmt).alias(name)


def raw_conflict(value: Column | str, fmt: TextFormat = RAW) -> Column:
    """Why the raw dialect cannot carry a value: 'separator', 'terminator',
    'both', or NULL when it can (NULL values always can)."""
    v = F.col(value) if isinstance(value, str) else value
    sep = v.contains(fmt.separator)
    term = v.contains(fmt.terminator)
    return F.when(sep & term, "both").when(sep, "separator").when(term, "terminator")


def csv_options(fmt: TextFormat) -> dict[str, str]:
    """Spark CSV options that read and write the quoted dialect."""
    return {
        "sep": fmt.separator,
        "quote": '"',
        "escape": '"',
        "nullValue": fmt.null_marker,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "mode": "FAILFAST",
        "lineSep": fmt.terminator,
    }


def write_records(records: DataFrame, path: str, column: str = "line", fmt: TextFormat = QUOTED) -> None:
    """Write one record per row as text files, each ended by the terminator,
    into a new folder (an existing one is an error, never overwritten).

    Every task writes its own file; no shuffle."""
    records.select(column).write.mode("errorifexists").option("lineSep", fmt.terminator).text(path)


def read_quoted(spark: SparkSession, path: str, schema: T.StructType, fmt: TextFormat = QUOTED,
                header: bool = False) -> DataFrame:
    """Read quoted-dialect records back into typed columns. A quoted line feed
    stays inside its record. With ``header`` the first record of each file is
    dropped, whatever it holds."""
    opts = csv_options(fmt)
    opts["emptyValue"] = ""
    return (
        spark.read.schema(schema)
        .options(**opts)
        .option("header", str(header).lower())
        .option("enforceSchema", "true")
        .csv(path)
    )


def write_headed_csv(df: DataFrame, path: str, n_files: int, fmt: TextFormat = QUOTED) -> None:
    """Write ``df`` into a new folder as exactly ``n_files`` quoted-dialect
    CSV files, each beginning with a header line of the column names.

    Rows are spread round-robin, so every file gets rows when there are at
    least ``n_files`` of them.
    """
    opts = {k: v for k, v in csv_options(fmt).items() if k not in ("multiLine", "mode")}
    (
        df.repartition(n_files)
        .write.mode("errorifexists")
        .options(**opts)
        .option("header", "true")
        .csv(path)
    )


def decode_delimited(df: DataFrame, column: str, n_fields: int, fmt: TextFormat, prefix: str = "f") -> DataFrame:
    """Split a text column into positional string fields ``f0 .. f{n-1}``.

    Raw dialect: a literal split on the separator (never a regular
    expression), empty pieces kept; missing fields are NULL, and the output
    adds ``n_fields`` (pieces found) and ``short`` (fewer than asked for);
    extra pieces are ignored. Quoted dialect: Spark's CSV parser with the
    dialect's options, so quoted separators, quotes and line breaks stay
    inside their field and the null marker becomes NULL.
    """
    line = F.col(column)
    if not fmt.quoted:
        out = df.withColumn("_pieces", F.split(line, F.lit("\\Q" + fmt.separator + "\\E"), -1))
        cols = [F.get(F.col("_pieces"), F.lit(i)).alias(f"{prefix}{i}") for i in range(n_fields)]
        count = F.size("_pieces")
        return out.select(*df.columns, *cols, count.alias("n_fields"), (count < n_fields).alias("short"))
    schema = ", ".join(f"{prefix}{i} string" for i in range(n_fields))
    opts = {k: v for k, v in csv_options(fmt).items() if k not in ("multiLine", "lineSep", "mode")}
    opts["emptyValue"] = ""
    parsed = df.withColumn("_rec", F.from_csv(line, F.lit(schema), opts))
    return parsed.select(*df.columns, *[F.col(f"_rec.{prefix}{i}").alias(f"{prefix}{i}") for i in range(n_fields)])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, fmt: TextFormat) -> DataFrame:
    """Read delimited files into typed columns, leaving out line 1 of every
    file when the format has a header (a header belongs to a file; no other
    line is dropped for looking like one)."""
    if fmt.quoted:
        return read_quoted(spark, path, schema, fmt, header=fmt.header)
    return (
        spark.read.schema(schema)
        .option("sep", fmt.separator)
        .option("quote", "")
        .option("header", str(fmt.header).lower())
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", fmt.terminator)
        .csv(path)
    )
