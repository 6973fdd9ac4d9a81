"""Delimited text: raw and quoted dialects, headers, literal separators."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.operators import lines as line_ops
from vertexload.sources.delimited import QUOTED, RAW, encode_delimited, raw_conflict, read_quoted, write_headed_csv, write_records
from vertexload.specs import TextFormat

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("age", T.LongType())])


def test_raw_record_writes_null_as_empty(spark):
    df = spark.createDataFrame([(1, None, 30), (2, "Bo", None)], SCHEMA)
    assert sorted(r[0] for r in df.select(encode_delimited(df, RAW)).collect()) == ["1,,30", "2,Bo,"]


def test_raw_conflicts_name_the_character(spark):
    df = spark.createDataFrame([("a,b",), ("a\nb",), ("a,\nb",), ("a\rb\t",), (None,)], "n string")
    got = [r[0] for r in df.select(raw_conflict("n")).collect()]
    assert got == ["separator", "terminator", "both", None, None]


def test_quoted_record_rules(spark):
    df = spark.createDataFrame(
        [(1, "Doe, J", 30), (2, 'say "hi"', 1), (3, "", 2), (4, None, None), (5, " sp\t", 3), (6, "a\rb", 4)], SCHEMA
    )
    got = dict(df.select("id", encode_delimited(df, QUOTED)).collect())
    assert got == {1: '1,"Doe, J",30', 2: '2,"say ""hi""",1', 3: '3,"",2', 4: "4,\\N,\\N",
                   5: "5, sp\t,3", 6: '6,"a\rb",4'}


# Made-up names for the round trip, including separators, quotes and line breaks.
NAMES = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té中')), max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(NAMES, min_size=1, max_size=12))
def test_quoted_dialect_round_trips(spark, tmp_path_factory, names):
    rows = [(i, n, i * 3 - 7) for i, n in enumerate(names) if n != "\\N"]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path_factory.mktemp("quoted") / "records")
    write_records(df.select(encode_delimited(df, QUOTED)), path)
    back = read_quoted(spark, path, SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_headed_csv_files_lose_no_row(spark, tmp_path):
    df = spark.range(1, 1001).select("id", F.concat(F.lit("Person_"), "id").alias("name"), (20 + F.col("id") % 40).alias("age"))
    write_headed_csv(df, str(tmp_path / "csv"), 4)
    files = sorted((tmp_path / "csv").glob("*.csv"))
    assert len(files) == 4
    assert all(f.read_text().startswith("id,name,age\n") for f in files)
    back = read_quoted(spark, str(tmp_path / "csv"), SCHEMA, header=True)
    assert back.count() == 1000
    assert back.agg(F.sum("id"), F.sum("age")).first() == (500500, 39500)


def test_separators_are_literal_and_headers_belong_to_files(spark):
    # Made-up landed lines for three loading jobs.
    specs = spark.createDataFrame(
        [("dot", ".", False, [0, 1, 2]), ("pipe", "|", True, [0, 2, 1])],
        "job_name string, separator string, header boolean, positions array<int>",
    )
    lines = spark.createDataFrame(
        [
            ("inbound/dot/a.txt", 1, "1.Ann.30"),
            ("inbound/dot/a.txt", 2, "2.Bob"),
            ("inbound/pipe/b.txt", 1, "id|age|name"),
            ("inbound/pipe/b.txt", 2, " 007 |31|Cy|extra\r"),
            ("inbound/pipe/b.txt", 2, " 007 |31|Cy|extra\r"),
            ("inbound/pipe/b.txt", 3, "|5|Di"),
            ("inbound/pipe/b.txt", 4, "x|5|Ed"),
            ("inbound/pipe/b.txt", 5, "8|n/a|Fay"),
            ("inbound/pipe/b.txt", 6, "9||Gus"),
            ("inbound/other/c.txt", 1, "1,2,3"),
        ],
        "file_name string, line_no long, line string",
    )
    out = {(r["file_name"][8:], r["line_no"]): (r["id"], r["name"], r["age"], r["reason"])
           for r in line_ops.classify(lines, specs).collect()}
    assert out == {
        ("dot/a.txt", 1): (1, "Ann", 30, None),
        ("dot/a.txt", 2): (2, "Bob", None, "too_few_fields"),
        ("pipe/b.txt", 2): (7, "Cy", 31, None),
        ("pipe/b.txt", 3): (None, "Di", 5, "missing_key"),
        ("pipe/b.txt", 4): (None, "Ed", 5, "bad_key"),
        ("pipe/b.txt", 5): (8, "Fay", None, "bad_attribute"),
        ("pipe/b.txt", 6): (9, "Gus", None, None),
    }
    assert TextFormat(separator="|").separator == "|"


def test_decode_raw_splits_literally_and_flags_short_records(spark):
    from vertexload.sources.delimited import decode_delimited

    df = spark.createDataFrame([("1.Ann.30",), ("2.Bo",), ("3..x.extra",)], "line string")
    out = decode_delimited(df, "line", 3, TextFormat(separator="."))
    got = [tuple(r) for r in out.orderBy("line").collect()]
    assert got == [("1.Ann.30", "1", "Ann", "30", 3, False), ("2.Bo", "2", "Bo", None, 2, True),
                   ("3..x.extra", "3", "", "x", 4, False)]


def test_decode_quoted_keeps_separators_and_quotes(spark):
    from vertexload.sources.delimited import decode_delimited

    df = spark.createDataFrame([('1,"Doe, J",30',), ('2,"say ""hi""",\\N',)], "line string")
    got = [tuple(r)[1:] for r in decode_delimited(df, "line", 3, QUOTED).orderBy("line").collect()]
    assert got == [("1", "Doe, J", "30"), ("2", 'say "hi"', None)]


def test_headers_are_dropped_per_file_only_when_declared(spark, tmp_path):
    from vertexload.sources.delimited import read_delimited
    from vertexload.sources.parquet import generate_persons

    people = generate_persons(spark, 1000)
    lines = people.select(F.concat_ws(",", F.col("id").cast("string"), "name", F.col("age").cast("string")).alias("l"))
    plain = str(tmp_path / "plain")
    lines.repartition(4).write.text(plain)
    headed = str(tmp_path / "headed")
    write_headed_csv(people, headed, 4)
    assert read_delimited(spark, plain, SCHEMA, TextFormat(header=False)).count() == 1000
    assert read_delimited(spark, headed, SCHEMA, TextFormat(header=True)).count() == 1000
    # A wrong header flag on headerless files loses one row per file.
    assert read_delimited(spark, plain, SCHEMA, TextFormat(header=True)).count() == 996
