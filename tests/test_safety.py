"""Nothing stored or landed is lost: table swaps, files in parts, samples, large days."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from vertexload.jobs import feed
from vertexload.plans.catalog import GraphCatalog
from vertexload.plans.setup import setup_graphs
from vertexload.sources.parquet import write_partitioned_by_day
from vertexload.streaming import upserts
from vertexload.tables import read_table


class Stopped(Exception):
    """Stands for the loss of the Spark driver."""


def stop_at(monkeypatch, step):
    """Stop at the given catalog statement or write, before it happens."""
    left = [step]

    def stopping(call):
        def instead(*args, **kwargs):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
            return call(*args, **kwargs)
        return instead

    for owner, name in ((SparkSession, "sql"), (DataFrameWriter, "parquet"), (DataFrameWriter, "saveAsTable")):
        monkeypatch.setattr(owner, name, stopping(getattr(owner, name)))


def test_older_versions_of_a_table_go_and_readers_keep_theirs(spark, tmp_path):
    catalog = GraphCatalog(spark, str(tmp_path), prefix="versions_")
    first = catalog.replace("g", "Person", spark.range(3), "id")
    second = catalog.replace("g", "Person", spark.range(4), "id")
    assert (first.count(), second.count(), len(catalog.superseded("g"))) == (3, 4, 1)
    catalog.replace("g", "Person", spark.range(5), "id")
    assert second.count() == 4 and len(catalog.superseded("g")) == 1
    later = GraphCatalog(spark, str(tmp_path), prefix="versions_")
    later.clear_graph("g")
    assert not later.exists("g", "Person")
    assert len(list((tmp_path / "versions_g.db").glob("person__v*"))) == 2  # files of another catalog stay


def test_graphs_can_be_set_up_again(spark, data_root, tmp_path):
    schema, specs = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("vertex_schema", "load_specs"))
    catalog = GraphCatalog(spark, str(tmp_path), prefix="again_")
    first = setup_graphs(catalog, schema, specs).collect()
    assert first and setup_graphs(GraphCatalog(spark, str(tmp_path), prefix="again_"), schema, specs).collect() == first


def test_a_file_in_two_parts_loads_every_line_once(spark, tmp_path):
    # Made-up landed lines; the second part arrives after a restart, with a repeat.
    lines = [("inbound/load_person/a.csv", i, "id,name,age" if i == 1 else f"{i},n{i},3") for i in range(1, 12)]
    schema = "file_name string, line_no long, line string"
    specs = spark.createDataFrame([("load_person", ",", True, [0, 1, 2])], "job_name string, separator string, header boolean, positions array<int>")
    stored = spark.createDataFrame([(100, "old", 1)], "id long, name string, age long")
    for part in (lines[:6], lines[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        found = upserts.stream_lines_load(spark, stream, specs, stored, str(tmp_path / "work"))
    assert sorted(r["id"] for r in found.collect()) == [*range(2, 12), 100]


def test_a_sample_does_not_depend_on_the_split_of_the_scan(spark, data_root):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, feed.sample_feed_rows(spark, f"{data_root}/sf0.01", 0.05).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 3).select(F.expr("timestamp_ntz'2026-01-01 10:00:00'").alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned_by_day(rows, str(tmp_path / "out"), "at", "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "out" / "day=2026-01-01").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200_000
