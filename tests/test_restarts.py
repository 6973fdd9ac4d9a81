"""Jobs that must survive stops: batch replays and streams."""

from pyspark.sql import functions as F

from vertexload.jobs.streams import read_stream
from vertexload.plans.replay import BatchReplay, change_log
from vertexload.streaming.monitors import distinct_rows, window_counts
from vertexload.streaming.upserts import stream_upsert
from vertexload.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_interrupted_replay_resumes_and_matches_one_run(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    feed = read_table(spark, data, "person_feed")
    stored = read_table(spark, data, "vertex_person")
    whole = rows(BatchReplay(spark, str(tmp_path / "whole")).run(feed, stored))

    state = str(tmp_path / "stopped")
    BatchReplay(spark, state).run(feed, stored, batches_per_step=400, max_steps=1)
    BatchReplay(spark, state).run(feed, stored, batches_per_step=250, max_steps=2)
    committed = spark.read.parquet(f"{state}/progress")
    assert committed.select("step").distinct().count() == 3
    final = BatchReplay(spark, state).run(feed, stored, batches_per_step=1000)
    assert rows(final) == whole
    # Every batch is committed exactly once.
    n_batches = feed.select("batch_id").distinct().count()
    log = spark.read.parquet(f"{state}/progress")
    assert log.count() == n_batches == log.select("batch_id").distinct().count()
    # Nothing is pending, so a further run changes nothing.
    assert rows(BatchReplay(spark, state).run(feed, stored)) == whole


def test_one_batch_at_a_time_equals_all_at_once(spark, tmp_path):
    # Made-up feed: three batches, a late older version in the last one.
    feed = spark.createDataFrame(
        [
            (1, "a", 1, "2026-01-02 00:00:00", 10, "2026-01-02 00:00:00"),
            (1, "b", 2, "2026-01-03 00:00:00", 11, "2026-01-03 00:00:00"),
            (1, "old", 3, "2026-01-01 00:00:00", 12, "2026-01-04 00:00:00"),
            (2, "x", None, "2026-01-01 00:00:00", 11, "2026-01-03 00:00:00"),
            (None, "r", 5, "2026-01-01 00:00:00", 12, "2026-01-04 00:00:00"),
        ],
        "id long, name string, age long, updated_at string, batch_id long, ingested_at string",
    ).withColumn("updated_at", F.to_timestamp_ntz("updated_at")).withColumn("ingested_at", F.to_timestamp_ntz("ingested_at"))
    stored = spark.createDataFrame([(2, "x", None), (3, "s", 9)], "id long, name string, age long")
    one = BatchReplay(spark, str(tmp_path / "one")).run(feed, stored, batches_per_step=1)
    assert rows(one) == [(1, "old", 3), (2, "x", None), (3, "s", 9)]
    log = {(r["batch_id"], r["id"]): r["change"] for r in change_log(feed, stored).collect()}
    assert log == {(10, 1): "insert", (11, 1): "update", (12, 1): "update", (11, 2): "unchanged"}


def test_stream_upsert_restart_processes_each_row_once(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    stored = read_table(spark, data, "vertex_person")
    work = str(tmp_path / "upsert")
    first = rows(stream_upsert(spark, read_stream(spark, data, "person_feed"), stored, work, ["updated_at", "ingested_at"]))
    again = rows(stream_upsert(spark, read_stream(spark, data, "person_feed"), stored, work, ["updated_at", "ingested_at"]))
    assert first == again
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    assert quarantined == read_table(spark, data, "person_feed").filter(F.col("id").isNull()).count()


def test_stream_monitors_survive_a_restart(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    work = str(tmp_path / "counts")
    a = rows(window_counts(spark, read_stream(spark, data, "person_feed"), work))
    b = rows(window_counts(spark, read_stream(spark, data, "person_feed"), work))
    assert a == b and sum(r[2] for r in a) == read_table(spark, data, "person_feed").count()
    d = str(tmp_path / "distinct")
    once = distinct_rows(spark, read_stream(spark, data, "person_feed"), d).count()
    assert distinct_rows(spark, read_stream(spark, data, "person_feed"), d).count() == once


def test_stream_result_does_not_depend_on_micro_batches(spark, data_root, tmp_path):
    from vertexload.jobs.loads import ingest_feed_to_vertices

    data = f"{data_root}/odd"
    feed = read_table(spark, data, "person_feed")
    landed = str(tmp_path / "landed")
    feed.repartition(5).write.parquet(landed)
    stored = read_table(spark, data, "vertex_person")
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(landed)
    work = str(tmp_path / "versioned")
    out = stream_upsert(spark, stream, stored, work, ["updated_at", "ingested_at"])
    assert rows(out) == rows(ingest_feed_to_vertices(spark, data))
    assert spark.read.parquet(f"{work}/changes").select("_epoch").distinct().count() == 5


def test_compacted_stream_continues_from_its_snapshot(spark, data_root, tmp_path):
    from vertexload.jobs.loads import ingest_feed_to_vertices

    data = f"{data_root}/odd"
    feed = read_table(spark, data, "person_feed")
    stored = read_table(spark, data, "vertex_person")
    landed = str(tmp_path / "landed")
    part = F.xxhash64(*feed.columns) % 2 == 0
    feed.filter(part).repartition(2).write.parquet(landed)
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(landed)
    work = str(tmp_path / "compacted")
    stream_upsert(spark, stream, stored, work, ["updated_at", "ingested_at"], compact=True)
    snapshots = spark.read.parquet(f"{work}/snapshots")
    assert snapshots.select("upto_epoch").distinct().count() == 1

    # The rest lands later; the next run reads the snapshot plus the new epochs.
    feed.filter(~part).repartition(2).write.mode("append").parquet(landed)
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(landed)
    out = stream_upsert(spark, stream, stored, work, ["updated_at", "ingested_at"], compact=True)
    assert rows(out) == rows(ingest_feed_to_vertices(spark, data))
    assert spark.read.parquet(f"{work}/snapshots").select("upto_epoch").distinct().count() == 2


def test_compacted_monitor_continues_from_its_snapshot(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    feed = read_table(spark, data, "person_feed")
    landed = str(tmp_path / "landed")
    part = F.xxhash64(*feed.columns) % 2 == 0
    feed.filter(part).write.parquet(landed)
    work = str(tmp_path / "counts")
    window_counts(spark, spark.readStream.schema(feed.schema).parquet(landed), work, compact=True)
    feed.filter(~part).write.mode("append").parquet(landed)
    later = window_counts(spark, spark.readStream.schema(feed.schema).parquet(landed), work, compact=True)
    whole = window_counts(spark, spark.readStream.schema(feed.schema).parquet(landed), str(tmp_path / "once"))
    assert rows(later) == rows(whole)
    assert sum(r[2] for r in whole.collect()) == feed.count()
