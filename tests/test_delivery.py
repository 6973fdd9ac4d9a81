"""Batched delivery: bounded batches, every line once, rejects set aside."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vertexload.plans.delivery import deliver_batches, read_delivered


def test_delivered_lines_equal_the_input_in_bounded_batches(spark, tmp_path):
    vertices = spark.range(0, 2500, numPartitions=3).select(
        "id",
        F.when(F.col("id") % 500 == 0, F.lit("Doe, J")).when(F.col("id") % 499 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("P"), "id")).alias("name"),
        (F.col("id") % 90).alias("age"),
    )
    target = str(tmp_path / "loader")
    wid = deliver_batches(spark, vertices, target, batch_rows=300, rejects=str(tmp_path / "rejects"))
    files = list(Path(target, f"write_id={wid}").rglob("batch-*.txt"))
    sizes = [len(f.read_text().split("\n")) - 1 for f in files]
    assert max(sizes) <= 300
    got = Counter(r["line"] for r in read_delivered(spark, target, wid).collect())
    want = Counter(
        f"{i},{'' if i % 499 == 0 and i % 500 else 'P' + str(i)},{i % 90}" for i in range(2500) if i % 500
    )
    assert got == want
    rejected = sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect())
    assert rejected == [0, 500, 1000, 1500, 2000]
    assert not list(Path(target, "_staging").rglob("*.txt"))


def test_each_delivery_has_its_own_write_id(spark, tmp_path):
    v = spark.range(10).select("id", F.lit("a").alias("name"), F.lit(1).alias("age"))
    a = deliver_batches(spark, v, str(tmp_path), batch_rows=4)
    b = deliver_batches(spark, v, str(tmp_path), batch_rows=4)
    assert a != b
    assert read_delivered(spark, str(tmp_path), a).count() == 10


def test_failed_batches_are_sent_again_with_what_they_held(spark, tmp_path):
    from vertexload.plans.delivery import redeliver_failed

    vertices = spark.range(0, 100).select("id", F.concat(F.lit("P"), "id").alias("name"), (F.col("id") % 50).alias("age"))
    # Made-up acknowledgements: one batch failed twice, one four times, one held a vertex that is gone.
    failed = spark.createDataFrame(
        [(1, 1, 2, "load_person", 100, 2), (1, 2, 0, "load_person", 100, 4), (2, 0, 0, "load_person", 1, 1)],
        "write_id long, partition_id int, seq_no long, job_name string, n_lines long, last_attempt int",
    )
    contents = spark.createDataFrame(
        [(1, 1, 2, 5), (1, 1, 2, 6), (1, 1, 2, 6), (1, 2, 0, 5), (1, 2, 0, 400), (2, 0, 0, 401), (9, 0, 0, 7)],
        "write_id long, partition_id int, seq_no long, id long",
    )
    out = {tuple(r)[:3]: tuple(r)[5:] for r in redeliver_failed(spark, vertices, contents, failed, str(tmp_path / "again")).collect()}
    assert out == {(1, 1, 2): (2, 3, "committed"), (1, 2, 0): (1, 5, "committed"), (2, 0, 0): (0, 1, "empty")}
    again = spark.read.text(str(tmp_path / "again")).collect()
    assert sorted((r.write_id, r.partition_id, r.seq_no, r.value) for r in again) == [(1, 1, 2, "5,P5,5"), (1, 1, 2, "6,P6,6"), (1, 2, 0, "5,P5,5")]


def test_an_error_of_the_last_attempt_surfaces(spark, tmp_path):
    from vertexload.plans.delivery import redeliver_failed

    (tmp_path / "file").write_text("in the way")
    failed = spark.createDataFrame([(1, 1, 2, "job", 1, 1)], "write_id long, partition_id int, seq_no long, job_name string, n_lines long, last_attempt int")
    contents = spark.createDataFrame([(1, 1, 2, 5)], "write_id long, partition_id int, seq_no long, id long")
    with pytest.raises(Exception):
        redeliver_failed(spark, spark.range(9), contents, failed, str(tmp_path / "file" / "x"), max_attempts=2)


def test_a_carriage_return_in_a_name_survives(spark, tmp_path):
    vertices = spark.createDataFrame([(1, "a\rb", 3), (2, "c", 4)], "id long, name string, age long")
    write_id = deliver_batches(spark, vertices, str(tmp_path))
    assert sorted(r["line"] for r in read_delivered(spark, str(tmp_path), write_id).collect()) == ["1,a\rb,3", "2,c,4"]


def test_a_retried_task_publishes_its_batches_once(tmp_path, monkeypatch):
    import pyarrow as pa
    import pyspark

    from vertexload.sources.delivery import FolderBatchWriter

    class Attempt:
        def __init__(self, attempt_id):
            self.attempt_id = attempt_id

        def partitionId(self):
            return 0

        def taskAttemptId(self):
            return self.attempt_id

    writer = FolderBatchWriter({"path": str(tmp_path), "write_id": "w1", "batch_rows": "2"}, None)
    rows = pa.record_batch([pa.array(["a", "b", "c"])], names=["line"])
    monkeypatch.setattr(pyspark.TaskContext, "get", staticmethod(lambda: Attempt(7)))
    writer.write(iter([rows]))  # the first attempt dies before Spark commits it
    monkeypatch.setattr(pyspark.TaskContext, "get", staticmethod(lambda: Attempt(8)))
    second = writer.write(iter([rows]))
    writer.commit([second])
    published = sorted(p.relative_to(tmp_path).as_posix() for p in tmp_path.rglob("*.txt"))
    assert published == ["write_id=w1/partition_id=0/batch-00000000.txt", "write_id=w1/partition_id=0/batch-00000001.txt"]
    assert (tmp_path / published[0]).read_text() == "a\nb\n"
    assert (tmp_path / published[1]).read_text() == "c\n"


def test_a_commit_moves_one_folder_a_task(spark, tmp_path, monkeypatch):
    from vertexload.sources import delivery
    from vertexload.tables import qualified_path

    moves = []

    class Counting:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def move(self, source, to):
            moves.append(to)
            self.fs.move(source, to)

    find = delivery._fs
    staged = [tmp_path / "_staging" / "write_id=w" / f"task-{i}" for i in range(2)]
    for i, folder in enumerate(staged):
        folder.mkdir(parents=True)
        for n in range(50):
            (folder / f"batch-{n:08d}.txt").write_text("x\n")
    monkeypatch.setattr(delivery, "_fs", lambda root: (Counting(find(root)[0]), find(root)[1]))
    writer = delivery.FolderBatchWriter({"path": qualified_path(spark, str(tmp_path)), "write_id": "w"}, None)
    writer.commit([delivery.StagedBatches(str(f), f"{tmp_path}/write_id=w/partition_id={i}") for i, f in enumerate(staged)] + [delivery.StagedBatches(), None])
    assert len(moves) == 2 and len(list(tmp_path.glob("write_id=w/*/batch-*.txt"))) == 100


def test_a_path_without_a_scheme_is_on_the_default_file_system(spark, tmp_path):
    from vertexload.tables import qualified_path

    assert qualified_path(spark, str(tmp_path)) == f"file:{tmp_path}"
    assert qualified_path(spark, f"file://{tmp_path}").startswith("file:/")
