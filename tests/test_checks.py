"""Differences between tables, possible keys, lookups, samples and repairs.

All rows are made up for the tests."""

import json
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vertexload.__main__ import main
from vertexload.operators import keys
from vertexload.operators.compare import PARTS, compare_tables, part_digests
from vertexload.operators.keys import possible_keys, rows_with_keys
from vertexload.operators.profile import sample_per_group
from vertexload.plans.catalog import GraphCatalog
from vertexload.plans.repair import load_ranked_lines
from vertexload.session import new_work_dir

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
PEOPLE = "id long, name string, age long"


def test_only_parts_that_differ_are_compared(spark):
    left = spark.range(20_000).select("id", F.lit("x").alias("name"), F.lit(None).cast("long").alias("age"))
    changed = left.withColumn("name", F.when(F.col("id") == 7, F.lit(None)).otherwise(F.col("name"))).filter("id <> 9")
    right = changed.unionByName(spark.createDataFrame([(-1, "new", 1)], PEOPLE)).repartition(5)
    found = {r["id"]: tuple(r)[1:] for r in compare_tables(left, right, "id", ["name", "age"], ("old", "new")).collect()}
    assert found == {7: ("changed", "x", None, None, None), 9: ("only_old", "x", None, None, None), -1: ("only_new", None, None, "new", 1)}
    digests = [{tuple(r) for r in part_digests(t, "id", ["name", "age"]).collect()} for t in (left, right)]
    assert len(digests[0] - digests[1]) <= 3 < PARTS / 2
    assert compare_tables(left, left.repartition(3), "id", ["name", "age"], ("a", "b")).count() == 0


ROW = st.tuples(*[st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["", "a", "b", None]), st.integers(0, 2), st.integers(0, 5)])


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_possible_keys_by_brute_force(spark, rows):
    columns = ["k", "l", "m", "n"]
    found = possible_keys(spark.createDataFrame(rows, "k int, l string, m int, n int"), new_work_dir(spark, "keys"))
    distinct = set(rows)
    unique = [s for size in range(1, 5) for s in combinations(range(4), size) if len({tuple(r[i] for i in s) for r in distinct}) == len(distinct)]
    smallest = [s for s in unique if not any(set(u) < set(s) for u in unique)]
    expected = {(",".join(columns[i] for i in s), len(s), any(r[i] is None for r in rows for i in s)) for s in smallest}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("sample_rows, share, passes", [
    (keys.SAMPLE_ROWS, keys.SHARE, [[("number",), ("pair", "side")]]),
    # These show nothing, so all sets are tested against all rows.
    (1, 10**9, [[("pair",), ("side",), ("number",), ("text",)], [("pair", "side"), ("pair", "text"), ("side", "text")]]),
])
def test_only_likely_keys_are_tested_against_all_rows(spark, monkeypatch, sample_rows, share, passes):
    rows = spark.range(4_000).selectExpr("id DIV 2 AS pair", "id % 2 AS side", "NULLIF(id, 7) AS number", "'same' AS text")
    rows = rows.unionByName(rows.limit(500))
    seen, tested = [], keys._tested
    monkeypatch.setattr(keys, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(keys, "SHARE", share)
    monkeypatch.setattr(keys, "_tested", lambda table, sets, one_in=1: seen.append(sets) or tested(table, sets, one_in))
    assert {tuple(r) for r in possible_keys(rows).collect()} == {("number", 1, True), ("pair,side", 2, False)}
    assert seen[2:] == passes, "after a share of the values and some rows"


def test_a_few_keys_skip_most_of_a_stored_table(spark, tmp_path):
    spark.conf.set("parquet.block.size", str(64 << 10))
    try:
        catalog = GraphCatalog(spark, str(tmp_path), prefix="lookup_")
        # Ids in no order, so that only Bloom filters can tell row groups apart.
        people = spark.range(400_000).select((F.xxhash64("id") % 10**12).alias("id"), F.lit("x").alias("name")).dropDuplicates(["id"])
        table = catalog.replace("g", "Person", people, key="id")
    finally:
        spark.conf.unset("parquet.block.size")
    wanted = [r[0] for r in table.limit(3).collect()]
    found = rows_with_keys(table, spark.createDataFrame([(i,) for i in [*wanted, 5, 5, None]], "id long"), "id")
    assert sorted(r["id"] for r in found.collect()) == sorted(wanted)
    scan = found._jdf.queryExecution().executedPlan()
    while scan.children().size():
        scan = scan.children().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000
    many = table.select("id").limit(5_000)
    assert rows_with_keys(table, many, "id").count() == 5_000


def test_samples_are_exact_repeatable_and_even(spark):
    rows = spark.range(3_000).select((F.col("id") % 3).alias("batch"), F.when(F.col("id") > 5, F.col("id")).alias("v"))
    rows = rows.unionByName(rows.limit(1_000)).unionByName(spark.createDataFrame([(9, 1), (9, 1), (9, None)], "batch long, v long"))
    draw = lambda df, seed: sorted(map(tuple, sample_per_group(df, "batch", 5, seed).collect()), key=str)
    first = draw(rows, 1)
    assert first == draw(rows.repartition(7), 1) != draw(rows, 2)
    assert len(first) == len(set(first)) == 17 and {r for r in first if r[0] == 9} == {(9, 1), (9, None)}
    means = [sum(r[1] or 0 for r in draw(rows, seed) if r[0] < 9) / 15 for seed in range(10)]
    assert 1_200 < sum(means) / 10 < 1_800


def test_late_repairs_do_not_beat_newer_lines(spark, tmp_path):
    catalog = GraphCatalog(spark, str(tmp_path / "wh"), prefix="repair_")
    catalog.replace("g", "Person", spark.createDataFrame([(1, "stored", 1), (4, "stored", 4)], PEOPLE), key="id")
    lines = [(1, "late", None, "a", 9, "", None), (2, "old", 2, "b", 1, "", None), (2, "new", 3, "b", 2, "", None), (3, None, None, "b", 10, "raw", "bad_key")]
    schema = "id long, name string, age long, file_name string, line_no long, line string, reason string"
    tables = []
    for order in ([0, 1, 2, 3], [3, 2, 1, 0]):
        for i in order:
            part = spark.createDataFrame([lines[i]], schema)
            load_ranked_lines(catalog, "g", "Person", part, str(tmp_path / f"rejects-{order[0]}-{i}"))
        tables.append(sorted(tuple(r)[:3] for r in catalog.read("g", "Person").collect()))
    assert tables == [[(1, "late", None), (2, "new", 3), (4, "stored", 4)]] * 2
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rejects-0-3")).collect()] == [("b", 10, "raw", "bad_key")]


def test_the_load_command_reports_errors_before_it_writes(spark, data_root, tmp_path, capsys):
    spark.range(3).selectExpr("id", "'x' AS name", "id AS age").write.parquet(str(tmp_path / "source"))
    conf = {"source_type": "local", "local_file_path": str(tmp_path / "source"), "tg_graph": "people_graph", "tg_load_job": "load_person"}
    (tmp_path / "good.json").write_text(json.dumps(conf))
    (tmp_path / "bad.json").write_text(json.dumps(conf | {"tg_graph": "people_v2"}))
    arguments = [f"{data_root}/sf0.001", str(tmp_path / "graphs"), "--output", str(tmp_path / "out")]
    assert main(["load", str(tmp_path / "bad.json"), *arguments]) == 2
    assert not (tmp_path / "graphs").exists()
    assert main(["load", str(tmp_path / "good.json"), *arguments]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    assert main(["load", str(tmp_path / "good.json"), *arguments[:2]]) == 2
