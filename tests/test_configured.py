"""Loads described by configurations and declared catalogs, for any vertex type."""

import json

from pyspark.sql import functions as F

from vertexload.operators.history import versions


def catalogs(spark):
    schema = spark.createDataFrame(
        [("g4", "Member", 0, "no", "UINT", True, False), ("g4", "Member", 1, "name", "STRING", False, False),
         ("g4", "Member", 2, "age", "INT", False, False), ("g4", "Member", 3, "email", "STRING", False, False)],
        "graph_name string, vertex_type string, ordinal int, attribute string, attr_type string,"
        " is_primary_id boolean, primary_id_as_attribute boolean")
    specs = spark.createDataFrame(
        [("members", "g4", "Member", "f", [1, 0, 2, 3], ";", "\n", True), ("short", "g4", "Member", "f", [0], ";", "\n", True)],
        "job_name string, graph_name string, vertex_type string, file_var string, positions array<int>,"
        " separator string, eol string, header boolean")
    return specs, schema


def test_versions_over_hours(spark):
    rows = [(1, "a", 1, "2026-01-01 10:00:00"), (1, "a", 1, "2026-01-01 10:30:00"), (1, "a", 1, "2026-01-03 10:00:00"),
            (1, None, 1, "2026-01-03 11:00:00"), (1, None, 1, "2026-01-03 11:00:00"), (1, "a", 1, "2026-01-03 11:20:00")]
    feed = spark.createDataFrame(rows, "id long, name string, age long, at string").selectExpr(
        "id", "name", "age", "cast(at as timestamp_ntz) updated_at", "cast(at as timestamp_ntz) ingested_at")
    found = sorted((str(r["valid_from"])[8:16], r["name"], r["valid_to"] and str(r["valid_to"])[8:16]) for r in versions(feed).collect())
    assert found == [("01 10:00", "a", "03 11:00"), ("03 11:00", None, "03 11:20"), ("03 11:20", "a", None)]


def test_versions_shuffle_rows_once_except_of_very_frequent_keys(spark):
    # Made-up people with two states a day, copies, missing values and changes at one time.
    rows = spark.range(9_000).selectExpr(
        "id % 3000 AS id", "IF(id % 7 = 0, NULL, concat('n', id % 5)) AS name", "id % 2 AS age",
        "cast(timestamp_seconds(id DIV 3000 * 40000 + id % 2) AS timestamp_ntz) AS updated_at", "cast(timestamp_seconds(id) AS timestamp_ntz) AS ingested_at")
    frequent = spark.range(600).selectExpr(
        "-1L AS id", "concat('n', id DIV 3 % 2) AS name", "NULL AS age",
        "cast(timestamp_seconds(id DIV 2 * 1500) AS timestamp_ntz) AS updated_at", "cast(timestamp_seconds(id) AS timestamp_ntz) AS ingested_at")
    missing = rows.limit(20).withColumn("id", F.lit(None).cast("long"))
    feed = rows.unionByName(rows.limit(500)).unionByName(frequent).unionByName(missing)
    states = {(r["id"], r["updated_at"]): (r["name"], r["age"]) for r in feed.orderBy("ingested_at").collect() if r["id"] is not None}
    starts = []
    for key, at in sorted(states):
        if not starts or starts[-1][0] != key or starts[-1][1:3] != states[key, at]:
            starts.append((key, *states[key, at], at))
    expected = {(*s, later[3] if later[0] == s[0] else None) for s, later in zip(starts, [*starts[1:], (None,)], strict=True)}
    found = [tuple(r) for r in versions(feed).collect()]
    assert len(found) == len(expected) and set(found) == expected
    plan = versions(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, "no key has many rows"
