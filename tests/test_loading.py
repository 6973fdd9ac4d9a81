"""Edge cases of mapping, casting, rejecting, deduplicating and upserting."""

import re

import pytest
from pyspark.sql import functions as F

from vertexload.operators.dedup import latest_per_key
from vertexload.operators.mapping import coerce_types, key_as_attribute, map_positional, reject_invalid
from vertexload.operators.upsert import upsert_vertices
from vertexload.plans.catalog import GraphCatalog
from vertexload.specs import PERSON, Attribute, LoadSpec, VertexType

SPEC = LoadSpec(name="load_person", graph="g", vertex_type=PERSON, positions=(0, 1, 2))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_renamed_columns_bind_by_position(spark):
    df = spark.createDataFrame([(1, "Ann", 30)], "a long, b string, c long")
    assert rows(map_positional(df, (0, 1, 2), ["id", "name", "age"])) == [(1, "Ann", 30)]


def test_swapped_columns_bind_by_position(spark):
    df = spark.createDataFrame([(30, "Ann", 1)], "age long, name string, id long")
    out = map_positional(df, (0, 1, 2), ["id", "name", "age"])
    assert rows(out) == [(30, "Ann", 1)]


def test_narrow_table_is_an_error_before_any_job(spark):
    df = spark.createDataFrame([(1, "Ann")], "id long, name string")
    with pytest.raises(ValueError):
        map_positional(df, (0, 1, 2), ["id", "name", "age"])


def test_text_fields_are_cast_strictly_and_rejected_with_a_reason(spark):
    df = spark.createDataFrame(
        [
            ("1", "Ann", "30"),
            ("", "Bob", "31"),
            ("x1", "Cy", "32"),
            ("1.5", "Di", "33"),
            ("9223372036854775808", "Ed", "34"),
            ("0", "Zero", "1"),
            ("-1", "Neg", "2"),
            ("3000000000", "Big", "3"),
            ("4", "Fay", "n/a"),
            ("5", "Gus", ""),
            ("6", "Hal", "30.0"),
            (None, "Ivy", "1"),
        ],
        "id string, name string, age string",
    )
    valid, rejected = reject_invalid(df, PERSON)
    assert rows(valid) == [
        (-1, "Neg", 2), (0, "Zero", 1), (1, "Ann", 30), (5, "Gus", None), (3000000000, "Big", 3)
    ]
    reasons = {r["name"]: r["reason"] for r in rejected.collect()}
    assert reasons == {
        "Bob": "missing_key", "Ivy": "missing_key", "Cy": "bad_key", "Di": "bad_key", "Ed": "bad_key",
        "Fay": "bad_attribute", "Hal": "bad_attribute",
    }


def test_latest_per_key_full_tie_rule_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, "z"), (1, 5, None), (1, 5, "a"), (2, None, None), (None, 9, "q")],
        "k long, t long, v string",
    )
    assert rows(latest_per_key(df, "k", ["t"])) == [(1, 5, "a"), (2, None, None)]


def test_latest_per_key_does_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000).select(
        (F.col("id") % 7).alias("k"), (F.col("id") % 13).alias("t"), F.col("id").cast("string").alias("v")
    )
    one = rows(latest_per_key(base.coalesce(1), "k", ["t"]))
    many = rows(latest_per_key(base.repartition(16), "k", ["t"]))
    assert one == many


def test_upsert_replaces_whole_rows_and_never_deletes(spark):
    stored = spark.createDataFrame([(1, "Ann", 30), (2, "Bob", 40)], "id long, name string, age long")
    batch = spark.createDataFrame([(1, "Ann", None), (3, "Cy", 50)], "id long, name string, age long")
    assert rows(upsert_vertices(stored, batch, "id")) == [(1, "Ann", None), (2, "Bob", 40), (3, "Cy", 50)]


def test_upsert_stamps_only_rows_it_changes(spark):
    stored = spark.createDataFrame([(1, "Ann", 30, 7), (2, "Bob", 40, 7)], "id long, name string, age long, load_id long")
    batch = spark.createDataFrame([(1, "Ann", 30), (2, "Bob", 41)], "id long, name string, age long")
    out = upsert_vertices(stored, batch, "id", {"load_id": F.lit(8).cast("long")})
    assert rows(out) == [(1, "Ann", 30, 7), (2, "Bob", 41, 8)]


def test_catalog_never_drops_an_unowned_managed_table(spark, work_dir):
    catalog = GraphCatalog(spark, f"{work_dir}/wh", prefix="t_owner_")
    catalog.ensure_graph("g")
    spark.sql(f"CREATE TABLE {catalog.table('g', 'Person')} (id bigint) USING parquet")
    with pytest.raises(RuntimeError):
        catalog.create_empty("g", "Person", PERSON.stored_schema())


def test_other_declared_types_load_through_the_string_form(spark):
    vt = VertexType("Item", (Attribute("k", "INT"), Attribute("score", "DOUBLE"), Attribute("ok", "BOOL")), "k")
    df = spark.createDataFrame([("1", "2.5", "true")], "k string, score string, ok string")
    out = coerce_types(df, vt)
    assert [tuple(r) for r in out.collect()] == [(1, 2.5, True)]


def test_generated_sample_people(spark):
    from vertexload.sources.parquet import generate_persons

    df = generate_persons(spark, 1000)
    assert df.agg(F.sum("id"), F.sum("age"), F.countDistinct("age")).first() == (500500, 39500, 40)
    got = {r["id"]: (r["name"], r["age"]) for r in df.filter(F.col("id").isin(1, 39, 40, 1000)).collect()}
    assert got == {1: ("Person_1", 21), 39: ("Person_39", 59), 40: ("Person_40", 20), 1000: ("Person_1000", 20)}


def test_object_store_reader_path(spark, data_root, tmp_path):
    from vertexload.sources.parquet import scan_object_store
    from vertexload.specs import SourceSpec

    src = SourceSpec(kind="object_store", uri=f"file://{data_root}/sf0.001/supplier.parquet",
                     account="acct", account_key="made-up-key")
    assert scan_object_store(spark, src).count() == spark.read.parquet(f"{data_root}/sf0.001/supplier.parquet").count()


def _files_by_shard(spark, catalog):
    by_shard = {}
    for f in spark.table(catalog.table("g", "Person")).inputFiles():
        by_shard.setdefault(int(re.search(r"_shard=(\d+)", f).group(1)), set()).add(f)
    return by_shard


def _ids_in_shard(spark, catalog, shard, n, start=1):
    ids = spark.range(start, start + 10_000).select("id", catalog.shard_of("id")).filter(F.col("_shard") == shard)
    return [r["id"] for r in ids.orderBy("id").limit(n).collect()]


def test_a_catalog_is_either_bucketed_or_sharded(spark, work_dir):
    with pytest.raises(ValueError):
        GraphCatalog(spark, f"{work_dir}/wh", buckets=4, shards=4)
