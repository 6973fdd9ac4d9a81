"""Reports without a SQL statement, checked against brute force or their
allowed error bounds."""

import math
import re
import unicodedata
from collections import Counter

import pandas as pd

from vertexload.jobs import catalog, feed, vertices


def feed_pdf(data_root, folder="odd"):
    return pd.read_parquet(f"{data_root}/{folder}/person_feed.parquet")


def test_approx_distinct_ids_per_batch_within_bound(spark, data_root):
    exact = feed_pdf(data_root).groupby("batch_id")["id"].nunique()
    got = {r[0]: r[1] for r in feed.approx_distinct_ids_per_batch(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(exact.index)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n + 1


def test_approx_age_quantiles_within_bound(spark, data_root):
    ages = feed_pdf(data_root)["age"].dropna().astype("int64").sort_values().to_numpy()
    n = len(ages)
    got = feed.approx_age_quantiles(spark, f"{data_root}/odd").orderBy("q").collect()
    assert [r["q"] for r in got] == [0.01, 0.25, 0.5, 0.75, 0.99]
    prev = None
    for r in got:
        v = r["age_q"]
        below, at_or_below = (ages < v).sum(), (ages <= v).sum()
        assert below < at_or_below
        target = r["q"] * n
        assert below - 0.01 * n < target <= at_or_below + 0.01 * n
        assert prev is None or v >= prev
        prev = v


def test_heavy_hitters_within_bound(spark, data_root):
    pdf = feed_pdf(data_root)
    n = len(pdf)
    counts = pdf["id"].dropna().astype("int64").value_counts()
    got = {r["id"]: r["est_rows"] for r in feed.approx_heavy_hitter_ids(spark, f"{data_root}/odd").collect()}
    for k, c in counts.items():
        if c > 0.01 * n:
            assert k in got
        if c <= 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * n


def test_column_profile_within_bound(spark, data_root):
    pdf = pd.read_parquet(f"{data_root}/odd/vertex_person.parquet")
    got = vertices.approx_column_profile(spark, f"{data_root}/odd").orderBy("ordinal").collect()
    assert [r["column_name"] for r in got] == list(pdf.columns)
    for r in got:
        col = pdf[r["column_name"]]
        assert r["n_rows"] == len(pdf) and r["n_null"] == col.isna().sum()
        exact = col.dropna().nunique()
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact + 1


def test_sample_is_reproducible_and_within_bound(spark, data_root):
    a = feed.sample_feed_rows(spark, f"{data_root}/sf0.01")
    rows = a.collect()
    n = spark.read.parquet(f"{data_root}/sf0.01/person_feed.parquet").count()
    f = 0.01
    assert abs(len(rows) - f * n) <= 5 * math.sqrt(f * (1 - f) * n) + 1
    assert Counter(map(tuple, rows)) == Counter(map(tuple, feed.sample_feed_rows(spark, f"{data_root}/sf0.01").collect()))


def _normal(name):
    s = unicodedata.normalize("NFC", name).lower()
    return re.sub(r"[ \t\n\r\f\v]+", " ", s).strip(" ")


def test_cosmetic_name_changes_match_brute_force(spark, data_root):
    pdf = feed_pdf(data_root)
    pdf = pdf[pdf["id"].notna() & pdf["name"].notna()]
    groups = {}
    for i, name in zip(pdf["id"].astype("int64"), pdf["name"]):
        g = groups.setdefault((i, _normal(name)), [set(), 0])
        g[0].add(name)
        g[1] += 1
    want = {k: (sorted(v[0], key=lambda s: s.encode("utf-8")), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    got = {(r["id"], r["normal_name"]): (list(r["raw_names"]), r["n_rows"])
           for r in feed.cosmetic_name_changes(spark, f"{data_root}/odd").collect()}
    assert got == want


def test_audit_reports_the_stored_table(spark, data_root):
    got = {r["graph_name"]: r.asDict() for r in catalog.audit_graph(spark, f"{data_root}/odd").collect()}
    pg = got["people_graph"]
    stored = pd.read_parquet(f"{data_root}/odd/vertex_person.parquet")
    assert pg["table_exists"] and pg["schema_ok"]
    assert (pg["n_rows"], pg["n_keys"], pg["n_null_keys"]) == (len(stored), stored["id"].nunique(), 0)
    others = [v for g, v in got.items() if g != "people_graph"]
    assert others and all(not v["table_exists"] and v["schema_ok"] is None and v["n_rows"] is None for v in others)


def test_validate_feed_schema(spark, data_root):
    got = {r["attribute"]: r.asDict() for r in catalog.validate_feed_schema(spark, f"{data_root}/odd").collect()}
    assert got["id"]["source_column"] == "id" and got["id"]["compatible"]
    assert got["name"]["source_type"] == "string" and got["name"]["compatible"]
    assert got["age"]["position"] == 2 and got["age"]["compatible"]


def test_one_day_folder_holds_exactly_that_days_rows(spark, data_root):
    from pyspark.sql import functions as F

    out = feed.write_feed_partitioned(spark, f"{data_root}/odd")
    root = out.inputFiles()[0].split("/ingest_day=")[0]
    day = out.select("ingest_day").first()[0]
    one = spark.read.parquet(f"{root}/ingest_day={day}")
    src = spark.read.parquet(f"{data_root}/odd/person_feed.parquet").filter(F.to_date("ingested_at") == F.lit(day))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, src.collect()))
