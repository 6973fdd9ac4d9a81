"""Laws the reports promise, checked on the small copy with NULLs, repeats
and repeated keys."""

from vertexload.jobs import feed, lines, loads
from vertexload.jobs.loads import feed_winners
from vertexload.operators.upsert import upsert_vertices
from vertexload.tables import read_table, table_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_counts_account_for_every_row(spark, data_root):
    r = loads.load_result_counts(spark, f"{data_root}/odd").first()
    assert r["n_input"] == r["n_rejected"] + r["n_superseded"] + r["n_inserted"] + r["n_updated"] + r["n_unchanged"]


def test_minimal_delta_gives_the_same_table(spark, data_root):
    data = f"{data_root}/odd"
    stored = read_table(spark, data, "vertex_person").select("id", "name", "age")
    delta = loads.changed_rows_only(spark, data).select("id", "name", "age")
    full = upsert_vertices(stored, feed_winners(spark, data), "id")
    assert rows(upsert_vertices(stored, delta, "id")) == rows(full)


def test_counts_by_age_sum_to_the_table(spark, data_root):
    data = f"{data_root}/odd"
    total = sum(r["n_vertices"] for r in loads.vertex_counts_by_age(spark, data).collect())
    assert total == loads.ingest_feed_to_vertices(spark, data).count()


def test_file_counts_add_up(spark, data_root):
    for r in lines.reject_counts_by_file(spark, f"{data_root}/odd").collect():
        assert r["n_lines"] == (r["n_header"] + r["n_valid"] + r["n_too_few_fields"] + r["n_missing_key"]
                                + r["n_bad_key"] + r["n_bad_attribute"])


def test_reports_do_not_depend_on_partitioning(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    split = str(tmp_path / "split")
    spark.read.parquet(table_path(data, "person_feed")).repartition(13).write.parquet(f"{split}/person_feed.parquet")
    for name in ("vertex_person", "load_specs", "person_lines"):
        spark.read.parquet(table_path(data, name)).repartition(5).write.parquet(f"{split}/{name}.parquet")
    for job in (feed.dedup_feed_by_key, feed.late_rows_report, feed.per_batch_feed_metrics, loads.vertex_change_log):
        assert rows(job(spark, data)) == rows(job(spark, split)), job.__name__
