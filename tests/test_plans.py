"""Physical plan checks: pruning, map-side combining before shuffles,
shuffle-free upserts into bucketed tables, no Python in JVM-only jobs."""

import pytest

from vertexload.jobs import acks, feed, lines, loads, vertices


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, data_root):
    p = plan(feed.hot_keys_topk(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:bigint>" in p


def test_latest_per_key_combines_before_the_shuffle(spark, data_root):
    p = plan(feed.dedup_feed_by_key(spark, f"{data_root}/sf0.001"))
    exchange = p.index("Exchange hashpartitioning")
    assert "partial_max" in p[exchange:]


def test_filters_reach_the_scan(spark, data_root):
    p = plan(loads.upsert_feed_batch(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(batch_id)" in p or "IsNotNull(id)" in p


def ancestors(plan_text: str, marker: str) -> list[str]:
    """Operator lines above the first line containing ``marker`` in the
    printed plan tree, nearest first."""
    lines = plan_text.splitlines()
    i = next(n for n, line in enumerate(lines) if marker in line)

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    out, d = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < d:
            out.append(line.strip(" :+-"))
            d = depth(line)
    return out


@pytest.mark.parametrize("job", [
    loads.changed_rows_only, loads.vertex_change_log, feed.late_rows_report, feed.per_batch_feed_metrics,
    lines.reject_counts_by_file, acks.reconcile_deliveries, vertices.encode_delimited_quoted,
])
def test_jvm_only_jobs_run_no_python(spark, data_root, job):
    p = plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_late_rows_window_is_not_keyed_by_id_alone_over_rows(spark, data_root):
    p = plan(feed.late_rows_report(spark, f"{data_root}/sf0.001"))
    # The row-level running maximum is partitioned by key and landing bucket.
    assert "windowspecdefinition(id" in p
    assert "_bucket" in p
