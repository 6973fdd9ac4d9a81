"""Every job with a SQL statement of its result gives exactly that result,
on the smallest tables and on the small copy with NULLs, repeats and
repeated keys."""

import decimal
import glob
import os
from collections import Counter

import duckdb
import pytest

from vertexload.jobs import acks, catalog, checks, feed, graphs, lines, loads, streams, upkeep, vertices

MODULES = [acks, catalog, checks, feed, graphs, lines, loads, streams, upkeep, vertices]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and hasattr(m, name[: -len("_SQL")].lower())
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _duckdb(data_dir: str):
    con = duckdb.connect()
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, data_root, folder, module, job):
    data_dir = f"{data_root}/{folder}"
    df = getattr(module, job)(spark, data_dir)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = _duckdb(data_dir).execute(getattr(module, job.upper() + "_SQL"))
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want
