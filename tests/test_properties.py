"""Property tests against plain-Python statements of the same rules."""

import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vertexload.functions.scalar import derive_cyclic_int, derive_label, parse_int64
from vertexload.operators.dedup import latest_per_key

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


def python_int64(text):
    if text is None:
        return None
    t = text.strip(" \t\r")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


# Made-up key texts: digits, signs, blanks, letters, dots and exponents.
KEY_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+- \t\r.eEx")), max_size=22),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
)


@SETTINGS
@given(st.lists(KEY_TEXT, min_size=1, max_size=30))
def test_strict_integer_parsing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_int64("t").alias("v")).collect()}
    assert got == {i: python_int64(t) for i, t in enumerate(texts)}


ROW = st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.text(alphabet="aAb ", max_size=3)),
)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_latest_per_key_is_the_greatest_row(spark, rows):
    df = spark.createDataFrame(rows, "k long, t long, v string").repartition(3)
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, "k", ["t"]).collect()}

    def rank(row):
        # NULL lowest, then values; strings compare by their UTF-8 bytes.
        return tuple((x is not None, x.encode() if isinstance(x, str) else (x or 0)) for x in row[1:])

    want = {}
    for row in rows:
        if row[0] is not None and (row[0] not in want or rank(row) > rank((None, *want[row[0]]))):
            want[row[0]] = row[1:]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=30))
def test_label_and_cyclic_age(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [tuple(r) for r in df.select("id", derive_label("id", "Person_"), derive_cyclic_int("id", 20, 40)).collect()]
    assert got == [(i, f"Person_{i}", 20 + i % 40) for i in ids]
    assert all(20 <= r[2] <= 59 for r in got)
    assert df.select(F.min(derive_cyclic_int("id", 20, 40))).first()[0] >= 20


def python_upsert(table, batch):
    """Plain statement of a load: per id the greatest (name, age) row wins,
    NULL lowest, strings in binary order; it replaces the stored row."""
    def rank(r):
        return (r[1] is not None, (r[1] or "").encode(), r[2] is not None, r[2] or 0)

    winners = {}
    for r in batch:
        if r[0] is not None and (r[0] not in winners or rank(r) > rank(winners[r[0]])):
            winners[r[0]] = r
    out = dict(table)
    out.update(winners)
    return out


PERSON_ROW = st.tuples(
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.text(alphabet="abZ", max_size=2)),
    st.one_of(st.none(), st.integers(0, 3)),
)
