"""Job configurations: source choice, resolution and redaction."""

import json

import pytest
from vertexload.sources.parquet import source_from_config

# Made-up configurations; the keys and passwords are not real secrets.
DOCS = [
    (1, json.dumps({"source_type": "LOCAL", "local_file_path": "x.parquet", "tg_graph": "g", "tg_load_job": "j",
                    "tg_ip": "h", "tg_user": "u", "tg_pass": "pw-1", "adls_key": "k-1"})),
    (2, json.dumps({"source_type": "adls", "container": "c", "adls_account": "a", "file_path": "p/q",
                    "adls_key": "k-2", "tg_user": "user-k-2", "tg_pass": "pw-2"})),
    (3, json.dumps({"tg_graph": "g"})),
    (4, '{"source_type": "local", "adls_key": "k-4'),
    (5, "[1, 2]"),
]


@pytest.fixture()
def configs(spark):
    return spark.createDataFrame(DOCS, "config_id long, config_json string")


def test_source_choice():
    assert source_from_config({"source_type": "LOCAL"}).uri == "data/sample.parquet"
    s = source_from_config({"container": "c", "adls_account": "a", "file_path": "p", "adls_key": "made-up-key"})
    assert s.kind == "object_store"
    assert s.uri == "abfss://c@a.dfs.core.windows.net/p"
    assert "made-up-key" not in repr(s)
    with pytest.raises(KeyError):
        source_from_config({"source_type": "other", "container": "c"})


def test_storage_key_stays_out_of_printed_plans(spark, data_root):
    from vertexload.sources.parquet import scan_object_store
    from vertexload.specs import SourceSpec

    # A made-up storage key.
    src = SourceSpec(kind="object_store", uri=f"file://{data_root}/sf0.001/nation.parquet",
                     account="acct", account_key="zz-made-up-storage-key")
    df = scan_object_store(spark, src)
    text = df._jdf.queryExecution().toString() + df._jdf.queryExecution().executedPlan().toString()
    assert "zz-made-up-storage-key" not in text
