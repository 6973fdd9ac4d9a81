"""Session helpers: where jobs keep their durable working files.

Jobs that stage tables, quarantine rejects, record progress or checkpoint
streams need a folder that every executor can reach. On a cluster that is
the shared folder named by ``spark.checkpoint.dir``; this module reads it from
the session. Only a local-mode session without that setting (tests, a laptop)
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    A local-mode session without one gets a new temporary folder, which is also
    installed as its checkpoint folder; any other session must configure it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="vertexload-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/vertexload/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Turn a ``file:`` URI into a plain path; other strings pass through."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
