"""Command line: run a ready-made job over a data folder.

    python -m vertexload list
    python -m vertexload run ingest_feed_to_vertices /data/landing --show 20
    python -m vertexload run export_vertex_csv /data/landing --output /data/out/vertices
    python -m vertexload load config.json /data/declarations /data/graphs --order-by updated_at

``--output`` writes the job's result as Parquet into a new folder;
``--show`` prints rows.

``load`` reads a JSON configuration, and loads the Parquet source it names into
the graph it names, through the loading job it names. The second argument is the
folder with the declarations (``load_specs.parquet`` and
``vertex_schema.parquet``), the third the folder of the graphs' tables. Graphs
outlive the session only with a metastore (``spark.sql.catalogImplementation``
set to ``hive``); without one, ``load`` needs ``--output``.
The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import uuid

from pyspark.sql import SparkSession

from vertexload.jobs import acks, catalog, checks, feed, graphs, lines, loads, streams, upkeep, vertices
from vertexload.plans.catalog import GraphCatalog
from vertexload.plans.configured import load_configured_source, read_config
from vertexload.tables import read_table

MODULES = (loads, feed, lines, acks, catalog, vertices, graphs, checks, upkeep, streams)


def available_jobs() -> dict:
    """The jobs each job module exports, by name."""
    jobs = {}
    for module in MODULES:
        for name in module.__all__:
            fn = getattr(module, name)
            if callable(fn):
                jobs[name] = fn
    return jobs


def load_config(args: argparse.Namespace) -> int:
    """Run the load of one configuration file; print its counts."""
    spark = SparkSession.builder.appName("vertexload-load").getOrCreate()
    if not args.output and spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        print("this session forgets its tables when it ends: configure a metastore or give --output", file=sys.stderr)
        return 2
    specs, schema = (read_table(spark, args.declarations, t) for t in ("load_specs", "vertex_schema"))
    rejects = f"{args.warehouse.rstrip('/')}/_rejects/{uuid.uuid4().hex[:12]}"
    try:
        conf = read_config(spark, args.config)
        result = load_configured_source(GraphCatalog(spark, args.warehouse), conf, specs, schema, rejects, args.order_by)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    if args.output:
        result.table.write.mode("errorifexists").parquet(args.output)
    print({**result.counts, "rejects": rejects})
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vertexload")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--output", help="write the result as Parquet here")
    load = sub.add_parser("load", help="load the source that a configuration file names")
    load.add_argument("config")
    load.add_argument("declarations")
    load.add_argument("warehouse")
    load.add_argument("--order-by", nargs="*", default=(), help="source columns that rank rows of one key; the greatest wins")
    load.add_argument("--output", help="write the vertex table as Parquet here too")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.command == "load":
        return load_config(args)
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m vertexload list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"vertexload-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
