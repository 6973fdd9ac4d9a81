"""vertexload: load tabular data into keyed graph vertex tables with Spark.

The library reads Parquet from local or object storage, maps columns or
delimited text records by position onto typed vertex attributes, sets aside
records that cannot become a vertex, keeps one row per primary key and upserts
the rest into vertex tables that plain Spark SQL can query. Around that core it
offers previews, profiles, audits, full refreshes, restartable batch replays,
streaming upserts and batched delivery to an external bulk loader.

Layout:

* ``sources``    readers and writers (Parquet, object store, delimited text,
                 the delivery sink)
* ``functions``  column expressions (labels, strict integer parsing, quoting)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      multi-step jobs with side effects (catalog, loads, replays)
* ``streaming``  Structured Streaming variants of the loads and monitors
* ``jobs``       ready-made jobs over a folder of tables, one per report
"""

__version__ = "0.1.0"
