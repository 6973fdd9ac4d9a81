"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<table>.parquet``) and returns a DataFrame. Jobs that write
(tables, quarantines, delivered files, checkpoints) do so under a fresh
folder of the session's shared folder (see :mod:`vertexload.session`).
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant, over views named like the tables.
"""
