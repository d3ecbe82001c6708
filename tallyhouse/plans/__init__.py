"""Job entry points.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write tables or
reports also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, it is followed by a ``*_SQL`` constant in DuckDB's dialect.
That query never runs in production: tests use it as an independent reference implementation.
"""
