"""Built-in jobs that run on a directory of Parquet tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files accept
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a job can be expressed
in plain SQL, a sibling ``*_sql`` module provides a DuckDB reference query, and the tests compare the two results.
"""
