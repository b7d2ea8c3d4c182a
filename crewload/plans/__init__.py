"""Predefined jobs that run against a data directory.

Each job takes ``(spark, data_dir)``, reads its input tables from ``data_dir/<table>.parquet`` and
returns a DataFrame. Jobs that write their result take an ``output`` directory, by default a new
one under ``spark.checkpoint.dir``, and return the written data.
"""
