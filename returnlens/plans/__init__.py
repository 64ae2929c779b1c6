"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its main result as a DataFrame.

``data_dir`` contains the input tables as ``NAME.parquet``. Jobs that write files also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides the DuckDB reference queries used to test the corresponding jobs.
"""
