"""Predefined jobs and reports over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``dataset`` describes the folder layout. Queries write their output to a new folder under ``spark.checkpoint.dir``; to
set the paths, call the underlying function in ``plans`` or ``streaming``. Queries that can be expressed in plain SQL
have a DuckDB reference implementation in the matching ``_sql`` module, and the tests compare the two results.
"""
