"""Named queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)``. Queries that publish tables also take an ``output`` directory, which
defaults to a new one under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the equivalent DuckDB
statement is defined next to the function, and the tests check that both return the same rows.
"""
