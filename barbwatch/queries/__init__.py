"""Predefined reports and jobs for a data directory containing the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
write to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
the ``<NAME>_SQL`` constant next to the function holds the DuckDB reference query, and the tests
compare the two results.
"""
