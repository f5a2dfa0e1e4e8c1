"""Predefined queries over an archive (see ``sources.archive``).

A query is a function of ``(spark, archive_dir)`` that returns a DataFrame. Queries that run a job give it a new
workspace under ``spark.checkpoint.dir`` and return the job's output. If a query has a plain SQL equivalent, it
is defined in the same module as ``<NAME>_SQL``, and the tests compare the two in DuckDB.
"""
