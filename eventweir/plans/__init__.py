"""Predefined reports and jobs over a folder of Parquet tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Batch plans that
write files also take an ``output`` folder, which defaults to a new path in the shared scratch area.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the
DuckDB query. It is a simple, unoptimized reference that the tests compare the Spark plan against.
"""
