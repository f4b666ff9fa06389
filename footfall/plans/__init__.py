"""Named queries over a folder of Parquet tables. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write data also take an optional ``folder``, which defaults to a new scratch folder. Queries that can be
expressed in SQL are defined next to an equivalent DuckDB statement; the tests compare their results.
"""
