"""Predefined queries over a directory of the service's tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a temporary deployment and read their results back from it, so the input directory is never
modified. Queries expressible in plain SQL have a matching ``*_SQL`` constant in the DuckDB dialect, which the
tests use as an independent reference implementation.
"""
