"""Predefined jobs. Each takes a Spark session and a directory of input tables.

Jobs that write output use a new workspace in ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
the matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the two results.
"""
