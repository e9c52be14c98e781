"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of Parquet tables.

Queries that can be expressed in plain SQL have a DuckDB reference query in an adjacent ``*_SQL`` constant,
and the tests compare the two results.
"""
