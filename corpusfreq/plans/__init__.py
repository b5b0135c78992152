"""Predefined queries, each taking a Spark session and a directory of Parquet tables.

Queries that persist output write to a new directory under ``spark.checkpoint.dir``; call the
underlying job to choose the path. Queries expressible in SQL are accompanied by an independent
DuckDB reference query, which the tests validate them against.
"""
