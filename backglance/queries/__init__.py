"""Predefined queries over a warehouse of account-risk tables.

Each query takes a SparkSession and the table directory (see ``sources.warehouse``) and returns a DataFrame. Any output
is written to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL
queries, which the tests use as reference implementations.
"""
