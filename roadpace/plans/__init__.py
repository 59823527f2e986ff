"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new directory under ``spark.checkpoint.dir`` and return the job's output.

Each module has a companion ``_sql`` module with equivalent queries in plain DuckDB SQL. These are
not designed to scale; they are the reference implementations that the tests compare against.
"""
