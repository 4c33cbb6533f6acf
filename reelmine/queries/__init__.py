"""Predefined dataset queries that use the project's default settings.

Each query takes a Spark session and the dataset directory (see `sources.dataset`) and returns a
DataFrame. Queries that also write files accept an `output` directory, which defaults to a new
directory under `spark.checkpoint.dir`.

Each query module has a matching `_sql` module with reference implementations in plain DuckDB SQL.
These are written for clarity rather than scale, and the tests compare query results against them.
"""
