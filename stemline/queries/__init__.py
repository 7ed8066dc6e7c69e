"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables use the
session's scratch space; call the jobs in :mod:`stemline.plans` to choose an output folder. The
``*_sql`` modules provide equivalent DuckDB SQL, which the tests use to cross-check results.
"""
