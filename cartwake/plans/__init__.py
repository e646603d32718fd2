"""Predefined jobs over a directory of Parquet tables.

Each job takes `(spark, data_dir)` and returns its result as a DataFrame. Jobs that write output
also take `work_dir`: pass the same directory again to resume, or omit it to use a new one under
the session's checkpoint directory.

Each `*_sql` module holds DuckDB reference queries that independently verify the matching job module.
"""
