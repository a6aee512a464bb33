"""Predefined queries over a directory of Parquet tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write files or tables use a new scratch directory and return the data read back
from it. The `*_sql` modules provide equivalent DuckDB SQL for independent validation.
"""
