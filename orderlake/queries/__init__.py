"""Predefined queries over a dataset directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new scratch warehouse. Where a result can be expressed in SQL, a ``<QUERY>_SQL`` constant in DuckDB's
dialect follows the function, and the tests assert that both return the same rows.
"""
