"""End-to-end jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Next to most jobs sits a DuckDB statement (a ``*_SQL`` constant) stating
the same result over the same tables, registered as views under their
table names; the test suite runs both and compares them.
"""
