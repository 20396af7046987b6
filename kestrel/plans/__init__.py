"""Ready-made jobs: each takes a session and a folder of tables and returns a DataFrame.

The ``*_SQL`` constants beside the jobs state the same results in plain SQL over
the same tables (registered as views under their names); the tests run them with
DuckDB and compare.
"""
