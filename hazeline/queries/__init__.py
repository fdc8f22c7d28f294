"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that need a reference time also take ``as_of``. Queries that run a job use a scratch
warehouse and return the job's output; to persist results, call the job in ``hazeline.plans`` or use
the CLI. The ``.sql`` file next to a query is an independent DuckDB implementation used in tests.
"""
