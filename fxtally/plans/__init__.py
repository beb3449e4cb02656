"""Ready-to-run jobs: functions of a session and a folder of raw Parquet tables.

A plan only wires inputs, library steps and outputs together, and returns decimals as doubles. Plans
that store tables take an ``output`` folder and otherwise use a new one in the shared folder. Beside
each module lies a ``_sql`` module that states the same results independently in DuckDB's SQL, for
the tests to compare with.
"""
