"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A plan applies operators and jobs to the tables in ``sources.tables`` using the retail chain's
default settings. Jobs write to a scratch directory that exists for the application's lifetime.

Where a result can be expressed in SQL, a ``_SQL`` constant next to the plan holds a DuckDB
reference query. These favor readability over speed, and the tests validate the plans against them.
"""
