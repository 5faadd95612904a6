"""Entry points for all jobs and reports: each ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` is either a directory with one ``<table>.parquet`` per table or a warehouse. It is
never modified: queries that write do a dry run against a new warehouse in the shared scratch
folder. Dates and seasons are keyword arguments that default to a single example day.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
