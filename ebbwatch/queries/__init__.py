"""Predefined queries over an export, each a function of `(spark, data)`.

`data` is the export directory, or a `Study` that also specifies field names, anchor and windows.

A query that runs a job writes the job's files to a temporary directory that lasts for the lifetime
of the Spark application. To keep the files or customize model training, call the job directly.

Where a query can be expressed in SQL, the adjacent `_sql` module provides a DuckDB equivalent over
views named after the tables. It is written for clarity, not scale, and the tests compare the two.
"""
