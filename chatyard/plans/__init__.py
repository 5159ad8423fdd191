"""Predefined jobs over a directory of Parquet extracts: ``job(spark, data_dir) -> DataFrame``.

A job passes datasets and parameters to the library and contains no business logic. Jobs that write
use a new database in the shared directory, so they dry-run a change without modifying production
tables. Parameters default to the date on which the sample extracts were taken.

The ``.sql`` files next to the jobs define each job's expected output in DuckDB SQL; see
:mod:`chatyard.plans.expected`.
"""
