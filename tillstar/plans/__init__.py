"""Batch jobs, organized by domain.

In each package, the domain modules hold DataFrame transformations, `jobs` binds them to a data directory
as functions of `(spark, data_dir)`, and `sql` provides equivalent DuckDB queries for the tests.
"""
