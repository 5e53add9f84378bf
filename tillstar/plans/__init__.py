"""The shop's batch jobs and reports, with one package per subject area.

In each package, ``queries`` runs the jobs on a directory of Parquet tables, and ``sql`` defines the
DuckDB reference queries that give the tests their expected results.
"""
