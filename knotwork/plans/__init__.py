"""Prebuilt analyses and jobs, organized into one package per domain.

In each package, the analyses take and return DataFrames. ``job`` runs them on an input directory
and writes to a store, ``queries`` exposes them as functions of ``(spark, data_dir)``, and ``sql``
provides equivalent DuckDB reference queries for the tests.
"""
